"""Landed member pages: page envelopes and the member records inside them.

A landed page is one row ``(load_date, page, fetched_at, body)`` whose body is
the JSON the service returned: ``data`` (the records) and
``meta.pagination.total_pages``.  Bodies are parsed with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkflow.functions.numbers import signed_integer, text_flag
from inkflow.schemas import KNOWN_MEMBER_KEYS, MEMBER_RECORD_TEXT, PAGE_ENVELOPE
from inkflow.session import materialize


def envelope_columns(body: Column) -> dict[str, Column]:
    """Parse a page body: is it an object, does it hold a data array, what it reports."""
    is_object = F.json_object_keys(body).isNotNull()
    parsed = F.from_json(body, PAGE_ENVELOPE)
    data = F.when(is_object, parsed["data"])
    total = F.when(is_object, F.get_json_object(body, "$.meta.pagination.total_pages"))
    return {
        "is_object": is_object,
        "data": data,
        "valid": is_object & data.isNotNull(),
        "total_pages": signed_integer(total).try_cast("int"),
    }


def parse_page_envelopes(pages: DataFrame) -> DataFrame:
    """One row per landed page: valid, n_records and the reported total_pages."""
    env = envelope_columns(F.col("body"))
    return pages.select(
        "load_date", "page", "fetched_at",
        env["valid"].alias("valid"),
        F.when(env["valid"], F.size(env["data"])).alias("n_records"),
        env["total_pages"].alias("total_pages"),
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Landed pages that carry no usable records, with the reason and the body."""
    env = envelope_columns(F.col("body"))
    reason = F.when(~env["is_object"], F.lit("not json")).when(env["data"].isNull(), F.lit("no data"))
    return (pages.select("load_date", "page", "fetched_at", "body", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _typed_record(r: Column) -> list[Column]:
    ll = r["last_login"]
    last_login = F.when(
        ll.isNotNull(),
        F.struct(
            signed_integer(ll["last_login"]).alias("last_login"),
            signed_integer(ll["created_at"]).alias("created_at"),
            ll["ip"].alias("ip"),
            ll["application"].alias("application"),
            ll["user_agent"].alias("user_agent"),
        ),
    )
    return [
        r["id"].alias("id"),
        r["full_name"].alias("full_name"),
        r["email"].alias("email"),
        r["status"].alias("status"),
        r["access_rights"].alias("access_rights"),
        text_flag(r["banned"]).alias("banned"),
        signed_integer(r["created_at"]).alias("created_at"),
        last_login.alias("last_login"),
        r["subscription"].alias("subscription"),
        r["locale"].alias("locale"),
    ]


def member_records(pages: DataFrame) -> DataFrame:
    """One row per element of the data array of every page whose body is a valid envelope.

    ``pos`` is the 1-based position in ``data``.  A page landed twice yields its
    records twice; callers that want one landing per page use :func:`one_landing_per_page`.
    """
    env = envelope_columns(F.col("body"))
    exploded = (
        pages.select("load_date", "page", "fetched_at", env["data"].alias("data"))
        .where(F.col("data").isNotNull())
        .select("load_date", "page", "fetched_at", F.posexplode("data").alias("pos0", "raw"))
    )
    rec = F.from_json(F.col("raw"), MEMBER_RECORD_TEXT)
    return exploded.select(
        "load_date", "page", "fetched_at", (F.col("pos0") + 1).alias("pos"), *_typed_record(rec)
    )


def one_landing_per_page(pages: DataFrame) -> DataFrame:
    """Keep one landing of each (load_date, page): a valid body first, then the latest fetch.

    An aggregation with map-side combine, so a page landed many times never
    gathers its copies into one sort.
    """
    env = envelope_columns(F.col("body"))
    rank = F.struct(env["valid"], F.col("fetched_at"), F.col("body"))
    return (
        pages.groupBy("load_date", "page")
        .agg(F.max_by(F.struct("fetched_at", "body"), rank).alias("k"))
        .select("load_date", "page", "k.fetched_at", "k.body")
    )


def _json_type(schema: Column) -> Column:
    """The JSON type that a variant's schema text stands for."""
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])[F.regexp_extract(schema, "^[A-Z]+", 0)]
    return F.coalesce(kind, F.lit("number"))


def member_record_keys(pages: DataFrame) -> DataFrame:
    """Every key that member records carry, per extraction date, whatever the declared schema says.

    Records are read as variants, level by level: the keys of the records, then those of the objects
    in them, until no object is left.  Arrays are not entered.  Returns load_date, path (nested keys joined
    by dots), records (how many carry it, nulls included), types (the JSON types of its values) and known
    (whether the user table takes something from it).
    """
    spark = pages.sparkSession
    # A record that repeats a key is still a record; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    data = pages.select("load_date", F.expr("variant_get(try_parse_json(body), '$.data')").alias("value"))
    objects = spark.sql(
        "SELECT page.load_date, '' AS prefix, record.value FROM {data} page, LATERAL variant_explode(page.value) record "
        "WHERE schema_of_variant(page.value) LIKE 'ARRAY%' AND schema_of_variant(record.value) LIKE 'OBJECT%'", data=data)
    counts = []
    while True:
        keys = spark.sql(
            "SELECT object.load_date, object.prefix || item.key AS path, item.value, schema_of_variant(item.value) AS schema "
            "FROM {objects} object, LATERAL variant_explode(object.value) item", objects=objects)
        counts.append(materialize(keys.groupBy("load_date", "path", _json_type(F.col("schema")).alias("type"))
                                  .agg(F.count(F.lit(1)).alias("records")), "record-keys"))
        if not counts[-1].where("type = 'object'").limit(1).count():
            break
        objects = materialize(keys.where(F.col("schema").startswith("OBJECT"))
                              .select("load_date", F.concat("path", F.lit(".")).alias("prefix"), "value"), "nested-objects")
    every = counts[0]
    for deeper in counts[1:]:
        every = every.unionByName(deeper)
    return every.groupBy("load_date", "path").agg(
        F.sum("records").alias("records"), F.sort_array(F.collect_set("type")).alias("types"),
    ).withColumn("known", F.col("path").isin(KNOWN_MEMBER_KEYS))
