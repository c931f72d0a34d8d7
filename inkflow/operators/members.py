"""Member records to user rows: flatten, flag against the allow-list, cast CSV text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkflow.functions.clock import epoch_to_utc
from inkflow.functions.numbers import signed_integer, text_flag
from inkflow.schemas import USER_COLUMNS

FLATTENED_COLUMNS = [
    "id", "full_name", "email", "status", "last_login", "access_rights", "banned", "ip",
    "application", "created_at", "subscription_status", "subscription_type",
    "last_login_datetime", "created_at_datetime",
]


def _bool_text(c: Column) -> Column:
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def flatten_columns(records: DataFrame) -> list[Column]:
    """Typed user columns of nested member records.

    ``last_login`` and ``ip``/``application`` come from the nested object;
    ``created_at`` is the nested value when present, else the outer one; missing
    epochs are 0.  Both datetimes exist only with a ``last_login`` object and a
    non-zero epoch, so a member who never logged in gets no 1970 dates.
    """
    ll = F.col("last_login")
    last_login = F.coalesce(ll["last_login"], F.lit(0).cast("bigint"))
    created_at = F.coalesce(ll["created_at"], F.col("created_at"), F.lit(0).cast("bigint"))
    has_login = ll.isNotNull()
    sub = F.col("subscription")
    return [
        F.col("id"), F.col("full_name"), F.col("email"), F.col("status"),
        last_login.alias("last_login"),
        F.col("access_rights"),
        _bool_text(F.col("banned")).alias("banned"),
        ll["ip"].alias("ip"),
        ll["application"].alias("application"),
        created_at.alias("created_at"),
        sub["status"].alias("subscription_status"),
        sub["type"].alias("subscription_type"),
        F.when(has_login & (last_login != 0), epoch_to_utc(last_login)).alias("last_login_datetime"),
        F.when(has_login & (created_at != 0), epoch_to_utc(created_at)).alias("created_at_datetime"),
    ]


def flatten_members(records: DataFrame, keep: tuple[str, ...] = ("load_date",)) -> DataFrame:
    """One row per distinct (kept columns, flattened record)."""
    return records.select(*keep, *flatten_columns(records)).distinct()


def allow_list_emails(allow_list: DataFrame) -> DataFrame:
    """Distinct allow-list emails exactly as stored."""
    return allow_list.select("email").where(F.col("email").isNotNull()).distinct()


def flag_exportable(members: DataFrame, allow_list: DataFrame, column: str = "email",
                    flag: str = "toexport") -> DataFrame:
    """Add ``flag``: the email equals an allow-list entry exactly; null email is false.

    A left join to the distinct entries, so repeated entries change nothing and
    Spark picks a broadcast only when the entries are measured small.
    """
    listed = allow_list_emails(allow_list).select(
        F.col("email").alias("_listed_email"), F.lit(True).alias("_listed")
    )
    joined = members.join(listed, members[column] == listed["_listed_email"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_listed"), F.lit(False))).drop(
        "_listed", "_listed_email"
    )


def staged_users(records: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Flattened, flagged rows of extractions in the sixteen user columns, repeats once per date."""
    flagged = flag_exportable(flatten_members(records), allow_list)
    return flagged.withColumnRenamed("load_date", "dataloader").select(*USER_COLUMNS)


def exportable_emails(flagged: DataFrame) -> DataFrame:
    """Distinct emails of flagged members; status and banned play no part."""
    return flagged.where(F.col("toexport") & F.col("email").isNotNull()).select("email").distinct()


# CSV snapshot text to the user table's types.
_OFFSET_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"


def offset_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a UTC offset as that instant; otherwise null."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(_OFFSET_DATETIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def empty_as_null(c: Column | str) -> Column:
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t != "", t)


def cast_user_text(snapshot: DataFrame) -> DataFrame:
    """CSV text (empty as null) in the sixteen user columns and types; toExport -> toexport."""
    t = {c: empty_as_null(c) for c in snapshot.columns}
    return snapshot.select(
        t["id"].alias("id"), t["full_name"].alias("full_name"), t["email"].alias("email"),
        t["status"].alias("status"),
        signed_integer(t["last_login"]).alias("last_login"),
        t["access_rights"].alias("access_rights"), t["banned"].alias("banned"),
        t["ip"].alias("ip"), t["application"].alias("application"),
        signed_integer(t["created_at"]).alias("created_at"),
        t["subscription_status"].alias("subscription_status"),
        t["subscription_type"].alias("subscription_type"),
        offset_datetime(t["last_login_datetime"]).alias("last_login_datetime"),
        offset_datetime(t["created_at_datetime"]).alias("created_at_datetime"),
        text_flag(t["toExport"]).alias("toexport"),
        t["dataloader"].alias("dataloader"),
    )


CAST_CHECKED = ["last_login", "created_at", "last_login_datetime", "created_at_datetime", "toExport"]


def uncastable_cells(snapshot: DataFrame) -> DataFrame:
    """(dataloader, id, column, value) for non-empty checked cells that cast to null."""
    typed = {
        "last_login": signed_integer("last_login"),
        "created_at": signed_integer("created_at"),
        "last_login_datetime": offset_datetime("last_login_datetime"),
        "created_at_datetime": offset_datetime("created_at_datetime"),
        "toExport": text_flag("toExport"),
    }
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                 (F.col(c).isNotNull() & (F.col(c) != "") & typed[c].isNull()).alias("bad"))
        for c in CAST_CHECKED
    ])
    return (snapshot.select("dataloader", "id", F.explode(cells).alias("cell"))
            .where("cell.bad")
            .select("dataloader", "id", "cell.column", "cell.value"))
