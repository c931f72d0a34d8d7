"""The target tables in Spark's catalogue: created where absent, with their keys on record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkflow.schemas import DOCUMENT, USER

TARGET_TABLES = {"user": USER, "temp_user": USER, "document": DOCUMENT}
PRIMARY_KEY = "id"
REFERENCES = {("document", "owner_id"): "user.id"}


def create_tables(spark: SparkSession, database: str, folder: str, names: list[str] | None = None) -> None:
    """Create the user, staging and document tables that a database lacks, as parquet under ``folder``.

    Existing tables and their rows stay as they are.  Spark does not enforce keys
    on parquet tables; they are kept as table properties for the loads and readers.
    """
    for name in names or list(TARGET_TABLES):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TARGET_TABLES[name].fields)
        keys = {"primary_key": PRIMARY_KEY} | {
            f"refers_to.{column}": target for (table, column), target in REFERENCES.items() if table == name}
        properties = ", ".join(f"'{k}' = '{v}'" for k, v in keys.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
                  f"LOCATION '{folder}/{name}' TBLPROPERTIES ({properties})")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the target tables: its type, its part in keys, and the table's row count."""
    rows = []
    for name in TARGET_TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        keys = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        count = table.count()
        for position, field in enumerate(table.schema.fields, start=1):
            rows.append((name, field.name, position, field.dataType.simpleString(),
                         field.name == keys.get("primary_key"), keys.get(f"refers_to.{field.name}"), count))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, type string, "
                                 "primary_key boolean, refers_to string, rows bigint")
