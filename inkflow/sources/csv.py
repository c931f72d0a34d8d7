"""User snapshots as CSV text with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkflow.schemas import USER_CSV

# Quote every field and keep white space, so commas, quotes, newlines and outer
# spaces survive a read back; quotes inside a field are doubled.
_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "",
}
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_users_csv(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df`` as CSV text with a header."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_users_csv(spark: SparkSession, path: str, schema: StructType = USER_CSV) -> DataFrame:
    """Read a snapshot by header name with every column as text; empty text reads as null."""
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
