"""Input tables stored as parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkflow.session import table_path


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` under the folder ``tables``."""
    return spark.read.parquet(table_path(tables, name))


def latest_value(df: DataFrame, column: str, at_most: str | None = None) -> str | None:
    """Largest value of a date-text column, optionally not after ``at_most``.

    A single aggregated value reaches the driver; it picks a run parameter.
    """
    from pyspark.sql import functions as F

    if at_most is not None:
        df = df.where(F.col(column) <= at_most)
    row = df.agg(F.max(column).alias("v")).first()
    return None if row is None else row["v"]


class VersionedTable:
    """A parquet table whose every commit is a new, complete version folder.

    ``commit`` writes ``<root>/v=<n>``; Spark's committer writes ``_SUCCESS`` only
    when the whole job succeeded, and readers take the newest version that has
    it.  A failed or interrupted commit therefore leaves the previous version
    visible, and a merge may read the current version while writing the next.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self, spark: SparkSession) -> list[int]:
        path, fs = self._fs(spark)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def current_path(self, spark: SparkSession) -> str | None:
        v = self.versions(spark)
        return f"{self.root}/v={v[-1]:08d}" if v else None

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        path = self.current_path(spark)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(path)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path."""
        spark = df.sparkSession
        path, fs = self._fs(spark)
        taken = []
        if fs.exists(path):
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if name.startswith("v=") and name[2:].isdigit():
                    taken.append(int(name[2:]))
        target = f"{self.root}/v={(max(taken) + 1 if taken else 1):08d}"
        df.write.mode("errorifexists").parquet(target)
        return target


class AppendOnlyTable:
    """An insert-only parquet table: every append is a new ``batch=<n>`` folder.

    An append costs only the rows appended.  A batch becomes visible when its
    ``_SUCCESS`` marker exists, so readers never see half of one, and a failed
    append leaves no visible rows.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _batches(self, spark: SparkSession) -> tuple[list[str], list[int]]:
        jvm = spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        complete, taken = [], []
        if not fs.exists(path):
            return complete, taken
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch=") and name[6:].isdigit():
                taken.append(int(name[6:]))
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    complete.append(f"{self.root}/{name}")
        return sorted(complete), taken

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._batches(spark)[0])

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        paths, _ = self._batches(spark)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed batch under {self.root}")
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*paths)

    def append(self, df: DataFrame) -> str:
        _, taken = self._batches(df.sparkSession)
        target = f"{self.root}/batch={(max(taken) + 1 if taken else 1):08d}"
        df.write.mode("errorifexists").parquet(target)
        return target
