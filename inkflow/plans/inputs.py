"""Named input tables of one folder, read lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from inkflow.session import pin_utc
from inkflow.sources.tables import latest_value, read_table


class Inputs:
    """The landed inputs and target tables kept as parquet under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        pin_utc(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def member_pages(self) -> DataFrame:
        return self.table("member_pages")

    @cached_property
    def search_hits(self) -> DataFrame:
        return self.table("search_hits")

    @cached_property
    def allow_list(self) -> DataFrame:
        return self.table("allow_list")

    @cached_property
    def user_dim(self) -> DataFrame:
        return self.table("user_dim")

    @cached_property
    def document_dim(self) -> DataFrame:
        return self.table("document_dim")

    @cached_property
    def manifests(self) -> DataFrame:
        return self.table("manifests")

    @cached_property
    def user_csv(self) -> DataFrame:
        return self.table("user_csv")

    @cached_property
    def blobs(self) -> DataFrame:
        return self.table("blobs")

    # Run parameters: the latest date of a table unless the caller names one.
    def hits_date(self, run_date: str | None) -> str:
        return run_date or latest_value(self.search_hits, "load_date")

    def pages_date(self, run_date: str | None) -> str:
        return run_date or latest_value(self.member_pages, "load_date")

    def manifest_date(self, run_date: str | None) -> str:
        return run_date or latest_value(self.manifests, "dataloader")

    def csv_date(self, run_date: str | None) -> str:
        return run_date or latest_value(self.user_csv, "dataloader")

    def snapshot_for(self, run_date: str) -> str | None:
        """Latest member extraction date at or before ``run_date``."""
        return latest_value(self.member_pages, "load_date", at_most=run_date)
