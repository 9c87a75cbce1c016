"""Access to one folder of stored contest tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchday.operators.typed import type_accounts, type_fixtures
from matchday.schema import STORED
from matchday.session import accept_repeated_json_keys, split_hot_matches, use_utc
from matchday.sources.tables import read_parquet_table, read_stored
from matchday.sources.versions import Version


class Store:
    """The stored tables under ``folder``, raw and typed.

    Frames are built lazily and reused within one job, so a table read twice
    by a plan is one scan description that Spark can share.  Tables that a saved
    ``version`` holds are read from there instead of the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, version: Version | None = None):
        use_utc(spark)
        accept_repeated_json_keys(spark)
        split_hot_matches(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = version or Version()

    def raw(self, name: str) -> DataFrame:
        if name in self.version.paths:
            return read_parquet_table(self.spark, self.version.paths[name], STORED[name])
        return read_stored(self.spark, self.folder, name)

    @cached_property
    def accounts(self) -> DataFrame:
        """Stored accounts, flags and times still as text."""
        return self.raw("accounts")

    @cached_property
    def users(self) -> DataFrame:
        """Typed accounts."""
        return type_accounts(self.accounts)

    @cached_property
    def raw_fixtures(self) -> DataFrame:
        return self.raw("fixtures")

    @cached_property
    def fixtures(self) -> DataFrame:
        """Typed fixtures."""
        return type_fixtures(self.raw_fixtures)

    @cached_property
    def predictions(self) -> DataFrame:
        return self.raw("predictions")

    @cached_property
    def submissions(self) -> DataFrame:
        return self.raw("submissions")

    @cached_property
    def feed_responses(self) -> DataFrame:
        return self.raw("feed_responses")

    @cached_property
    def score_imports(self) -> DataFrame:
        return self.raw("score_imports")

    @cached_property
    def match_edits(self) -> DataFrame:
        return self.raw("match_edits")

    @cached_property
    def account_requests(self) -> DataFrame:
        return self.raw("account_requests")
