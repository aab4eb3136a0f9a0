"""A replica of the keyed table in any store with a Spark connector, such as Cassandra, JDBC or Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill.operators.skew import get_latest_per_key
from profilemill.schemas import EDITABLE_FIELDS, TABLE_COLUMNS
from profilemill.sources.sinks import ConnectorSink


@dataclass(frozen=True)
class ExternalStore:
    """An external replica. Spark connectors can only append, so each row has a `revision` and a `deleted` flag.

    Stores keyed by id, such as Cassandra, upsert the row, and a delete leaves a tombstone with no profile
    data. Other stores keep all revisions, and `read` selects the latest. Pre-existing rows without a revision
    are treated as the oldest. File-based stores support only one application at a time.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    # Concurrent appends to one path would share a temporary directory and delete each other's uncommitted files.
    _delivering: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return one row per non-deleted id, with the twelve columns of `schemas.PROFILES`."""
        # Merge schemas because files that predate replication lack `revision` and `deleted`.
        merge_options = (
            {"mergeSchema": "true"} if self.format in ("parquet", "orc") else {}
        )
        df = (
            self.spark.read.format(self.format)
            .options(**merge_options | dict(self.options))
            .load()
        )
        if "revision" in df.columns:
            latest_df = get_latest_per_key(df.fillna(0, "revision"), ["id"], "revision")
            df = latest_df.filter("deleted IS NOT TRUE")
        return df.select(*TABLE_COLUMNS)

    def deliver(self, profiles_df: DataFrame, revision: int) -> None:
        """Upsert `profiles_df`, which has one row per id. Rows flagged `deleted` or with a null id become tombstones."""
        is_deleted = F.col("deleted") | F.isnull("id")
        fields = [
            F.when(~is_deleted, F.col(name)).alias(name) for name in EDITABLE_FIELDS
        ]
        df = profiles_df.select("id", *fields, is_deleted.alias("deleted"))
        with self._delivering:
            ConnectorSink(self.format, self.options).append(
                df.withColumn("revision", F.lit(revision).cast("long"))
            )
