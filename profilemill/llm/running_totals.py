"""Exact running totals over a global sort order, without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from profilemill.llm.batches import Batches
from profilemill.runtime import map_batches, materialize, create_small_dataframe


def with_running_total(
    df: DataFrame, sort_keys: Sequence[Column | str], weight: Column, output_column: str
) -> tuple[DataFrame, int]:
    """Add `output_column`, the exclusive prefix sum of `weight` ordered by `sort_keys`. Also return the grand total.

    Each range partition is summed independently, and only one total per partition is collected and broadcast.
    `df` is read twice. Ties are broken by input partition id, so any number of rows can share a sort key.
    """
    sort_keys = [*sort_keys, "_origin"]
    weighted = df.withColumns(
        {"_weight": weight.cast("long"), "_origin": F.spark_partition_id()}
    )
    partitioned = weighted.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    prefix_sums = materialize(
        map_batches(
            partitioned,
            _partition_prefix_sums,
            StructType([*partitioned.schema, StructField("_before", LongType())]),
        )
    )

    totals = sorted(prefix_sums.groupBy("_range").sum("_weight").collect())
    starts = [0, *accumulate(total for _, total in totals)]
    offsets = create_small_dataframe(
        df.sparkSession,
        zip((partition_id for partition_id, _ in totals), starts),
        "_range int, _start long",
    )
    result = prefix_sums.join(F.broadcast(offsets), "_range").withColumn(
        output_column, F.col("_start") + F.col("_before")
    )
    return result.select(*df.columns, output_column), starts[-1]


def _partition_prefix_sums(batches: Batches) -> Batches:
    total = 0
    for batch in batches:
        weights = batch["_weight"].to_numpy()
        yield batch.append_column(
            "_before", pa.array(total + np.cumsum(weights) - weights)
        )
        total += weights.sum()
