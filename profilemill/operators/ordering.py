"""Order-dependent operators that avoid putting an entire table or key into a single window partition.

They share one pattern: range-partition the rows into slices, apply a window within each slice, then propagate
state across slice boundaries with a second window over one summary row per slice.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilemill.operators.skew import lookup_join, prefilter_by_key_hashes
from profilemill.runtime import materialize, task_count

_SLICES_PER_TASK = 4


def compute_range_boundaries(rows: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column into a few equal-frequency slices per task."""
    num_slices = _SLICES_PER_TASK * task_count(rows.sparkSession)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(rows.approxQuantile(column, probabilities, relativeError=0.25 / num_slices))
    ) or [0.0]


def with_slice(rows: DataFrame, column: str, boundaries: list[float]) -> DataFrame:
    """Add the bucket index `slice`, which is the number of `boundaries` less than or equal to `column`."""
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="slice"
    ).transform(rows)


def with_position(
    rows: DataFrame,
    fraction: Column,
    tiebreakers: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number within each group, and `total`, the group's row count.

    Rows are ordered by `fraction`, then by `tiebreakers`. `fraction` must be uniformly distributed over [0, 1),
    like a normalized hash. `rows` is read twice.
    """
    num_slices = _SLICES_PER_TASK * task_count(rows.sparkSession)
    sliced = rows.withColumn("_slice", F.floor(fraction * num_slices))
    keys = [*groups, "_slice"]
    group_window = Window.partitionBy(*groups)
    slice_counts = sliced.groupBy(*keys).count()
    slice_offsets = slice_counts.select(
        *keys,
        (F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")).alias(
            "_start"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    return (
        sliced.withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(fraction, *tiebreakers)
            ),
        )
        .join(slice_offsets, keys)
        .withColumn("position", F.col("_start") + F.col("_rank"))
        .drop("_slice", "_start", "_rank")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    values: Sequence[str],
    probe_key: str,
    times: DataFrame | None = None,
) -> DataFrame:
    """Join each probe row to the latest non-null value of each `values` column from events at or before its time.

    Both inputs need a join key `key` and a timestamp `at`. Events with a null timestamp sort first. If both inputs
    have a `step` column, it orders rows within a timestamp, nulls first. Remaining ties between events are broken
    by their `order` column. `probe_key` names a column that distinguishes probe rows.

    Time is range-partitioned into equal-frequency slices to mitigate skew from both bursts and hot keys. The
    boundaries are computed from `at` in both inputs, or in `times` if given, which may be a cheaper table to read.
    """
    time_cols = ["at", "step"] if "step" in probes.columns else ["at"]
    epoch_micros = F.coalesce(
        F.unix_micros("at").cast("double"), F.lit(-sys.float_info.max)
    ).alias("clock")
    times = probes.select("at").union(events.select("at")) if times is None else times
    probe_times = probes.filter("key IS NOT NULL").selectExpr(
        "key", *time_cols, "true AS asked"
    )
    timeline = (
        prefilter_by_key_hashes(events, probe_times.select("key"))
        .unionByName(probe_times, allowMissingColumns=True)
        .groupBy("key", *time_cols)
        .agg(
            F.max("asked").alias("asked"),
            *[
                F.max_by(name, F.when(F.isnotnull(name), F.col("order"))).alias(name)
                for name in values
            ],
        )
    )
    timeline = with_slice(
        timeline.select("*", epoch_micros),
        "clock",
        compute_range_boundaries(times.select(epoch_micros), "clock"),
    )

    slice_window = Window.partitionBy("key", "slice").orderBy(*time_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = timeline.select(
        *("key", *time_cols, "slice", "asked"),
        F.lead("slice").over(slice_window).isNull().alias("closes_slice"),
        F.max("asked").over(running_window).alias("slice_asked"),
        *[
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in values
        ],
    )
    states = materialize(states.filter("asked OR closes_slice"))

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_state = F.struct(
        *[
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in values
        ]
    )
    initial_states = (
        states.filter("closes_slice")
        .withColumn("opening", initial_state)
        .filter("slice_asked")
    )
    as_of_values = (
        states.filter("asked")
        .join(initial_states.select("key", "slice", "opening"), ["key", "slice"])
        .select(
            "key",
            *time_cols,
            *[F.coalesce(name, f"opening.{name}").alias(name) for name in values],
        )
    )
    return lookup_join(probes, as_of_values, ["key", *time_cols], probe_key)
