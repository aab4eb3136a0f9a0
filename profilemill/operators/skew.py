"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.runtime import (
    estimate_size_bytes,
    get_input_bytes,
    task_count,
    make_unique_column_name,
)

# Keys with fewer rows than this are not worth salting.
HOT_KEY_ROWS = 640

# Expected number of rows that hot key detection samples from a key with `HOT_KEY_ROWS` rows.
_SAMPLES_PER_HOT_KEY = 8

# Salt buckets are hash-partitioned, so many small buckets are needed to balance even a few tasks.
_MIN_SALT_BUCKETS = 128

_HASH_FILTER_BUCKETS = 1 << 22


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the highest `order` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`.

    Estimates can be far too low after parsing, so the stored size of the whole input must fit as well.
    """
    return (
        max(estimate_size_bytes(rows), get_input_bytes(rows))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def may_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold, making the actual size worth checking."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prefilter_by_keys(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter a large `table` to the keys in `wanted`, if those keys are small enough to broadcast.

    The broadcast semi join avoids shuffling `table`, so a few lookups cost only a table scan.
    """
    distinct_keys = wanted.distinct()
    if fits_broadcast(table) or not fits_broadcast(distinct_keys):
        return table
    return table.join(F.broadcast(distinct_keys), distinct_keys.columns, "left_semi")


def prefilter_by_key_hashes(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter like `prefilter_by_keys`, using a bounded set of hash buckets if the keys are too large to broadcast.

    Hash collisions cause false positives, so use this as a prefilter before a join that shuffles wide rows.
    """
    if fits_broadcast(table) or fits_broadcast(wanted):
        return prefilter_by_keys(table, wanted)
    bucket = F.pmod(F.xxhash64(*wanted.columns), F.lit(_HASH_FILTER_BUCKETS)).alias(
        "_slot"
    )
    key_buckets = F.broadcast(wanted.select(bucket).distinct())
    return (
        table.select("*", bucket).join(key_buckets, "_slot", "left_semi").drop("_slot")
    )


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    row_key: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a `lookup_table` with one or a few rows per key.

    Uses a broadcast join if the lookup table is small enough, and falls back to `salted_join` otherwise.
    """
    if fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), list(join_keys), how)
    return salted_join(rows, lookup_table, join_keys, row_key, how)


def salted_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    row_key: Column | str,
    how: str = "left",
) -> DataFrame:
    """Perform a shuffle join, salting hot keys with a hash of `row_key`.

    `row_key` should be unique per row. Lookup rows for a hot key are replicated to each of its salt buckets.
    """
    join_keys = list(join_keys)
    if not (hot_keys := estimate_salt_buckets(rows, join_keys)):
        return rows.join(lookup_table, join_keys, how)

    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in join_keys)})"
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    entries = ", ".join(f"{key_hash}L, {n}" for key_hash, n in hot_keys.items())
    num_buckets = F.expr(
        f"IF({hash_expr} IN ({hashes}), map({entries})[{hash_expr}], 1)"
    )
    salt_col = make_unique_column_name(
        lookup_table, make_unique_column_name(rows, "_share")
    )
    salted = rows.withColumn(salt_col, F.pmod(F.hash(row_key), num_buckets))
    replicated = lookup_table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, salt_col], how).drop(salt_col)


def estimate_salt_buckets(rows: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets needed to keep each within half a task's rows.

    Keys are counted on a small sample to minimize the shuffle. The total number of buckets is capped,
    which bounds both the result size and the replication cost. Entries are ordered by descending frequency.
    """
    max_buckets = max(2 * task_count(rows.sparkSession), _MIN_SALT_BUCKETS)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.sample(False, sample_fraction, 0)
        .select(F.xxhash64(*join_keys).alias("hash"))
        .rollup("hash")
        .count()
    )
    top_counts = counts.orderBy(F.desc("count"), F.asc_nulls_first("hash")).take(
        1 + max_buckets
    )
    bucket_size = (
        max(sample_fraction * HOT_KEY_ROWS, top_counts[0]["count"] / max_buckets)
        if top_counts
        else 0
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in top_counts[1:]
        if count > bucket_size
    }
