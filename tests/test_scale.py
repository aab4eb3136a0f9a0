"""Tests for query plans and partitioning with skewed keys and inputs too large to broadcast."""

import random

import pytest
from pyspark.sql import functions as F

from profilemill.operators import ordering, skew
from profilemill.operators.components import connected_components
from profilemill.operators.edits import resolve_lookups
from profilemill.operators.history import latest_messages, lookups_as_of
from profilemill.operators.ordering import (
    as_of_join,
    compute_range_boundaries,
    with_slice,
)
from profilemill.operators.skew import lookup_join
from profilemill.plans import editor, ingest, pictures, producer, scoring, vectors
from profilemill.runtime import estimate_size_bytes
from tests.support.rows import (
    at,
    create_dataframe,
    sort_rows,
    collect_by_key,
    collect_sorted_tuples,
)
from tests.support.traffic import traffic


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_row_fraction(df, column):
    counts = [count for _, count in df.groupBy(column).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(90_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_row_fraction(joined_df, F.spark_partition_id()) < 0.2
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_salted_join_preserves_input_column_on_salt_name_collision(spark):
    skewed_df = spark.range(5000).selectExpr("id", "0L AS key", "'own' AS _share")
    joined_df = skew.salted_join(skewed_df, spark.range(1).toDF("key"), ["key"], "id")
    assert collect_sorted_tuples(joined_df.groupBy("_share").count()) == [("own", 5000)]


def test_salt_buckets_are_proportional_with_over_1000_hot_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "task_count", lambda _: 4000)
    skewed_df = spark.range(9_000_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1201) AS key"
    )
    salt_buckets = skew.estimate_salt_buckets(skewed_df, ["key"])
    row_counts = dict(skewed_df.groupBy(F.xxhash64("key")).count().collect())
    assert (
        salt_buckets.keys() == row_counts.keys()
        and sum(salt_buckets.values()) < 3 * 4000
    )
    assert (
        max(row_counts[key] / salt_buckets[key] for key in row_counts)
        < 9_000_000 / 4000
    )


def test_as_of_join_distributes_sub_minute_burst_across_slices(
    spark, as_if_large, monkeypatch
):
    sliced_dfs = []
    monkeypatch.setattr(
        ordering,
        "with_slice",
        lambda *args: sliced_dfs.append(with_slice(*args)) or sliced_dfs[0],
    )
    probes_df = spark.range(30_000).selectExpr(
        "id", "'hot' AS key", "timestamp_millis(id) AS at"
    )
    events_df = probes_df.filter("id % 2 = 0").selectExpr(
        "key", "at", "id AS order", "id AS x"
    )
    assert (
        as_of_join(probes_df, events_df, ["x"], "id").filter("x = id - id % 2").count()
        == 30_000
    )
    assert get_max_row_fraction(sliced_dfs[0], "slice") < 0.06


def test_prefilter_drops_unmatched_rows_when_keys_cannot_be_broadcast(
    spark, as_if_large
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    filtered_df = skew.prefilter_by_key_hashes(df, keys_df)
    assert filtered_df.count() < 2100 and keys_df.subtract(filtered_df).isEmpty()


def test_lookup_join_broadcasts_small_table(spark):
    joined_df = lookup_join(
        spark.range(10**9), spark.range(10).selectExpr("id", "1 AS value"), ["id"], "id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        producer.undelivered_profiles,
        ingest.profile_history,
        ingest.lookup_profiles_as_of,
        ingest.edits_undone_by_ingest,
        editor.lookup_profiles,
        editor.duplicate_profile_groups,
        pictures.fetch_profile_pictures,
        scoring.score_profile_stream,
        vectors.first_name_vectors,
    ],
)
def test_salting_hot_keys_preserves_results(
    spark, odd_dir, query, request, set_conf, monkeypatch
):
    expected = collect_sorted_tuples(query(spark, odd_dir))
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "task_count", lambda _: 1)
    assert collect_sorted_tuples(query(spark, odd_dir)) == expected


def test_large_table_is_not_broadcast_despite_small_size_estimate(tables, set_conf):
    profiles_df = tables.read("stored_profiles")
    set_conf(
        "spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(profiles_df) - 1
    )
    assert (
        estimate_size_bytes(profiles_df.select("id"))
        < estimate_size_bytes(profiles_df) / 2
    )
    assert not skew.fits_broadcast(profiles_df.select("id"))


def test_range_slices_are_balanced_for_skewed_values(spark):
    offsets_df = spark.range(50_000).selectExpr(
        "IF(id % 10 = 0, id * 1000000000000, id) AS offset"
    )
    assert (
        get_max_row_fraction(
            with_slice(
                offsets_df, "offset", compute_range_boundaries(offsets_df, "offset")
            ),
            "slice",
        )
        < 0.06
    )


def test_messages_are_parsed_once_and_partially_aggregated_before_shuffle(tables):
    post_shuffle, _, pre_shuffle = get_physical_plan(
        latest_messages(tables.read("profile_messages"))
    ).partition("Exchange")
    assert "Exchange" not in pre_shuffle and "partial_max_by" in pre_shuffle
    assert (pre_shuffle.count("from_json"), post_shuffle.count("from_json")) == (1, 0)
    assert "ReadSchema: struct<msg_offset:bigint,msg_value:binary>" in pre_shuffle


def test_profile_table_read_shuffles_once_and_pushes_down_id_filter(tables):
    plan = get_physical_plan(tables.working_table().read().filter("id = 'wanted'"))
    assert plan.count("Exchange") == 1 and "EqualTo(id,wanted)" in plan


def test_profile_table_read_prunes_unselected_columns(tables):
    plan = get_physical_plan(tables.working_table().read().select("id", "picture"))
    assert "picture" in plan and "address" not in plan


def test_small_lookup_batch_filters_profile_table_before_shuffle(tables, set_conf):
    requests_df = tables.read("lookup_requests")
    table = tables.working_table()
    expected = collect_sorted_tuples(resolve_lookups(requests_df, table.read()))
    set_conf("spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(requests_df))
    result_df = resolve_lookups(
        requests_df, table.read(wanted=requests_df.selectExpr("lower(target_id) AS id"))
    )
    assert "LeftSemi" in get_physical_plan(result_df).partition("REPARTITION_BY_COL")[2]
    assert collect_sorted_tuples(result_df) == expected


def test_as_of_join_within_and_across_slices(spark, as_if_large):
    rng = random.Random(0)

    def sample_timestamp():
        return at(rng.randrange(200) / 8)

    events = [
        {
            "key": rng.choice("aaab"),
            "at": sample_timestamp(),
            "order": n,
            "x": rng.choice([n, None, None]),
        }
        for n in range(120)
    ]
    probes = [
        {"probe": n, "key": rng.choice(["a", "b", "c", None]), "at": sample_timestamp()}
        for n in range(200)
    ]
    joined_df = as_of_join(
        create_dataframe(spark, "probe int, key string, at timestamp", probes),
        create_dataframe(spark, "key string, at timestamp, order int, x int", events),
        ["x"],
        "probe",
    )

    def get_expected_value(probe):
        candidates = [
            e
            for e in events
            if e["key"] == probe["key"]
            and e["at"] <= probe["at"]
            and e["x"] is not None
        ]
        return max(
            candidates,
            key=lambda event: (event["at"], event["order"]),
            default={"x": None},
        )["x"]

    assert collect_sorted_tuples(joined_df, "probe", "x") == sort_rows(
        (probe["probe"], get_expected_value(probe)) for probe in probes
    )


def test_as_of_lookups_shuffle_only_matched_profile_versions(
    spark, tables, as_if_large
):
    key = "00000000-0000-0000-0000-000000000001"
    # Synthetic 2 KB addresses that do not compress.
    address_expr = (
        "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 512)), '')"
    )
    writes_df = spark.range(4000).selectExpr(
        "id", "timestamp_seconds(id) AS at", f"{address_expr} AS address"
    )
    value_expr = (
        f"binary(to_json(named_struct('id', '{key}', 'address', address))) AS msg_value"
    )
    messages_df = writes_df.selectExpr("id AS msg_offset", "at AS sent_at", value_expr)
    requested_df = writes_df.filter("id % 400 = 7")
    lookups_df = requested_df.selectExpr(
        "id AS request_id", f"'{key}' AS target_id", "at AS received_at"
    )
    profiles_df = tables.read("stored_profiles").limit(0)
    edits_df = tables.read("edit_requests").limit(0)
    with traffic(spark) as io_metrics:
        actual = collect_sorted_tuples(
            lookups_as_of(
                lookups_df, profiles_df, messages_df.union(messages_df), edits_df
            ),
            "request_id",
            "address",
        )
    assert actual == collect_sorted_tuples(requested_df, "id", "address")
    assert io_metrics["shuffled"] < 4000 * 2048 / 4


def test_connected_components_handles_chains_and_stars_exceeding_task_edge_limit(
    spark, as_if_large
):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    star = [("star0", f"star{n}") for n in range(300)]
    edges_df = create_dataframe(
        spark,
        "a string, b string",
        ({"a": a, "b": b} for a, b in [*chain, *star, ("pair0", "pair1")]),
    )
    rows_by_node = collect_by_key(connected_components(edges_df, edges_held=50), "node")
    subgraph_components = {
        (node.rstrip("0123456789"), row["component"])
        for node, row in rows_by_node.items()
    }
    assert (
        len(rows_by_node) == 903
        and len(subgraph_components)
        == len({component for _, component in subgraph_components})
        == 3
    )
