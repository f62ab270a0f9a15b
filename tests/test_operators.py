"""Test the shared operators against brute-force implementations and under data skew."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.operators import graph
from skyledger.operators.dedup import keep_first
from skyledger.operators.frames import from_records
from skyledger.operators.joins import lookup, unseen
from skyledger.operators.ordered import number_rows, with_running_aggregates
from skyledger.operators.timeline import (
    TIME_RESOLUTION,
    aggregate_events_in_range,
    join_nearest_event,
)
from skyledger.storage.scratch import Scratch, materialize
from tests.support import (
    assert_same_rows,
    at,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

HOUR = timedelta(hours=1)


def _make_skewed_df(spark, num_rows):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(num_rows).withColumn("key", key)


def _make_timestamped_data(spark, seed, num_rows):
    rng = Random(seed)

    def random_timestamp():
        return (
            at("1969-12-31")
            + rng.randrange(150) * HOUR / 3
            + rng.choice([0, 0, 1, -1]) * TIME_RESOLUTION
        )

    rows = [
        (n, rng.choice([0, 0, 1, None]), random_timestamp(), rng.randrange(50) or None)
        for n in range(num_rows)
    ]
    records = [
        {"id": n, "key": key, "time": t.isoformat(), "value": value}
        for n, key, t, value in rows
    ]
    return rows, from_records(
        spark, records, "id int, key int, time timestamp_ntz, value int"
    )


def test_keep_first_preserves_nulls_and_aggregates_before_shuffle(spark):
    records = [
        {"n": 2, "value": "late"},
        {"n": 1},
        {"key": "a", "n": 3, "value": "only"},
    ]
    df = materialize(from_records(spark, records, "key string, n int, value string"))
    deduplicated_df = keep_first(df, ["key"], "n", copies=F.count("*"))
    assert "partial_min_by" in get_query_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 1, None, 2),
        ("a", 3, "only", 1),
    ]


def test_small_batch_does_not_shuffle_stored_table(spark):
    stored_df = materialize(spark.range(200_000))
    batch_df = materialize(spark.range(199_998, 200_002))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        new_df = unseen(batch_df, stored_df, ["id"], among=batch_df)
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_df)
        assert collect_sorted_rows(new_df) == [(200_000,), (200_001,)]


@pytest.mark.usefixtures("as_if_large")
class TestAtScale:
    @pytest.mark.parametrize("null_safe", [False, True])
    def test_lookup_spreads_hot_keys_over_all_tasks(self, spark, null_safe):
        df = _make_skewed_df(spark, 8000)
        lookup_df = df.select(
            "key", F.coalesce(F.col("key") + 1, F.lit(-1)).alias("found")
        ).distinct()
        joined_df = lookup(df, lookup_df, ["key"], "id", null_safe=null_safe)
        null_key_value = -1 if null_safe else None
        expected = [
            (n, key, null_key_value if key is None else key + 1)
            for n, key in df.collect()
        ]
        assert_same_rows(collect_sorted_rows(joined_df, "id", "key", "found"), expected)
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("found"))
            .collect()
        )
        assert max(stats[1] for stats in partition_stats) < 0.3 * 8000

    def test_rows_are_numbered_across_partitions(self, spark):
        df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("place"))
        numbered = number_rows(df, ["place"], "number", Scratch(spark))
        assert len(numbered.rows.inputFiles()) > 1
        assert collect_sorted_rows(numbered.rows) == [(n, n + 1) for n in range(5000)]

    def test_running_totals_continue_across_partitions(self, spark):
        df = spark.range(900).select(
            "id", F.greatest(F.col("id") % 20, F.lit(15)).alias("key")
        )
        value_col = F.col("id") * 37 % 101
        result = with_running_aggregates(
            df, ["key"], ["id"], sums={"sum": value_col}, maxima={"last": F.col("id")}
        )
        expected, totals, last_ids = [], {}, {}
        for n in range(900):
            key = max(n % 20, 15)
            expected.append((n, key, totals.get(key, 0), last_ids.get(key)))
            totals[key], last_ids[key] = totals.get(key, 0) + n * 37 % 101, n
        assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    "nearest, farthest", [(timedelta(0), -HOUR), (TIME_RESOLUTION, 2 * HOUR)]
)
def test_nearest_event_matches_brute_force(spark, nearest, farthest):
    (left_rows, left_df), (event_rows, events_df) = _make_timestamped_data(
        spark, 1, 300
    ), _make_timestamped_data(spark, 2, 120)
    joined_df = join_nearest_event(
        left_df,
        events_df.toDF("event", "key", "event_time", "event_value"),
        ["key"],
        row_id="id",
        row_time="time",
        event_time="event_time",
        nearest=nearest,
        farthest=farthest,
        prefer_lowest=F.col("event"),
    )
    min_offset, max_offset = sorted([nearest, farthest])
    expected = []
    for n, key, time, _ in left_rows:
        offsets = [
            (t - time, event)
            for event, k, t, _ in event_rows
            if key is not None and k == key
        ]
        candidates = [
            (abs(offset), event)
            for offset, event in offsets
            if min_offset <= offset <= max_offset
        ]
        expected.append((n, min(candidates)[1] if candidates else None))
    assert collect_sorted_rows(joined_df, "id", "event") == expected


@pytest.mark.parametrize("start, end", [(HOUR / 3, 2 * HOUR), (-HOUR, timedelta(0))])
def test_events_in_range_match_brute_force(spark, start, end):
    (left_rows, left_df), (event_rows, events_df) = _make_timestamped_data(
        spark, 3, 300
    ), _make_timestamped_data(spark, 4, 250)
    aggregated_df = aggregate_events_in_range(
        left_df,
        events_df,
        {"seen": ["key"]},
        row_id="id",
        row_time="time",
        event_time="time",
        start=start,
        end=end,
        measure="value",
    )
    summaries = dict(aggregated_df.select("id", "seen").collect())
    for n, key, time, _ in left_rows:
        matching_events = [
            (t, v) for _, k, t, v in event_rows if key is not None and k == key
        ]
        events_in_range = [
            (t, v) for t, v in matching_events if start <= t - time <= end
        ]
        times = [*sorted(t for t, _ in events_in_range), None]
        max_value = max((v for _, v in events_in_range if v), default=None)
        assert summaries[n] == (
            (len(events_in_range), times[0], times[1], max_value)
            if events_in_range
            else None
        )


def test_connected_components_on_long_chains_with_permuted_ids(spark):
    def to_node_id(position):
        return position * 389 % 601

    edge_positions = spark.range(599).where("id != 299")
    edges = edge_positions.select(
        to_node_id(F.col("id")).alias("a"), to_node_id(F.col("id") + 1).alias("b")
    )
    components = [
        [to_node_id(n) for n in range(start, start + 300)] for start in (0, 300)
    ]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_same_rows(collect_sorted_rows(graph.connected_components(edges)), expected)


def test_finds_roots_of_deep_trees(spark):
    roots_df = graph.find_tree_roots(
        spark.range(700).selectExpr("id AS node", "if(id > 1, id - 2, NULL) AS parent")
    )
    assert collect_sorted_rows(roots_df, "node", "root", "depth") == [
        (n, n % 2, n // 2) for n in range(700)
    ]
