"""Test general-purpose operators against brute-force reference implementations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockhouse.operators import ordered
from dockhouse.operators.graph import connected_components, page_rank
from dockhouse.operators.joins import BROADCAST_SETTING, as_of_join, merge_rows
from dockhouse.operators.ordered import with_running_aggregate, sort_with_salt, with_lag
from dockhouse.operators.reuse import ResultCache
from dockhouse.operators.sketches import frequent_values
from tests.by_hand import reference_pagerank
from tests.compare import assert_same_rows, rows
from tests.helpers import final_plan, create_df, get_shuffle_metrics


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    if request.param == "shuffled":
        configure({BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    records = [
        (rng.choice([1, 1, 1, 2, None]), position, rng.choice([None, 1, -5, 9]))
        for position in range(300)
    ]
    return create_df(spark, "key bigint, at bigint, value bigint", records)


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregate_matches_window_function(series, aggregate):
    actual_df = with_running_aggregate(
        series, aggregate, "value", keys=["key"], order=["at"], span=F.expr("at DIV 7")
    )
    window = Window.partitionBy("key").orderBy("at")
    assert_same_rows(
        actual_df, series.withColumn("value", aggregate("value").over(window))
    )


def test_salted_sort_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(0, 16_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 7, id) AS value"
    )
    actual = rows(
        sort_with_salt(skewed_df, F.desc("value")).select(
            "value", F.spark_partition_id()
        )
    )
    assert [(value,) for value, _ in actual] == sorted(rows(skewed_df), reverse=True)
    assert len({partition_id for value, partition_id in actual if value == 7}) >= 3


def test_with_lag_matches_window_function(series):
    actual_df = with_lag(
        series, "value", "before", keys=["key"], order=["at"], span=F.expr("at DIV 7")
    )
    window = Window.partitionBy("key").orderBy("at")
    assert_same_rows(
        actual_df, series.withColumn("before", F.lag("value").over(window))
    )


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize(
    ("keys", "busy_rows", "busy_keys"),
    [
        (["key"], 1000, 9),
        (["key"], 150, 9),
        (["key"], 0, 2),
        (["key"], 0, 9),
        (["key", "value"], 0, 4),
        ([], 0, 9),
    ],
)
def test_with_lag_is_independent_of_hot_key_thresholds(
    series, monkeypatch, keys, busy_rows, busy_keys, distinct
):
    monkeypatch.setattr(ordered, "_BUSY_KEY_ROWS", busy_rows)
    monkeypatch.setattr(ordered, "_MAX_BUSY_KEYS", busy_keys)
    df = series.union(series.filter("at % 3 = 0")) if distinct else series
    actual_df = with_lag(
        df,
        "value",
        "before",
        keys=keys,
        order=["at"],
        span=F.expr("at DIV 7"),
        distinct=distinct,
    )
    window = Window.partitionBy(*keys).orderBy("at")
    assert_same_rows(
        actual_df, series.withColumn("before", F.lag("value").over(window))
    )


@pytest.mark.parametrize("busy_key", ["-1", "NULL"])
def test_with_lag_spreads_hot_key_across_partitions(spark, configure, busy_key):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(0, 120_000, 1, 4).selectExpr(
        f"IF(id % 2 = 0, {busy_key}, id % 1000) AS key", "id AS at"
    )
    actual_df = with_lag(
        skewed_df,
        "at",
        "before",
        keys=["key"],
        order=["at"],
        span=F.expr("at DIV 1000"),
    )
    partition_counts_df = actual_df.groupBy(F.spark_partition_id()).agg(
        F.expr(f"count_if(key <=> {busy_key})")
    )
    assert max(count for _, count in rows(partition_counts_df)) < 20_000


def test_with_lag_deduplicates_before_shuffle(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr("id DIV 60000 AS key", "id % 2 AS at")
    actual_df = with_lag(
        df,
        "at",
        "before",
        keys=["key"],
        order=["at"],
        span=F.expr("at DIV 7"),
        distinct=True,
    )
    assert max(shuffle.rows for shuffle in get_shuffle_metrics(actual_df)) == 8
    assert_same_rows(actual_df, [(0, 0, None), (0, 1, 0)])


@pytest.mark.parametrize(("step_seconds", "steps"), [(900, 40), (7, 400), (0.25, 400)])
def test_as_of_join_matches_brute_force_search(spark, either_join, step_seconds, steps):
    """The three data densities produce hour, minute and second buckets."""
    rng = random.Random(2)

    def generate_timestamp() -> datetime:
        days = rng.choice([0, 0, 1, 45, 4000, -20_000])
        return datetime(2014, 3, 9) + timedelta(
            days=days, seconds=step_seconds * rng.randrange(steps)
        )

    event_times = [
        None,
        datetime(1900, 1, 1),
        datetime(2020, 1, 1),
        datetime(9999, 1, 1),
    ]
    event_times += [generate_timestamp() for _ in range(300)]
    readings = [
        (generate_timestamp(), tiebreaker, rng.choice([None, "a", "b"]))
        for tiebreaker in range(2 * steps)
    ]
    joined_df = as_of_join(
        create_df(
            spark, "at timestamp_ntz", [(event_time,) for event_time in event_times]
        ),
        "at",
        create_df(
            spark,
            "read_at timestamp_ntz, tie int, value string",
            [*readings, (None, -1, "c")],
        ),
        "read_at",
        ["tie"],
    )
    expected = []
    for event_time in event_times:
        read_at, _, value = max(
            (r for r in readings if event_time and r[0] <= event_time),
            default=(None, None, None),
        )
        expected.append((event_time, read_at, value))
    assert_same_rows(joined_df, expected)


def test_merge_updates_all_matching_rows_and_inserts_new_key_once(spark, either_join):
    target_df = create_df(
        spark, "value string, key int", [("a", 1), ("b", 1), ("c", 2), ("d", None)]
    )
    updates_df = create_df(spark, "key int, value string", [(1, None), (3, "new")])
    expected = [
        *[(None, 1, "updated")] * 2,
        ("c", 2, "kept"),
        ("d", None, "kept"),
        ("new", 3, "inserted"),
    ]
    assert_same_rows(merge_rows(target_df, updates_df, ["key"]), expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_reference(spark, iterations):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 1),
        (2, 2, 5),
        (4, 3, 2),
        (-5, -5, 1),
        (0, 1, 1),
    ]
    ranks_df = page_rank(
        create_df(spark, "source bigint, target bigint, weight bigint", edges),
        iterations,
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        reference_pagerank(edges, iterations), rel=1e-12
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(600), 600)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        (-1, -1),
        (None, -2),
        (-3, None),
        (None, None),
    ]
    expected = [(node, 0, 600) for node in chain] + [
        (node, 1000, 200) for node in range(1000, 1200)
    ]
    expected += [(node, node, 1) for node in (-1, -2, -3)]
    assert_same_rows(
        connected_components(create_df(spark, "source bigint, target bigint", edges)),
        expected,
    )


@pytest.mark.parametrize("with_empty_partitions", [False, True])
def test_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, configure, with_empty_partitions
):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": not with_empty_partitions}
    )
    values_df = spark.range(
        0, 400_000, 1, 3 if with_empty_partitions else 16
    ).selectExpr(
        """CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id > 300000 THEN -3
            ELSE id END AS value"""
    )
    exact_counts = dict(
        rows(values_df.filter("value IN (-1, -3)").groupBy("value").count())
    )
    assert dict(rows(frequent_values(values_df, 0.01))) == pytest.approx(
        exact_counts, abs=1000
    )


def test_cached_result_is_reused_until_stale_or_cache_is_disabled(spark, database):
    table = database.store("numbers", spark.range(10))

    def read_large_ids():
        return table.read().filter("id > 6")

    with ResultCache() as cache:
        cache.answer(read_large_ids())
        assert "InMemoryTableScan" in final_plan(cache.answer(read_large_ids()))
        table.append(spark.range(20, 21))
        assert cache.answer(read_large_ids()).count() == 4
        table.delete_where("id = 7")
        assert cache.answer(read_large_ids()).count() == 3
        cache.set_enabled(False)
        assert "InMemoryTableScan" not in final_plan(cache.answer(read_large_ids()))
