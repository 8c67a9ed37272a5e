"""Test generic operators against brute-force results, using small blocks to exercise block boundaries."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id, when

from tests.support import assert_same_rows, at, rows
from wickwatch.operators.joins import (
    asof_join,
    salt_skewed_keys,
    lookup_join,
    salted_join,
)
from wickwatch.operators.ordered import (
    Ordering,
    with_preceding_max,
    top_n_per_key,
    with_row_number,
    with_running_totals,
    with_long_lag_lead,
    with_lag_lead,
)
from wickwatch.operators.percentiles import exact_percentiles
from wickwatch.operators.result_cache import find_cache_misses, with_serving_miss
from wickwatch.operators.spans import compute_overlap_depth, merge_spans
from wickwatch.session import default_settings


@pytest.fixture(scope="module")
def sequences():
    """Return sorted (time, value) pairs for a dense key, a sparse key and a single-row key."""
    rng = random.Random(1)
    times = {
        "dense": rng.sample(range(300), 200),
        "sparse": rng.sample(range(2000), 30),
        "lone": [7],
    }
    return {
        key: [(time, rng.randint(-9, 9)) for time in sorted(key_times)]
        for key, key_times in times.items()
    }


@pytest.fixture(scope="module")
def frame(spark, sequences):
    records = [(key, *entry) for key, entries in sequences.items() for entry in entries]
    random.Random(2).shuffle(records)
    return spark.createDataFrame(records, "key string, time long, value long")


@pytest.fixture(scope="module")
def ordering(spark):
    return Ordering(keys=["key"], order=["time"], block=floor(col("time") / 10))


@pytest.fixture
def small_shares(monkeypatch):
    """Lower the skew thresholds so that keys with only a few rows are salted."""
    monkeypatch.setattr("wickwatch.operators.joins.ROWS_PER_SHARE", 5)
    monkeypatch.setattr("wickwatch.operators.joins.HEAVY_BLOCK_MIN_BYTES", 0)


def value_at(entries, index):
    return entries[index][1] if 0 <= index < len(entries) else None


def test_running_totals_carry_across_blocks(frame, ordering, sequences):
    expected = [
        (key, time, total)
        for key, entries in sequences.items()
        for (time, _), total in zip(entries, accumulate(value for _, value in entries))
    ]
    assert rows(
        with_running_totals(frame, ordering, total=col("value")), "key", "time", "total"
    ) == sorted(expected)


def test_preceding_max_excludes_current_row(frame, ordering, sequences):
    expected = [
        (key, time, max((value for _, value in entries[:index]), default=None))
        for key, entries in sequences.items()
        for index, (time, _) in enumerate(entries)
    ]
    assert rows(
        with_preceding_max(frame, ordering, peak=col("value")), "key", "time", "peak"
    ) == sorted(expected)


def test_row_number_adds_position_and_group_size(frame, ordering, sequences):
    expected = [
        (key, time, index + 1, len(entries))
        for key, entries in sequences.items()
        for index, (time, _) in enumerate(entries)
    ]
    result = with_row_number(frame, ordering, "position", "length")
    assert rows(result, "key", "time", "position", "length") == sorted(expected)


@pytest.mark.parametrize("offsets", [(-1,), (1,), (-1, -2), (-3, 1, 2)])
def test_lag_lead_crosses_block_boundaries(frame, ordering, sequences, offsets):
    shifts = {
        f"shift_{index}": ("value", offset) for index, offset in enumerate(offsets)
    }
    expected = [
        (key, time, *(value_at(entries, index + offset) for offset in offsets))
        for key, entries in sequences.items()
        for index, (time, _) in enumerate(entries)
    ]
    assert rows(
        with_lag_lead(frame, ordering, **shifts), "key", "time", *shifts
    ) == sorted(expected)


def test_long_lag_lead_spans_multiple_blocks(frame, ordering, sequences):
    shifts = {"long_before": ("value", -40), "after": ("value", 17)}
    numbered_df = with_row_number(frame, ordering, "position", "length")
    result = with_long_lag_lead(numbered_df, ["key"], "position", shifts, block_rows=16)
    expected = [
        (key, time, value_at(entries, index - 40), value_at(entries, index + 17))
        for key, entries in sequences.items()
        for index, (time, _) in enumerate(entries)
    ]
    assert rows(result, "key", "time", *shifts) == sorted(expected)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key_below_and_above_group_limit_threshold(spark, count):
    numbers_df = spark.range(6000).select((col("id") % 3 == 0).alias("key"), "id")
    result = rows(
        top_n_per_key(numbers_df, ["key"], [desc("id")], count), "key", "place", "id"
    )
    expected = [
        (key, index + 1, number)
        for key in (False, True)
        for index, number in enumerate(
            [n for n in range(5999, -1, -1) if (n % 3 == 0) == key][:count]
        )
    ]
    assert result == expected


@pytest.mark.parametrize("limit", [0, 2**62])
def test_lookup_join_salted_and_broadcast_results_match(spark, limit):
    facts_df = spark.range(100).select(
        "id", when(col("id") < 90, col("id") % 3).alias("key")
    )
    lookup_df = spark.range(2).select(
        col("id").alias("key"), (col("id") + 10).alias("found")
    )
    result = lookup_join(facts_df, lookup_df, "key", "id", broadcast_limit=limit)
    assert rows(result, "id", "found") == [
        (n, n % 3 + 10 if n < 90 and n % 3 < 2 else None) for n in range(100)
    ]


def test_streaming_lookup_join_distributes_skewed_key(spark, tmp_path):
    facts_df = spark.range(900).select(
        "id", when(col("id") < 800, 0).when(col("id") < 850, 7).alias("key")
    )
    lookup_df = spark.range(2).select(
        col("id").alias("key"), (col("id") + 10).alias("found")
    )
    facts_df.write.parquet(str(tmp_path / "facts"))
    stream = spark.readStream.schema(facts_df.schema).parquet(str(tmp_path / "facts"))
    joined = lookup_join(stream, lookup_df, "key", "id", broadcast_limit=0).withColumn(
        "task", spark_partition_id()
    )
    writer = joined.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        writer.start(str(tmp_path / "joined")).awaitTermination()
    result = spark.read.parquet(str(tmp_path / "joined"))
    assert rows(result, "id", "found") == [
        (n, 10 if n < 800 else None) for n in range(900)
    ]
    assert max(Counter(rows(result, "task")).values()) < 400


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_splits_skewed_key_and_preserves_rows(spark, small_shares, how):
    key = when(col("id") < 600, 0).when(col("id") < 900, col("id"))
    facts_df = spark.range(1000).select("id", key.alias("key"))
    lookup_df = spark.range(800).select(
        col("id").alias("key"), (col("id") + 10).alias("found")
    )
    result = salted_join(facts_df, lookup_df, ["key"], "id", how)
    assert rows(result) == rows(facts_df.join(lookup_df, "key", how))
    salted_df, replicated_df = salt_skewed_keys(facts_df, lookup_df, ["key"], "id")
    assert (
        max(rows(salted_df.groupBy("key", "_share").count(), "count")) < (20,)
        and replicated_df.count() == 799 + 120
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("spread_by", [None, "number"])
def test_asof_join_matches_nearest_row_within_tolerance(
    spark, small_shares, forward, spread_by
):
    rng = random.Random(3)
    left = [(rng.choice("ab"), number, rng.randrange(400)) for number in range(300)]
    right = [(rng.choice("ac"), number, rng.randrange(400)) for number in range(120)]
    schema = "key string, number long, ts timestamp_ntz"
    dfs = (
        spark.createDataFrame([(k, n, at(t)) for k, n, t in side], schema)
        for side in (left, right)
    )
    result = asof_join(
        *dfs,
        ["key"],
        "ts",
        ["ts", "number"],
        tolerance=5,
        forward=forward,
        spread_by=spread_by,
    )

    def find_nearest(key, time):
        candidates = [
            (t, n)
            for k, n, t in right
            if k == key and 0 <= (t - time if forward else time - t) <= 5
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    matches_df = result.select("number", col("match.number").alias("partner"))
    assert rows(matches_df) == [
        (number, find_nearest(key, time)) for key, number, time in left
    ]


def test_merge_spans_combines_adjacent_spans_across_days(spark):
    rng = random.Random(4)
    spans, tick = [], 0
    for _ in range(400):
        tick += rng.choice([0, 0, 0, 1, 500])
        length = rng.choice([1, 1, 40, 7000])
        spans.append(("k", tick, tick + length - 1, 1))
        tick += length
    expected = []
    for key, first, last, _ in spans:
        if expected and expected[-1][2] + 1 == first:
            expected[-1] = (key, expected[-1][1], last, expected[-1][3] + 1)
        else:
            expected.append((key, first, last, 1))
    df = spark.createDataFrame(
        spans, "key string, first_tick long, last_tick long, parts long"
    )
    assert rows(merge_spans(df, ["key"], sums=["parts"])) == expected


def test_overlap_depth_counts_spans_per_tick(spark):
    rng = random.Random(5)
    starts = [rng.randrange(9000) for _ in range(30)]
    spans = [("k", start, start + rng.choice([0, 10, 4000])) for start in starts]
    df = spark.createDataFrame(spans, "key string, first_tick long, last_tick long")
    tick_depths = [
        (tick, depth)
        for _, first, last, depth in rows(compute_overlap_depth(df, ["key"]))
        for tick in range(first, last + 1)
    ]
    assert tick_depths == sorted(
        Counter(
            tick for _, first, last in spans for tick in range(first, last + 1)
        ).items()
    )


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(6)
    groups = {
        "wide": [rng.lognormvariate(0, 3) for _ in range(2000)],
        "narrow": [1 + rng.random() * 1e-7 for _ in range(500)],
        "tied": [float(rng.choice([0, 0, 0, 5])) for _ in range(300)],
        "signed": [rng.uniform(-50, 50) for _ in range(101)],
        "pair": [1.0, 1e9],
        "lone": [4.0],
    }
    values = [(key, value) for key, group in groups.items() for value in group] + [
        ("lone", None),
        ("void", None),
    ]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.99, "greatest": 1.0}
    result = exact_percentiles(
        spark.createDataFrame(values, "key string, x double"),
        ["key"],
        col("x"),
        quantiles,
    )
    expected = [
        (key, *np.quantile(group, list(quantiles.values())).tolist())
        for key, group in sorted(groups.items())
    ]
    assert_same_rows(
        rows(result), sorted([*expected, ("void", None, None, None, None)])
    )


def test_exact_percentiles_deduplicate_by_id_and_keep_ties(spark):
    values = [("k", 1, 1.0), ("k", 2, 1.0), ("k", 3, None), *[("k", 4, 9.0)] * 5]
    df = spark.createDataFrame(values, "key string, id int, x double")
    counts = {"all": lit(True), "small": col("x") < 5}
    result = exact_percentiles(
        df, ["key"], col("x"), {"upper_quartile": 0.75}, counts, identity="id"
    )
    assert rows(result) == [("k", 4, 2, 5.0)]


@pytest.mark.parametrize("walk_limit", [10, 10_000])
def test_cache_replay_is_consistent_for_hot_and_regular_keys(spark, walk_limit):
    rng = random.Random(7)
    times = {
        b"steady": [rng.randrange(20_000) for _ in range(600)],
        b"bursts": [
            burst * 1500 + rng.randrange(800) for burst in range(8) for _ in range(9)
        ],
        b"on the dot": [
            0,
            0,
            599,
            600,
            1199,
            1200,
            1800,
            3000,
            3600,
            4200,
            4800,
            5399,
            6000,
        ],
        b"rare": [5, 604],
    }
    events = sorted(
        (time, key) for key, key_times in times.items() for time in key_times
    )
    expected, latest_miss = [], {}
    for request_no, (time, key) in enumerate(events):
        if key not in latest_miss or time >= latest_miss[key][0] + 600:
            latest_miss[key] = (time, request_no)
        expected.append((request_no, latest_miss[key][1]))
    requests_df = spark.createDataFrame(
        [(key, at(time), request_no) for request_no, (time, key) in enumerate(events)],
        "input binary, sent_at timestamp_ntz, request_no long",
    )
    served_df = with_serving_miss(
        requests_df, find_cache_misses(requests_df, walk_limit=walk_limit)
    )
    assert rows(served_df, "request_no", "served_by") == expected
