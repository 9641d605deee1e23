"""Tests that skew handling distributes hot keys across tasks without changing results."""

import json
import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from statistics import median

import pytest
from pyspark.sql import functions as F

from starcast.cli import discover_jobs
from starcast.operators import ordering, skew
from starcast.session import session_settings
from starcast.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    with_line_numbers,
    get_physical_plan,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 3000


@pytest.fixture(scope="module")
def facts():
    """Return (id, key, time) rows where half share one key and most of those share a timestamp."""
    rng = random.Random(1)
    ids = rng.sample(range(-(2**62), 2**62 - 1), N_ROWS)
    return [
        (
            (id_, "hot", rng.choice([5, 5, 5, rng.randrange(50)]))
            if i % 2
            else (id_, f"k{rng.randrange(400)}", rng.randrange(5))
        )
        for i, id_ in enumerate(ids)
    ]


@pytest.fixture
def frame(spark, facts):
    return spark.createDataFrame(facts, "id bigint, key string, time bigint")


def largest_partition_share(df):
    return (
        max(Counter(collect_rows(df.select(F.spark_partition_id()))).values()) / N_ROWS
    )


def test_find_hot_keys_detects_only_skewed_key(frame):
    hot_keys = skew.find_hot_keys(frame, ["key"])
    assert collect_rows(frame.filter(hot_keys.matches()).select("key").distinct()) == [
        ("hot",)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, frame, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("x", 4)], ["key", "value"]
    )
    assert_same_rows(
        skew.skew_join(frame, lookup_df, ["key"], how),
        frame.join(lookup_df, "key", how),
    )


def test_skew_join_distributes_hot_key_across_partitions(frame):
    lookup_df = frame.groupBy("key").count()
    assert largest_partition_share(frame.join(lookup_df, "key")) >= 0.5
    assert (
        largest_partition_share(skew.skew_join(frame, lookup_df, ["key"], "inner"))
        < 0.25
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skew_join_prefilters_large_table_with_semi_join(spark, how):
    large_df = materialize(
        spark.range(200_000).selectExpr("id AS key", "hash(id) AS value")
    )
    small_df = materialize(spark.range(-2, 3, numPartitions=1).toDF("key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = skew.skew_join(small_df, large_df, ["key"], how)
        assert "LeftSemi" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, small_df.join(large_df, "key", how))


def test_skew_join_rejects_join_types_that_emit_replicated_rows(frame):
    with pytest.raises(ValueError):
        skew.skew_join(frame, frame, ["key"], "full")


def test_tiled_join_emits_each_pair_once(spark):
    rows = [
        (key, size, item)
        for key, size in (("big", 400), ("small", 3))
        for item in range(size)
    ]
    left_df = spark.createDataFrame(rows, "key string, size int, a int")
    joined_df = skew.join_in_tiles(
        left_df, left_df.withColumnRenamed("a", "b"), "key", "size", "a"
    )
    assert joined_df.count() == joined_df.distinct().count() == 400**2 + 3**2
    assert (
        joined_df.filter("key = 'big'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_running_totals_continue_across_blocks(frame, facts):
    totals_df = ordering.running_totals(
        frame, ["key"], ["id"], {"before": F.col("time")}
    )
    expected, totals_by_key = [], Counter()
    for id_, key, time in sorted(facts):
        expected.append((id_, totals_by_key[key]))
        totals_by_key[key] += time
    assert_same_rows(totals_df.select("id", "before"), expected)
    assert largest_partition_share(totals_df.filter("before >= 0")) < 0.25


def test_history_totals_exclude_and_distribute_tied_timestamps(frame, facts):
    history_df = ordering.history_totals(
        frame, "time", "id", {"key": {"earlier": F.lit(1)}}
    )
    key_time_counts = Counter((key, time) for _, key, time in facts)
    expected = [
        (id_, sum(key_time_counts[key, t] for t in range(time)))
        for id_, key, time in facts
    ]
    assert_same_rows(history_df.select("id", "earlier"), expected)
    assert largest_partition_share(history_df.filter("earlier >= 0")) < 0.25


def test_global_row_numbers_are_consecutive_across_partitions(frame, facts):
    numbered_df = ordering.add_global_row_number(frame, ["id"], "n")
    expected = [(row[0], row_number) for row_number, row in enumerate(sorted(facts), 1)]
    assert_same_rows(numbered_df.select("id", "n"), expected)
    assert largest_partition_share(numbered_df.filter("n > 0")) < 0.3


def test_hundreds_of_hot_keys_are_all_salted(spark):
    df = spark.range(31_000).selectExpr("id", "if(id < 30000, id % 300, id) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        hot_keys = skew.find_hot_keys(df, ["key"])
    assert (
        len(hot_keys.pieces) == 300
        and df.filter(hot_keys.salt_count() > 1).count() == 30_000
    )


@contextmanager
def shuffle_reads(spark, folder):
    """Yield a dict of stage ID to shuffle records read per task, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    reads_by_stage = defaultdict(list)
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield reads_by_stage
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            reads_by_stage[event["Stage ID"]].append(metrics["Total Records Read"])


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables where one business (in the raw CSV, one user-business pair) has half the rows."""
    rng, n_users = random.Random(2), 12_000

    def generate_ratings():
        businesses = (
            rng.choice(["hot", f"b{rng.randrange(3000)}"]) for _ in range(2 * n_users)
        )
        return [
            (f"u{n // 2}", b, float(rng.randint(1, 5)))
            for n, b in enumerate(businesses)
        ]

    def generate_friends():
        return ", ".join(f"u{rng.randrange(n_users)}" for _ in range(4))

    lines = (
        f"{'u0' if b == 'hot' else u},{b},{stars}" for u, b, stars in generate_ratings()
    )
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        train_ratings=with_line_numbers(generate_ratings()),
        holdout_pairs=with_line_numbers(generate_ratings()),
        user_profiles=[
            {"line_no": n, "user_id": f"u{n}", "friends": generate_friends()}
            for n in range(n_users)
        ],
        csv_lines=with_line_numbers(("train.csv", line) for line in lines),
    )


@pytest.mark.parametrize("name", ["friend_rating_feature"])
def test_task_shuffle_reads_stay_within_three_times_median(
    spark, skewed_dir, tmp_path, name
):
    with shuffle_reads(spark, tmp_path) as reads_by_stage:
        discover_jobs()[name](spark, skewed_dir).write.format("noop").mode(
            "append"
        ).save()
    large_stages = [
        [n for n in counts if n]
        for counts in reads_by_stage.values()
        if max(counts) > 2000
    ]
    assert large_stages and not [
        counts
        for counts in large_stages
        if len(counts) < 4 or max(counts) > 3 * median(counts)
    ]
