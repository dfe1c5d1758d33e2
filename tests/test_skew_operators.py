"""Test the operators for skewed keys and deep hierarchies against pure Python reference results."""

import random
from collections import Counter

import pytest

from classmill.frames import collect_bounded
from classmill.operators import joins, ordered
from classmill.operators.ancestry import find_roots
from classmill.operators.joins import LookupTable
from classmill.operators.quantiles import exact_quantiles
from tests.made_up import day


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so tests can measure partition skew."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def adaptive(spark):
    """Yield a function that overrides adaptive query execution (AQE) settings for one test."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(f"spark.sql.adaptive.{name}")
        spark.conf.set(overridden_keys[-1], value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


def get_max_partition_fraction(df) -> float:
    sizes = Counter(
        df.selectExpr("spark_partition_id()", "*").toArrow().column(0).to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_window_columns_match_python_reference(frame, any_size):
    choice = random.Random(1).choice
    keys = ["hot"] * 6 + ["it's ${cold}", None]
    times = [day(0)] * 3 + [day(1e-7), day(9), None]
    rows = [
        (choice(keys), choice(times), i, choice([None] * 12 + [i])) for i in range(300)
    ]
    result_df = ordered.with_window_columns(
        frame("key STRING, time TIMESTAMP_NTZ, id BIGINT, value BIGINT", *rows),
        ["key"],
        ["time", "id"],
        seen=ordered.running_count("value IS NOT NULL"),
        before=ordered.previous_value("value"),
        after=ordered.next_value("id"),
    )
    expected = {}
    for key in set(keys):
        key_rows = sorted(
            (r for r in rows if r[0] == key), key=lambda r: (r[1] or day(-1), r[2])
        )
        seen_values = [None]
        for (_, _, i, value), next_id in zip(
            key_rows, [*(r[2] for r in key_rows[1:]), None]
        ):
            previous_value = seen_values[-1]
            seen_values += [] if value is None else [value]
            expected[i] = (len(seen_values) - 1, previous_value, next_id)
    assert {
        row.id: (row.seen, row.before, row.after) for row in result_df.collect()
    } == expected


def test_window_distributes_hot_key_with_tied_timestamps(
    spark, large, fixed_partitions
):
    df = spark.range(2000).selectExpr("'hot' AS key", "0 AS time", "id")
    numbered_df = ordered.with_window_columns(
        df, ["key"], ["time", "id"], n=ordered.running_count()
    )
    assert numbered_df.filter("n <> id + 1").isEmpty()
    assert get_max_partition_fraction(numbered_df) < 0.3


def test_as_of_join(frame, any_size):
    choice = random.Random(2).choice
    keys = [1, 1, 1, 2, None]
    times = [*range(30), None]
    history = [(choice(keys), choice(times), i) for i in range(60)]
    probes = [(choice([*keys, 3]), choice(times), i) for i in range(200)]
    joined_df = ordered.as_of_join(
        frame("key INT, asked INT, probe INT", *probes),
        frame("key INT, since INT, entry INT", *history),
        ["key"],
        "asked",
        ["since", "entry"],
        "found",
    )

    def get_expected_entry(key, as_of):
        candidates = (
            h
            for h in history
            if None not in (*h, as_of) and h[0] == key and h[1] <= as_of
        )
        return max(candidates, default=(None, None, None))[2]

    actual = sorted(joined_df.selectExpr("probe", "found.entry").collect())
    assert actual == [(i, get_expected_entry(key, as_of)) for key, as_of, i in probes]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(spark, any_size, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(600).selectExpr(key_expr, "id")
    lookup_df = spark.range(100).selectExpr("id AS key", "id * id AS square")
    joined_df = LookupTable(lookup_df, ["key"]).join(df, how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_non_broadcast_lookup_distributes_hot_key(spark, large, fixed_partitions):
    lookup = LookupTable(
        spark.range(10).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert not lookup.is_broadcast
    assert (
        get_max_partition_fraction(
            lookup.join(spark.range(2000).selectExpr("7L AS key", "id"))
        )
        < 0.3
    )


def join_hot_key_in_one_pass(spark):
    lookup = LookupTable(
        spark.range(10).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    skewed_df = spark.range(0, 2000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 7L) AS key", "id"
    )
    return lookup.join(skewed_df, one_pass=True)


def test_one_pass_join_lets_aqe_split_hot_key(spark, large, fixed_partitions, adaptive):
    adaptive("skewJoin.skewedPartitionThresholdInBytes", "1k")
    adaptive("advisoryPartitionSizeInBytes", "1k")
    assert get_max_partition_fraction(join_hot_key_in_one_pass(spark)) < 0.3


@pytest.mark.parametrize("setting", ["enabled", "skewJoin.enabled"])
def test_hot_key_is_salted_when_aqe_skew_join_is_disabled(
    spark, large, fixed_partitions, adaptive, setting
):
    adaptive(setting, "false")
    assert get_max_partition_fraction(join_hot_key_in_one_pass(spark)) < 0.3


def test_lookup_too_large_for_hash_join_is_salted(
    spark, large, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_SHARE_BYTES", 1)
    assert get_max_partition_fraction(join_hot_key_in_one_pass(spark)) < 0.3


def test_find_roots_handles_chains_stars_and_cycles(frame, any_size):
    chain = [(i, i - 1) for i in range(40)]
    star = [(100, None), *((i, 100) for i in range(101, 160))]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    roots_df = find_roots(frame("node INT, parent INT", *chain, *star, *cycles))
    assert sorted(roots_df.collect()) == [
        *((i, 0, i) for i, _ in chain),
        *((i, 100, int(i > 100)) for i, _ in star),
        *((i, None, None) for i, _ in cycles),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_as_of_lookup(frame, any_size):
    choice = random.Random(4).choice
    keys = [1, 1, 1, 2, None]
    times = [*map(day, (1e-7, 2e-7, 900, *range(20))), None]
    history = [(choice(keys), choice(times), i, i) for i in range(60)] + [
        (3, day(5), 60, 60)
    ]
    probes = [
        (choice([*keys, 3, 4]), choice([*times, day(-1), day(999)]), i)
        for i in range(300)
    ]
    joined_df = ordered.as_of_lookup(
        frame("key INT, asked TIMESTAMP_NTZ, probe INT", *probes),
        frame("key INT, since TIMESTAMP_NTZ, turn INT, entry INT", *history),
        ["key"],
        "asked",
        ["since", "turn"],
    )

    def get_expected_row(key, as_of, probe):
        candidates = (
            h
            for h in history
            if None not in (*h, as_of) and h[0] == key and h[1] <= as_of
        )
        return key, as_of, probe, max(candidates, default=[None])[-1]

    assert joined_df.orderBy("probe").collect() == [
        get_expected_row(*probe) for probe in probes
    ]


def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    for width, should_broadcast in ((10, True), (10_000, False)):
        nested_expr = f"struct(map(id, array(array_repeat('text', {width})))) AS model"
        assert (
            LookupTable(
                spark.range(3).selectExpr("id", nested_expr), ["id"]
            ).is_broadcast
            == should_broadcast
        )


def test_each_quantile_pass_runs_one_task_per_partition(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_partitions = 4 * sc.defaultParallelism + 1
    previous_job_ids = set(tracker.getJobIdsForGroup())
    df = spark.range(0, 1001, 1, n_partitions).selectExpr("double(id) AS x")
    assert exact_quantiles(df, ["x"], [0.25, 0.5]) == [[250, 500]]
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    task_counts = {
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    }
    assert task_counts == {n_partitions, 1}
