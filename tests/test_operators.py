"""Test generic operators against brute-force implementations on skewed inputs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from farehouse.operators import timeline
from farehouse.operators.frequent import frequent_items
from farehouse.operators.joins import join_null_safe
from farehouse.operators.parallel import run_in_parallel
from farehouse.operators.quantiles import exact_percentiles
from farehouse.operators.scratch import materialize, materialized
from farehouse.operators.scratch import Scratch
from farehouse.operators.timeline import merge_periods, peak_overlaps, match_next_offer
from farehouse.operators.versions import latest_per_key, build_version_history
from farehouse.sources.filesystem import Location
from tests.compare import collect_sorted_tuples
from tests.rows import NAN, create_df


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


@pytest.fixture(
    params=[timeline.CROWDED_EVENTS, 15], ids=["whole blocks", "crowded blocks"]
)
def crowding(request, monkeypatch) -> None:
    monkeypatch.setattr(timeline, "CROWDED_EVENTS", request.param)
    monkeypatch.setattr(timeline, "PIECE_LENGTH", 3)


def test_latest_per_key_ranks_nulls_lowest_and_deduplicates_ties(spark):
    df = create_df(
        spark,
        [(None, 1), (None, 2), (None, 2), (1, None), (1, -5), (2, None)],
        key="bigint",
        rank="bigint",
    )
    assert collect_sorted_tuples(latest_per_key(df, ["key"], ["rank"])) == [
        (None, 2),
        (1, -5),
        (2, None),
    ]


def test_version_history_adds_version_only_when_value_changes(spark):
    loads = [
        (1, 1, 9.0),
        (1, 2, None),
        (2, 1, None),
        (3, 1, 0.0),
        (4, 1, -0.0),
        (5, 1, NAN),
        (6, 1, NAN),
        (7, 1, 0.0),
    ]
    df = create_df(
        spark,
        [(None, *load) for load in loads],
        key="bigint",
        stamp="bigint",
        row="bigint",
        value="double",
    )
    history_df = build_version_history(df, ["key"], "stamp", ["value"], ["row"])
    assert collect_sorted_tuples(
        history_df, "version_no", "valid_from", "valid_to"
    ) == [(1, 1, 3), (2, 3, 5), (3, 5, 7), (4, 7, None)]


def test_null_safe_join_matches_null_to_null_but_not_zero(spark):
    left_df = create_df(spark, [(None,), (0,)], key="bigint")
    right_df = create_df(spark, [(None, "found")], key="bigint", text="string")
    assert collect_sorted_tuples(
        join_null_safe(left_df, right_df, ["key"], "left")
    ) == [(None, "found"), (0, None)]


def test_exact_percentiles_match_nearest_rank(spark, draw):
    rows = [
        (draw.choice([None, None, 1, draw.randrange(40)]), draw.randrange(-5, 60))
        for _ in range(900)
    ]
    groups = defaultdict(list)
    percents = {"low": 1, "median": 50, "high": 99, "top": 100}
    for key, value in rows:
        groups[key].append(value)
    expected = {
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(len(group) * percent / 100) - 1]
                for percent in percents.values()
            ),
        )
        for key, group in groups.items()
    }
    result_df = exact_percentiles(
        create_df(spark, rows, key="bigint", value="bigint"), ["key"], "value", percents
    )
    assert set(collect_sorted_tuples(result_df)) == expected


def test_peak_overlaps_count_intervals_across_blocks_and_periods(spark, draw, crowding):
    starts = [
        draw.choice([0, draw.randrange(-20, 20), draw.randrange(-200, 200)])
        for _ in range(300)
    ]
    intervals = [(start, start + draw.choice([1, 7, 30, 500])) for start in starts]
    expected = []
    for period in sorted({start // 14 for start in starts}):
        timestamps = sorted(start for start in starts if start // 14 == period)
        counts = [
            sum(start <= ts < end for start, end in intervals) for ts in timestamps
        ]
        expected.append(
            (timestamps[counts.index(max(counts))], len(timestamps), max(counts))
        )
    df = create_df(spark, intervals, start="bigint", end="bigint")
    assert (
        collect_sorted_tuples(peak_overlaps(df, period=14, block_length=7)) == expected
    )


def test_requests_match_first_strictly_later_offer(spark, draw, crowding):
    events = [
        (draw.choice([1, 1, 2]), draw.randrange(-150, 150), draw.random() < 0.2)
        for _ in range(500)
    ]
    horizon = 10
    expected = []
    for (key, request_ts), count in Counter(
        (key, ts) for key, ts, is_offer in events if not is_offer
    ).items():
        waits = [
            ts - request_ts
            for event_key, ts, is_offer in events
            if is_offer and event_key == key and 0 < ts - request_ts < horizon
        ]
        expected.append((key, request_ts, count, min(waits, default=None)))
    df = create_df(spark, events, key="bigint", instant="bigint", is_offer="boolean")
    assert collect_sorted_tuples(match_next_offer(df, "key", horizon)) == sorted(
        expected
    )


def test_merge_periods_matches_sequential_interval_merge(spark, draw):
    starts = [(draw.choice([1, 1, 2]), draw.randrange(-900, 900)) for _ in range(300)]
    max_gap = 6
    periods = [
        (key, start, start + draw.choice([0, 0, 0, 3, 40]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, event_count in sorted(periods):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            event_count = event_count + prev_count
        expected.append((key, start, end, event_count))
    df = create_df(
        spark, periods, key="bigint", first="bigint", last="bigint", events="bigint"
    )
    assert collect_sorted_tuples(merge_periods(df, ["key"], max_gap)) == expected


def test_frequent_items_stay_within_error_bounds_when_counter_capacity_is_exceeded(
    spark, draw
):
    error = 0.01
    items = [int(draw.paretovariate(0.3)) % 10**9 for _ in range(60_000)]
    counts = Counter(items)
    error_bound = error * len(items)
    df = create_df(spark, [(item,) for item in items], item="bigint").repartition(3)
    actual = collect_sorted_tuples(frequent_items(df, ["item"], error))
    assert {item for item, count in counts.items() if count >= 2 * error_bound} <= {
        item for item, _, _ in actual
    }
    for item, estimate, total in actual:
        assert total == len(items)
        assert error_bound <= estimate <= counts[item] < estimate + error_bound


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with materialized(session.range(3)) as df:
        assert df.count() == 3
    assert list(tmp_path.iterdir()) == []
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


def test_run_in_parallel_raises_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_scratch_deletes_intermediate_state_and_retains_final_result(spark):
    with Scratch() as scratch:
        initial_df = scratch.keep(spark.range(3))
        unused_df = scratch.keep(spark.range(1))
        files = [Location(spark, df.inputFiles()[0]) for df in (initial_df, unused_df)]
        result_df = scratch.hand_over(
            scratch.advance(initial_df, initial_df.where("id > 0"))
        )
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists() and collect_sorted_tuples(result_df) == [(1,), (2,)]
