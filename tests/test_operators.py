"""Compare generic operators with pure Python results. Low thresholds force the large-group code paths."""

import statistics
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sensorlake.operators.components import connected_components
from sensorlake.operators.dedup import (
    keep_first,
    keep_last,
    deduplicate_within_partitions,
)
from sensorlake.operators.joins import lookup, measured_lookup, salted_lookup
from sensorlake.operators.medians import (
    compress_tails,
    running_medians,
    weighted_median,
)
from sensorlake.operators.outliers import SigmaClipConfig, sigma_clip
from sensorlake.operators.ranking import numbered
from sensorlake.operators.sampling import deterministic_sample
from sensorlake.operators.sessions import sessionize
from sensorlake.operators.timelines import with_neighbours
from sensorlake.sources.scratch import materialise
from tests.building import at, create_df
from tests.comparing import assert_same_rows, find_connected_components, to_tuples


def test_keep_first_and_last_preserve_whole_rows_and_group_null_keys(spark):
    rows = [("a", 2, None), ("a", 1, "x"), (None, 4, "z"), (None, 3, "y")]
    df = create_df(spark, "key string, line int, value string", rows)
    assert_same_rows(keep_first(df, ["key"], ["line"]), [("a", 1, "x"), (None, 3, "y")])
    last_df = keep_last(df, ["key"], ["line"], copies=F.count("*"))
    assert_same_rows(last_df, [("a", 2, None, 2), (None, 4, "z", 2)])


def test_deduplicate_within_partitions_keeps_one_copy_per_partition(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "nullif(id % 2, 0)", "string(NULL)"
    )
    assert_same_rows(
        deduplicate_within_partitions(df.toDF("a", "b")), [(None, None), (1, None)] * 2
    )


@pytest.mark.parametrize("join", [lookup, measured_lookup, salted_lookup])
def test_lookup_joins_are_null_safe_only_when_requested(spark, join):
    df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        join(df, lookup_df, ["key"]), [("a", 1), ("b", None), (None, None)]
    )
    null_safe_df = join(df, lookup_df, ["key"], match_nulls=True)
    assert_same_rows(null_safe_df, [("a", 1), ("b", None), (None, 2)])


def test_row_numbers_are_consecutive_across_partitions(new_session):
    session = new_session(
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 7}
    )
    result_df = numbered(session.range(500, numPartitions=3), desc("id"))
    assert_same_rows(result_df, enumerate(reversed(range(500)), start=1))


def test_compress_tails_bounds_group_size_and_preserves_exact_median(spark):
    rng = Random(1)
    groups = {
        "smooth": [(rng.gauss(0, 1), rng.randint(1, 3)) for _ in range(5_000)],
        "tied": [(7.0, 1)] * 900 + [(rng.random() * 20, 1) for _ in range(900)],
        "split": [(scale * (1e6 + n), 1) for scale in (-1.0, 2.0) for n in range(500)],
        "lopsided": [(float(n), 1) for n in range(400)] + [(1e9, 399)],
        None: [(1.0, 1), (None, 5), (2.0, 1)],
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    df = create_df(spark, "key string, value double, weight bigint", rows)

    compressed_groups = compress_tails(df, ["key"], max_values=64).groupBy("key")
    summary_df = compressed_groups.agg(
        weighted_median(), F.sum("weight"), F.count("*") <= 64
    )

    def build_expected_row(key):
        expanded = [value for value, weight in groups[key] for _ in range(weight)]
        return (
            key,
            statistics.median(x for x in expanded if x is not None),
            len(expanded),
            True,
        )

    assert_same_rows(summary_df, map(build_expected_row, groups))


@pytest.mark.parametrize("max_values", [64, 10_000], ids=["folded", "sorted"])
def test_running_medians_include_all_previous_steps(spark, max_values):
    rng = Random(2)
    steps = [0, 1, 2, 3] * 150
    rows = [
        ("busy", step, rng.gauss(10 * step, 5), rng.randint(1, 3)) for step in steps
    ]
    rows += [("late", 2, 1.0, 1), ("late", 3, 4.0, 1)]
    df = create_df(spark, "key string, step int, value double, weight bigint", rows)
    cumulative_values = defaultdict(list)
    for key, first_step, value, weight in rows:
        for step in range(first_step, 5):
            cumulative_values[key, step] += [value] * weight
    expected = [
        (*group, statistics.median(values))
        for group, values in cumulative_values.items()
    ]
    assert_same_rows(running_medians(df, "key", 5, max_values), expected)


def _compute_clipped_stats(values, config):
    inliers, passes = values, 0
    while passes < config.max_passes:
        mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
        next_inliers = [
            x for x in inliers if abs(x - mean) <= config.deviations * stddev + 1e-9
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, passes = next_inliers, passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        statistics.fmean(inliers),
        statistics.pstdev(inliers),
    )


@pytest.mark.parametrize("max_values_in_row", [1, 10_000], ids=["by passes", "in rows"])
def test_sigma_clip_stops_at_convergence_or_max_passes(spark, max_values_in_row):
    groups = {
        "constant": [0.1] * 7,
        "on the limit": [0.0] * 9 + [10.0],
        "one glitch": [0.1] * 30 + [100.0],
        "never settles": [0.0] * 60 + [10.0**power for power in range(6)],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_df(
        spark, "key string, x double", [*rows, (None, 1.0), ("unmeasured", None)]
    )
    config = SigmaClipConfig(max_passes=3)
    expected = [
        (key, *_compute_clipped_stats(group, config)) for key, group in groups.items()
    ]
    assert_same_rows(sigma_clip(df, "key", "x", config, max_values_in_row), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = list(pairwise(rng.sample(range(150), 150)))
    edges += [(350, spoke) for spoke in range(200, 400)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    result_df = connected_components(
        create_df(spark, "a long, b long", [*edges, (900, None)]), "a", "b"
    )
    expected = [
        (node, min(nodes))
        for nodes in find_connected_components(edges)
        for node in nodes
    ]
    assert_same_rows(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected
            if node != component_id
        ],
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    seconds = [0, 0, 60, 119, 179, 240, 1_000]
    df = create_df(
        spark, "key string, ts timestamp_ntz", [("a", at(seconds=n)) for n in seconds]
    )
    sessions = [(0, 179, 5), (240, 240, 1), (1_000, 1_000, 1)]
    expected = [
        ("a", at(seconds=start), at(seconds=end), count)
        for start, end, count in sessions
    ]
    assert_same_rows(sessionize(df, ["key"], "ts", gap=60), expected)


def test_neighbours_are_found_across_empty_time_buckets(spark):
    rng, rows, expected = Random(4), [], []
    for key in "ab":
        seconds = sorted(rng.sample(range(600), 60))
        series = [rng.choice([None, None, None, second]) for second in seconds]
        for index, (second, value) in enumerate(zip(seconds, series, strict=True)):
            prev_value = next(
                (x for x in reversed(series[:index]) if x is not None), None
            )
            next_value = next((x for x in series[index + 1 :] if x is not None), None)
            rows.append((key, at(seconds=second), value))
            expected.append((*rows[-1], prev_value, next_value, index + 1))
    df = create_df(spark, "key string, ts timestamp_ntz, x int", rows)
    neighbour_cols = {"earlier": {"before": col("x")}, "later": {"after": col("x")}}
    result_df = with_neighbours(
        df, ["key"], "ts", position="n", slice_seconds=20, **neighbour_cols
    )
    assert_same_rows(result_df, expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5_000)
    sample = to_tuples(deterministic_sample(df, 50, seed=1, identity=["id"]))
    assert [position for position, _ in sample] == list(range(1, 51))
    assert sample == to_tuples(
        deterministic_sample(df.repartition(7), 50, seed=1, identity=["id"])
    )
    assert sample != to_tuples(deterministic_sample(df, 50, seed=2, identity=["id"]))


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    for part in range(2):
        values = [None] * 5_000 + list(range(part, 20_000, 2))
        pq.write_table(pa.table({"x": values}), tmp_path / f"{part}.parquet")
    df = spark.read.parquet(str(tmp_path))
    sample_counts = Counter(
        value for _, value in to_tuples(deterministic_sample(df, 600, seed=1))
    )
    assert sample_counts.pop(None) == pytest.approx(200, abs=45)
    assert set(sample_counts.values()) == {1}


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    rows = [(1, None), (1, None), (None, 1)]
    df = materialise(create_df(spark, "a int, b int", rows), "rows")
    assert_same_rows(deterministic_sample(df, 10, seed=1).drop("position"), rows)
