"""Tests for data quality job behaviour that the SQL cross-checks cannot cover."""

import time
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from sensorlake.plans.quality.queries import event_sample, silver_reconciliation
from sensorlake.plans.quality.reconciliation import FillPolicy, reconcile
from sensorlake.plans.quality.recovery import recovered_sites
from sensorlake.plans.quality.validation import ValidatedEvents
from sensorlake.plans.silver.events import clean_events
from sensorlake.plans.silver.registries import clean_devices, clean_sites
from sensorlake.sources.raw import read_raw
from sensorlake.sources.scratch import materialise
from tests.building import at, build_clean_events, make_device, event, raw, site
from tests.comparing import assert_same_rows, to_tuples


def test_every_row_is_stored_unchanged_in_exactly_one_table(
    spark, awkward_dir, tmp_path
):
    events = read_raw(spark, awkward_dir, "sensor_events")
    validated = ValidatedEvents(spark, str(tmp_path))
    validated.write(events)
    accepted = validated.accepted()
    quarantined = validated.quarantined()
    assert not accepted.isEmpty()
    assert_same_rows(accepted.union(quarantined.drop("failed_rules")), events)

    validated.write(
        raw(spark, "sensor_events", [event(site_id=None, battery_pct=100.1)])
    )
    assert validated.accepted().isEmpty()
    assert validated.quarantined().first().failed_rules == [
        "missing_site",
        "battery_range",
    ]


def test_validation_writes_both_tables_without_buffering_all_task_input(
    spark, tmp_path
):
    def yield_then_wait_for_writes(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len({path.parent.name for path in tmp_path.rglob("*.parquet")}) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.05)

    events = raw(
        spark, "sensor_events", [event(), event(site_id=None)] * 15_000
    ).coalesce(1)
    validated = ValidatedEvents(spark, str(tmp_path))
    validated.write(events.mapInArrow(yield_then_wait_for_writes, events.schema))
    assert validated.accepted().count() == validated.quarantined().count() == 15_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def build_silver_test_data(spark, events):
    """Return the raw events, an empty device registry and the silver events from a full build."""
    raw_df = raw(spark, "sensor_events", events)
    devices = clean_devices(raw(spark, "devices", []))
    return raw_df, devices, materialise(clean_events(raw_df, devices), "silver")


def test_reconciliation_detects_missing_duplicated_modified_and_unexpected_events(
    spark,
):
    intact, missing, duplicated, modified, unexpected = (
        event(at(days=day)) for day in range(5)
    )
    raw_df = raw(
        spark, "sensor_events", [intact, intact, missing, duplicated, modified]
    )
    _, devices, silver_df = build_silver_test_data(
        spark, [intact, duplicated, modified | {"temperature_c": 20.01}, unexpected]
    )
    report = reconcile(
        raw_df, devices, silver_df.union(silver_df.where("day(event_date) = 3"))
    )
    assert to_tuples(report.orderBy("event_date").drop("event_date")) == [
        (2, 1, 1, 0, 0, True),
        (1, 0, 0, 1, 0, False),
        (1, 0, 2, 0, 1, False),
        (1, 0, 1, 1, 1, False),
        (0, 0, 1, 0, 1, False),
    ]


def test_reconciliation_checks_derived_columns_and_imputed_values(spark):
    raw_df, devices, silver_df = build_silver_test_data(
        spark, [event(at(hours=5)), event(battery_pct=None)]
    )

    def is_reconciled(column, expression, fill_policy=FillPolicy.MEDIAN):
        return (
            reconcile(
                raw_df,
                devices,
                silver_df.withColumn(column, expr(expression)),
                fill_policy,
            )
            .first()
            .reconciled
        )

    non_median_fill = ("battery_pct", "if(battery_pct_is_null, -5, battery_pct)")
    assert is_reconciled("event_hour", "event_hour")
    assert not is_reconciled("event_hour", "0")
    assert not is_reconciled("device_is_inactive", "NOT device_is_inactive")
    assert not is_reconciled(*non_median_fill)
    assert not is_reconciled(*non_median_fill, FillPolicy.NONE)
    assert is_reconciled(*non_median_fill, FillPolicy.ANY)


def test_sample_table_has_reconciled_and_unreconciled_dates(spark, small_dir):
    assert {
        row.reconciled for row in silver_reconciliation(spark, small_dir).collect()
    } == {True, False}


def test_site_recovery_prefers_spelling_match_unless_ambiguous(spark):
    sites = clean_sites(
        raw(
            spark,
            "site_master",
            [site(site_id) for site_id in ("A", "B", "Twin", "TWIN")],
        )
    )
    registry = [
        make_device("DEV_1", site_id="B"),
        make_device("DEV_2", site_id="Unlisted"),
    ]
    devices = clean_devices(raw(spark, "devices", registry))
    cases = {
        ("DEV_1", " a"): ("A", "spelling"),
        ("DEV_1", None): ("B", "registry"),
        ("dev_1", "twin"): ("B", "registry"),
        ("DEV_2", "Unlisted"): (None, "missing_from_site_file"),
        ("DEV_2", "Other"): (None, None),
        (None, "C"): (None, None),
    }
    pairs = [("DEV_1", "A"), *cases]
    events = build_clean_events(
        spark, [event(device_id=pair[0], site_id=pair[1]) for pair in pairs]
    )
    expected = [(*pair, *outcome, 1) for pair, outcome in cases.items()]
    assert_same_rows(recovered_sites(events, devices, sites), expected)


def test_sample_is_representative_subset_of_input(spark, small_dir):
    events = read_raw(spark, small_dir, "sensor_events")
    sample = event_sample(spark, small_dir)
    population, sampled = to_tuples(events), to_tuples(sample)
    assert [row[0] for row in sampled] == list(range(1, 201))
    assert Counter(repr(row[1:]) for row in sampled) <= Counter(map(repr, population))

    population = pd.DataFrame(population, columns=events.columns)
    sampled = pd.DataFrame(sampled, columns=sample.columns)
    for feature in (lambda pdf: pdf.site_id, lambda pdf: pdf.received_at.dt.date):
        expected, actual = (
            feature(pdf).value_counts(normalize=True) for pdf in (population, sampled)
        )
        assert expected.sub(actual, fill_value=0).abs().max() < 0.1
    assert sampled.position.corr(sampled.received_at.rank()) == pytest.approx(
        0, abs=0.25
    )
