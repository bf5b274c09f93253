"""Tests for device registry upserts and history, with hand-computed expected results."""

import pytest

from sensorlake.plans.registry.firmware import firmware_changes
from sensorlake.plans.registry.history import events_by_status, validity_periods
from sensorlake.plans.registry.upsert import CurrentDevices
from sensorlake.plans.silver.registries import clean_devices, standardise_devices
from sensorlake.sources import snapshots
from tests.building import at, build_clean_events, make_device, event, raw, update
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at


@pytest.fixture
def devices(spark):
    return clean_devices(
        raw(
            spark,
            "devices",
            [make_device("DEV_1"), make_device("DEV_2"), make_device(None)],
        )
    )


@pytest.fixture
def updates(spark):
    return lambda *rows: standardise_devices(raw(spark, "device_updates", list(rows)))


def test_late_replayed_and_interrupted_upserts_do_not_revert_newer_update(
    spark, tmp_path, devices, updates
):
    current = CurrentDevices(spark, str(tmp_path))
    current.start_from(devices)
    newer_updates = updates(
        update(at(days=2), firmware_version=None), update(at(days=2), "DEV_new")
    )
    current.upsert(newer_updates)
    current.upsert(
        newer_updates.union(updates(update(at(days=1), firmware_version="late")))
    )
    current.start_from(devices)
    with stopped_at(snapshots, "write_note"):
        current.upsert(updates(update(at(days=3), firmware_version="unfinished")))
    assert_same_rows(
        current.read().select("device_id", "firmware_version", "action"),
        [
            ("DEV_1", None, "updated"),
            ("DEV_2", "v1", "kept"),
            ("DEV_new", "v1", "inserted"),
        ],
    )


def test_only_tracked_column_changes_create_new_version(devices, updates):
    changes = updates(
        update(at(days=3)),
        update(at(days=1), device_type="gateway"),
        update(at(days=2), status="maintenance"),
        update(at(days=2), status="inactive"),
    )
    history = validity_periods(devices, changes).drop("site_id", "firmware_version")
    expected = [
        ("DEV_1", 1, "active", None, at(days=2)),
        ("DEV_1", 2, "inactive", at(days=2), at(days=3)),
        ("DEV_1", 3, "active", at(days=3), None),
        ("DEV_2", 1, "active", None, None),
    ]
    assert_same_rows(history, expected)


def test_status_applies_from_exact_update_time_and_carries_forward(
    spark, devices, updates
):
    timestamps = [at(hours=11), at(hours=12), at(days=5)]
    device_ids = ["DEV_1", "DEV_3"]
    events = build_clean_events(
        spark, [event(ts, device_id=key) for ts in timestamps for key in device_ids]
    )
    changes = updates(
        update(at(hours=12), "DEV_1", status="inactive"),
        update(at(hours=12, seconds=0.5), "DEV_3"),
    )
    counts = events_by_status(events, devices, changes).select(
        "device_id", "status", "event_count"
    )
    registered = [("DEV_1", "active", 1), ("DEV_1", "inactive", 2)]
    added_later = [("DEV_3", None, 2), ("DEV_3", "active", 1)]
    assert_same_rows(counts, registered + added_later)


def test_firmware_period_counts_towards_both_adjacent_changes(spark, devices, updates):
    events = [
        event(at(days=0)),
        event(at(days=1), alert_type="offline"),
        event(at(days=2)),
    ]
    changes = updates(
        update(at(days=1), firmware_version="v2"),
        update(at(days=2), firmware_version="v2", status="inactive"),
        update(at(days=3), firmware_version=None),
    )
    expected = [
        ("v1", "v2", 1, 0, 1, 0, 2, 1, 0.5),
        ("v2", None, 0, 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        firmware_changes(build_clean_events(spark, events), devices, changes), expected
    )


def test_alert_rate_excludes_devices_seen_on_only_one_side_of_change(
    spark, devices, updates
):
    non_alerts = [event(at(days=0)), event(at(days=2))]
    events = build_clean_events(
        spark, [*non_alerts, event(at(days=2), device_id="DEV_2", alert_type="offline")]
    )
    changes = updates(
        *(
            update(at(days=1), device_id, firmware_version="v2")
            for device_id in ("DEV_1", "DEV_2")
        )
    )
    assert_same_rows(
        firmware_changes(events, devices, changes),
        [("v1", "v2", 1, 1, 1, 0, 1, 0, 0.0)],
    )
