"""Generate raw tables full of edge cases. All values, including corrupt ones, are synthetic.

Timestamps fall on and around the jobs' thresholds, at midnight and in the North American daylight
saving gap. One device sends a third of the events, and rows have exact and conflicting duplicates.
"""

import csv
import io
import math
from datetime import timedelta
from random import Random

from sensorlake.schemas import ENTITIES
from tests.building import (
    HEADERS,
    at,
    make_csv_line_rows,
    make_device,
    event,
    site,
    make_silver_event,
    update,
)

# These two sort differently by code point than by UTF-16 code unit.
_UNICODE_IDS = ["\uff5e", "\U0001f4e1"]
_DEVICE_IDS = [
    *(f"DEV_{n}" for n in range(1, 9)),
    "dev_1",
    " DEV_2",
    "",
    None,
    *_UNICODE_IDS,
]
_SITE_IDS = [*(f"SITE_{n}" for n in range(1, 9)), "site_1", "", None]
_DAY_OFFSETS = [0, 1, 2, 4, 7, 8, 9, 12]
_SECOND_OFFSETS = [
    0,
    1,
    300,
    301,
    601,
    900,
    1501,
    1800,
    1801,
    3600,
    3601,
    9000,
    85500,
    86399,
]
_ARRIVAL_DELAYS = [-60, 0, 0.25, 5, 10_800, 10_800.000001, 86_400, 345_600]
_CLOCK_RESET_TIMESTAMPS = ["0001-01-02 00:00:00", "1969-12-31 23:59:59"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "clock not set",
    "2025-03-01",
    "2025-03-01T00:00:00",
    "2025-03-01 00:00:00 ",
    "2025-03-01 00:00:00\n",
    "2025-03-01 00:00:00.5",
    "2025-3-1 00:00:00",
    "2025-02-30 00:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    "0000-00-00 00:00:00",
]
_EVENT_VALUES = {
    "temperature_c": [
        None,
        math.nan,
        -273.15,
        -50.0,
        -0.0,
        100.0,
        655.35,
        20.01,
        *[20.0] * 9,
    ],
    "battery_pct": [
        None,
        None,
        math.nan,
        -1.0,
        0.0,
        10.1,
        30.0,
        50.0,
        50.1,
        70.1,
        100.0,
        255.0,
    ],
    "signal_strength": [
        None,
        math.nan,
        999.0,
        -999.0,
        0.0,
        -120.0,
        -120.1,
        -20.0,
        -19.9,
        -72.25,
    ],
    "alert_flag": [True, False, False, None],
    "alert_type": [
        *[None, "offline", "temp_high"] * 3,
        "battery_low",
        "motion_detected",
        "\tOFFLINE\xa0",
        " Temp_High\u3000",
        "",
        " ",
        "NA",
        'fault, "dump"\r\n\\' + "x" * 5_000,
    ],
}
_DEVICE_VALUES = {
    "site_id": _SITE_IDS,
    "device_type": [
        "camera",
        " Gateway\t",
        "motion_sensor",
        "TEMPERATURE_SENSOR",
        "drone",
        None,
    ],
    "install_date": [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "09/02/2024",
        None,
    ],
    "firmware_version": ["v1", " v1\xa0", "V1", "v2", "", None],
    "status": [
        "active",
        "active",
        " ACTIVE ",
        "inactive",
        "Maintenance",
        "retired",
        None,
    ],
}
_SITE_VALUES = {
    "site_name": [
        "Depot",
        " Depot\t",
        "depot",
        'Hub, "East"',
        "Дом",
        "Yard",
        "Dock",
        " ",
        None,
    ],
    "city": ["d'ORVAL-3rd", " são paulo\xa0", "НОВЫЙ-город", "", None],
    "region": ["north", "NORTH ", "south-east", None],
    "site_category": ["office", " Retail", "WAREHOUSE", "factory", None],
}
_MALFORMED_LINES = [
    "",
    " ",
    "EVT_cut,2025-03-01 00:00:00,DEV_1",
    "EVT_long,2025-03-01 00:00:00,DEV_1,SITE_1,1,2,-30,True,offline,surplus",
    'EVT_open,2025-03-01 00:00:00,DEV_1,SITE_1,1,2,-30,True,"offline',
    'EVT_stray,2025-03-01 00:00:00,DEV"1,SITE_1,1,2,-30,True,offline',
    'EVT_after,2025-03-01 00:00:00,"DEV"_1,SITE_1,1,2,-30,True,offline',
    "EVT_unit,2025-03-01 00:00:00,DEV_1,SITE_1,1d,2,-30,True,offline",
    "EVT_padded,2025-03-01 00:00:00,DEV_1,SITE_1, 1,2,-30,True,offline",
    "EVT_endless,2025-03-01 00:00:00,DEV_1,SITE_1,Infinity,2,-30,True,offline",
    "EVT_yes,2025-03-01 00:00:00,DEV_1,SITE_1,1,2,-30,yes,offline",
    'EVT_fine,2025-03-01 00:00:00,DEV_1,"N/A",+.5e1,NaN,-30.,tRUE,"say ""hi"", twice"',
]


def _random_row(rng: Random, choices: dict[str, list]) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _random_timestamp(rng: Random):
    return at(days=rng.choice(_DAY_OFFSETS), seconds=rng.choice(_SECOND_OFFSETS))


def _events(rng: Random) -> list[dict]:
    rows = []
    bad_timestamps = 2 * (_INVALID_TIMESTAMPS + _CLOCK_RESET_TIMESTAMPS)
    for i in range(700):
        event_time = _random_timestamp(rng)
        row = event(
            event_time,
            event_id=f"EVT_{i}",
            device_id="DEV_1" if i % 3 == 0 else rng.choice(_DEVICE_IDS),
            site_id="SITE_1" if i % 4 == 0 else rng.choice(_SITE_IDS),
            **_random_row(rng, _EVENT_VALUES),
        )
        if row["site_id"] == "SITE_2":
            row["battery_pct"] = None
        if bad_timestamps:
            row["event_ts"] = bad_timestamps.pop()
        column = rng.choice(list(_EVENT_VALUES))
        conflicting_row = row | {column: rng.choice(_EVENT_VALUES[column])}
        for record in [
            row,
            *rng.choice([[], [], [], [row], [row, row], [conflicting_row]]),
        ]:
            rows.append(
                record
                | {
                    "received_at": event_time
                    + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS))
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_silver_events(rng: Random) -> list[dict]:
    """Generate rows for a corrupted silver table, including duplicates."""
    device_values = {
        "device_id": _DEVICE_IDS,
        "site_id": _SITE_IDS,
        "device_is_inactive": [True, False, None],
    }
    values = (
        _EVENT_VALUES
        | device_values
        | {"battery_pct": [None, math.nan, math.inf, 10.1, 50.0]}
    )
    rows = [
        make_silver_event(_random_timestamp(rng), **_random_row(rng, values))
        for _ in range(250)
    ]
    rows += rng.choices(rows[:10], k=60)
    return [
        row | {"row_id": n, "batch_no": rng.randrange(4)} for n, row in enumerate(rows)
    ]


def _to_csv_lines(
    rows: list[dict], columns: list[str], quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", quoting=quoting)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().split("\r\n")


def _build_csv_delivery(
    events: list[dict], devices: list[dict], sites: list[dict]
) -> list[dict]:
    columns = ENTITIES["sensor_events"].names
    header = HEADERS["sensor_events"]
    event_files = {
        "plain.csv": _to_csv_lines(events[:200], columns),
        "reversed.csv": _to_csv_lines(events[150:300], columns[::-1]),
        "quoted ü.csv": _to_csv_lines(events[280:350], columns, csv.QUOTE_ALL),
        "wider.csv": _to_csv_lines(events[350:400], ["collector", *columns, "site_id"]),
        "narrower.csv": _to_csv_lines(
            events[400:450], [name for name in columns if name != "signal_strength"]
        ),
        "broken.csv": [header, *_MALFORMED_LINES, header],
        "only header.csv": [header],
        "empty header.csv": ["", header, "x"],
        "open header.csv": ['"event_id', "x"],
    }
    return make_csv_line_rows(
        (
            "site_master",
            "plain.csv",
            _to_csv_lines(sites, ENTITIES["site_master"].names),
        ),
        ("devices", "b.csv", _to_csv_lines(devices[:12], ENTITIES["devices"].names)),
        (
            "devices",
            "a.csv",
            _to_csv_lines(devices[12:], ENTITIES["devices"].names[::-1]),
        ),
        ("weather", "plain.csv", ["day,sky", "1,blue"]),
        *(("sensor_events", name, lines) for name, lines in event_files.items()),
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return shuffled rows for each raw table, keyed by table name."""
    rng = Random(seed)
    device_ids = [*_DEVICE_IDS[:6], "", None, "\uff5e", "DEV_silent"]
    site_ids = [*_SITE_IDS[:7], "", None, "SITE_quiet"]
    events = _events(rng)
    devices = [
        make_device(device_id, **_random_row(rng, _DEVICE_VALUES))
        for device_id in device_ids * 2
    ]
    sites = [
        site(site_id, **_random_row(rng, _SITE_VALUES)) for site_id in site_ids * 2
    ]
    updates = [
        update(
            _random_timestamp(rng), rng.choice(["DEV_1", *_DEVICE_IDS[3:]]), **values
        )
        for values in (_random_row(rng, _DEVICE_VALUES) for _ in range(20))
        for _ in range(3)
    ]
    updates += [
        update(row["updated_at"], row["device_id"], status="inactive")
        for row in updates[:6]
    ]
    tables = {
        "sensor_events": events,
        "devices": devices,
        "site_master": sites,
        "device_updates": updates,
        "csv_lines": _build_csv_delivery(events, devices, sites),
        "relay_events": events[:200],
        "stored_events": _generate_silver_events(Random(seed)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
