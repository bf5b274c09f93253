"""Tests for column expressions against hand-computed results. Malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from sensorlake.functions import alerts, csv, numbers, text, times
from sensorlake.rules import Range
from sensorlake.schemas import BOOLEAN, DOUBLE
from tests.building import create_df
from tests.comparing import to_tuples


@pytest.fixture(scope="module")
def assert_maps(new_session):
    """Return a helper asserting that an expression on column ``x`` maps each ``cases`` key to its value."""
    session = new_session({"spark.sql.session.timeZone": "America/New_York"})

    def check_cases(expression, data_type, cases):
        df = create_df(session, f"x {data_type}", [(value,) for value in cases])
        results = [result for (result,) in to_tuples(df.select(expression(col("x"))))]
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_strip_trims_only_unicode_whitespace(assert_maps):
    cases = {"\t a b\xa0\u3000\n": "a b", "  ": "", "\u200ba": "\u200ba", None: None}
    assert_maps(text.strip, "string", cases)


def test_title_case_capitalises_each_letter_sequence(assert_maps):
    cases = {
        "d'ORVAL-3rd": "D'Orval-3Rd",
        "são  paulo": "São  Paulo",
        "НОВЫЙ-город": "Новый-Город",
        "a_b": "A_B",
        "": "",
        None: None,
    }
    assert_maps(text.title_case, "string", cases)


def test_category_uses_default_for_null_and_unknown_values(assert_maps):
    cases = {" Office\t": "office", "shed": "other", "": "other", None: "other"}
    assert_maps(lambda x: text.category(x, ["office"], "other"), "string", cases)


def test_parse_time_requires_valid_timestamp_in_exact_format(assert_maps):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-01",
        " 2025-03-01 00:00:00",
        "2025-03-01 00:00:00Z",
    ]
    assert_maps(times.parse_time, "string", valid | dict.fromkeys([*invalid, None]))


def test_parse_date_requires_valid_date_in_exact_format(assert_maps):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 00:00:00",
        "2024-02-09\n",
        "0000-01-01",
        None,
    ]
    assert_maps(
        times.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_durations_ignore_daylight_saving(assert_maps):
    midnight = expr("TIMESTAMP_NTZ '2025-03-09'")
    whole_seconds = {
        datetime(2025, 3, 9, 2, 30): 9_000,
        datetime(2025, 3, 10): 86_400,
        None: None,
    }
    assert_maps(
        lambda x: times.seconds_between(midnight, x), "timestamp_ntz", whole_seconds
    )
    exact_seconds = whole_seconds | {datetime(2025, 3, 8, 23, 59, 59, 750_000): -0.25}
    assert_maps(
        lambda x: times.exact_seconds_between(midnight, x),
        "timestamp_ntz",
        exact_seconds,
    )


def test_time_buckets_have_equal_width_across_unix_epoch(assert_maps):
    cases = {datetime(1969, 12, 31, 23, 59, 59): -1, datetime(1970, 1, 1, 0, 0, 59): 0}
    assert_maps(lambda x: times.time_bucket(x, 60), "timestamp_ntz", cases)


def test_is_on_dates_handles_midnight_boundaries(assert_maps):
    dates = [date(2025, 3, day) for day in (4, 1, 2)]
    end_of_day = {
        datetime(2025, 3, day, 23, 59, 59, 999_999): day != 3 for day in (1, 2, 3, 4)
    }
    start_of_day = {datetime(2025, 3, day): day in (1, 4) for day in (1, 3, 4, 5)}
    assert_maps(
        lambda _: times.is_on_dates("x", dates),
        "timestamp_ntz",
        end_of_day | start_of_day,
    )


def test_range_checks_are_inclusive_and_never_return_null(assert_maps):
    bounds = Range(-120.0, -20.0)
    in_range = {-120.0: True, -20.0: True, -120.1: False, 0.0: False}
    assert_maps(
        lambda x: numbers.is_in_range(x, bounds), "double", in_range | {None: False}
    )
    out_of_range = {value: not result for value, result in in_range.items()}
    assert_maps(
        lambda x: numbers.is_out_of_range(x, bounds),
        "double",
        out_of_range | {None: False},
    )


def test_clip_preserves_nulls(assert_maps):
    cases = {-60.0: -50.0, 20.0: 20.0, math.inf: 100.0, math.nan: None, None: None}
    assert_maps(
        lambda x: numbers.clip(numbers.nan_to_null(x), -50.0, 100.0), "double", cases
    )


def test_view_rounding_rounds_near_ties_away_from_zero(assert_maps):
    cases = {
        -72.125: -72.13,
        54.615 - 1e-12: 54.62,
        54.615 - 1e-6: 54.61,
        0.0: 0.0,
        None: None,
    }
    assert_maps(lambda _: expr(numbers.round_half_away_sql("x", 2)), "double", cases)


def test_dashboard_rounding_rounds_near_ties_to_even(assert_maps):
    cases = {
        0.25: 0.2,
        52.45 + 1e-12: 52.4,
        52.45 + 1e-6: 52.5,
        0.35 - 1e-12: 0.4,
        None: None,
    }
    assert_maps(lambda x: numbers.round_half_even(x, 1), "double", cases)


def test_anomaly_level_is_normal_when_count_equals_threshold(assert_maps):
    level_sql = alerts.anomaly_level_sql(
        "x[0]", "x[1]", alert_sum="30", critical_sum="6", days="x[2]"
    )
    cases = {
        (13, 3, 3): "NORMAL",
        (14, 3, 3): "MEDIUM",
        (0, 4, 3): "HIGH",
        (50, 9, None): "NORMAL",
    }
    assert_maps(lambda _: expr(level_sql), "array<bigint>", cases)


def test_alert_spike_is_zero_without_baseline(assert_maps):
    spike_sql = alerts.alert_spike_sql("6", alert_sum="x", days="2")
    assert_maps(
        lambda _: expr(spike_sql), "bigint", {8: 50.0, 24: -50.0, 0: 0.0, None: 0.0}
    )


def test_split_record_enforces_strict_csv_quoting(assert_maps):
    cases = {
        "a, b,": ["a", " b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"open': None,
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
    }
    assert_maps(csv.split_record, "string", cases)


def test_null_markers_may_be_quoted_but_not_padded(assert_maps):
    cases = {
        "": None,
        '""': None,
        "NA": None,
        '"n/a"': None,
        " NA": " NA",
        "Null": "Null",
    }
    assert_maps(lambda x: csv.parse_record_values(x)[0], "string", cases)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            DOUBLE,
            ["1", "-1.", "+.5", "2E-3", None],
            ["1d", " 1", "0x1", "1,5", "Infinity", "."],
        ),
        (BOOLEAN, ["True", "FALSE", None], ["yes", "1", "t", "true "]),
    ],
)
def test_any_malformed_flags_nonstandard_literals(assert_maps, kind, good, bad):
    cases = dict.fromkeys(good, False) | dict.fromkeys(bad, True)
    assert_maps(lambda x: csv.any_malformed([(x, kind)]), "string", cases)
