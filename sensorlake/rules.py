"""Business rules: allowed category values, valid ranges and alert thresholds."""

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

# Allowed values of the category columns, after trimming and lower-casing.
SITE_CATEGORIES = ("warehouse", "office", "retail")
DEVICE_TYPES = ("camera", "temperature_sensor", "motion_sensor", "gateway")
DEVICE_STATUSES = ("active", "inactive", "maintenance")
ALERT_TYPES = ("battery_low", "temp_high", "offline", "motion_detected")

# Alert types that require operator action.
CRITICAL_ALERT_TYPES = ("temp_high", "offline")

# Status of an in-service device, and the fallback for an invalid category value.
ACTIVE = "active"
UNKNOWN = "unknown"

# Sentinel values that devices send when they cannot measure the signal.
SIGNAL_SENTINELS = (999.0, -999.0, 0.0)

# Tokens that represent a missing value in input CSV files.
MISSING_VALUE_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Daily anomaly thresholds as baseline multiples: critical alerts for HIGH, all alerts for MEDIUM.
HIGH_FACTOR = Decimal("1.5")
MEDIUM_FACTOR = Decimal("1.3")

# A device counts as silent after more than this many seconds without an event.
SILENCE_SECONDS = 86_400

# A rise of more than this many percentage points between readings indicates a battery replacement.
BATTERY_CHANGE_POINTS = 20.0


class Range(NamedTuple):
    """A numeric range with inclusive bounds."""

    low: float
    high: float


@dataclass(frozen=True)
class ReadingLimits:
    """The valid range for each sensor reading."""

    signal_strength: Range = Range(-120.0, -20.0)
    temperature_c: Range = Range(-50.0, 100.0)
    battery_pct: Range = Range(0.0, 100.0)


DEFAULT_LIMITS = ReadingLimits()
