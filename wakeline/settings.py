"""Configurable job thresholds and their defaults."""

import re
from dataclasses import dataclass

DEFAULT_LATENESS = "2 hours"

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
_DURATION_PART = rf"\s*([0-9]+)\s+({'|'.join(_UNIT_SECONDS)})s?\s*"


def parse_lateness_seconds(lateness: str) -> int:
    """Parse an allowed lateness such as ``2 hours`` or ``1 hour 30 minutes`` into seconds."""
    if not re.fullmatch(f"(?:{_DURATION_PART})+", lateness.lower()):
        raise ValueError(f"a lateness limit reads like '2 hours', not {lateness!r}")
    return sum(
        int(count) * _UNIT_SECONDS[unit]
        for count, unit in re.findall(_DURATION_PART, lateness.lower())
    )


@dataclass(frozen=True)
class DarkRule:
    """Parameters for detecting and scoring dark events.

    A reporting gap longer than ``gap_threshold_seconds`` is a dark event. Its confidence reaches 1 once it lasts
    ``cadence_multiplier`` times the vessel's typical reporting interval. That interval is the exact median of the
    vessel's non-dark gaps, or an approximate lower median if ``estimate_cadence`` is set.
    """

    gap_threshold_seconds: int = 1800
    cadence_multiplier: float = 4.0
    estimate_cadence: bool = False

    def __post_init__(self) -> None:
        if self.gap_threshold_seconds < 1:
            raise ValueError("the gap threshold must be at least 1 second")
        if self.cadence_multiplier <= 0:
            raise ValueError("the cadence multiplier must be positive")


@dataclass(frozen=True)
class StorageRule:
    """Radius, duration, speed and report count thresholds for classifying a tanker's stay as floating storage."""

    radius_nm: float = 2.0
    min_span_hours: float = 1.0
    max_avg_sog: float = 1.0
    min_points: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.radius_nm, self.min_span_hours, self.max_avg_sog, self.min_points)
            < 0
        ):
            raise ValueError("floating-storage thresholds must not be negative")


DEFAULT_DARK_RULE = DarkRule()
DEFAULT_STORAGE_RULE = StorageRule()
