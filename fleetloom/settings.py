"""Constants and validation thresholds for the two feeds."""

from dataclasses import dataclass
from enum import Enum

# The topics that the GPS feed and the stop report are published to.
BREADCRUMB_TOPIC = "breadcrumb_data"
STOP_TOPIC = "stop_event"

# Feed time zone and date format, speed conversion factor, and exclusive upper bound on bus speed.
LOCAL_ZONE = "America/Los_Angeles"
FEED_DATE_FORMAT = "d-MMM-yy"
MPH_PER_METRE_PER_SECOND = 2.236936
SPEED_LIMIT_MPH = 80.0


class RuleProfile(str, Enum):
    """The variant of the data quality rules that a load applies.

    ``INTENDED`` applies each rule as documented. ``LITERAL`` reproduces the quirks of legacy
    loads, so that a migrated table can be reconciled with an old one row by row.
    """

    INTENDED = "intended"
    LITERAL = "literal"


@dataclass(frozen=True)
class Settings:
    """Parameters of a load. The defaults suit a city bus fleet on Pacific time."""

    profile: RuleProfile = RuleProfile.INTENDED
    time_zone: str = LOCAL_ZONE
    date_format: str = FEED_DATE_FORMAT
    speed_limit_mph: float = SPEED_LIMIT_MPH
    max_heading: int = 359
    min_mean_satellites: float = 8.0
    max_trip_meters: int = 300_000


DEFAULTS = Settings()
