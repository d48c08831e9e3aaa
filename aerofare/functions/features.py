"""Feature rules and the column expressions they generate.

The project knows two rule sets. Training derives features with a weekend that starts on Friday,
a long flight of over 480 minutes and six departure sessions; the scoring service derives them
with a weekend that starts on Saturday, a long flight of over 300 minutes and four sessions.
Both are kept as named presets of one ``FeatureRules`` value so a model can be saved together
with the rules it was trained under.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months of the peak travel season.
PEAK_MONTHS = (3, 5, 6, 12)

# Departure sessions under the training rules: (first hour, last hour, label); other hours
# fall back to the default label.
TRAINING_SESSIONS = (
    (4, 7, "Early Morning"),
    (8, 11, "Morning"),
    (12, 15, "Noon"),
    (16, 19, "Evening"),
    (20, 23, "Night"),
)
TRAINING_SESSION_DEFAULT = "Late Night"

# Departure sessions under the scoring service's rules.
SERVING_SESSIONS = (
    (5, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 20, "Evening"),
)
SERVING_SESSION_DEFAULT = "Night"


@dataclass(frozen=True)
class FeatureRules:
    weekend_first_day: int = 4
    long_flight_minutes: float = 480
    sessions: tuple = field(default=TRAINING_SESSIONS)
    session_default: str = TRAINING_SESSION_DEFAULT
    peak_months: tuple = field(default=PEAK_MONTHS)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureRules":
        d = json.loads(text)
        return FeatureRules(
            weekend_first_day=d["weekend_first_day"],
            long_flight_minutes=d["long_flight_minutes"],
            sessions=tuple(tuple(s) for s in d["sessions"]),
            session_default=d["session_default"],
            peak_months=tuple(d["peak_months"]),
        )


TRAINING_RULES = FeatureRules()
SERVING_RULES = FeatureRules(
    weekend_first_day=5,
    long_flight_minutes=300,
    sessions=SERVING_SESSIONS,
    session_default=SERVING_SESSION_DEFAULT,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_monday0(date_col) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(date_col))


def flag(condition: Column) -> Column:
    """A 0/1 bigint flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def weekend_flag(weekday_col, rules: FeatureRules = TRAINING_RULES) -> Column:
    return flag(_col(weekday_col) >= rules.weekend_first_day)


def long_flight_flag(minutes_col, rules: FeatureRules = TRAINING_RULES) -> Column:
    return flag(_col(minutes_col) > rules.long_flight_minutes)


def peak_season_flag(month_col, rules: FeatureRules = TRAINING_RULES) -> Column:
    return flag(_col(month_col).isin(list(rules.peak_months)))


def departure_session(hour_col, rules: FeatureRules = TRAINING_RULES) -> Column:
    """Hour of departure to its session label, as one ``CASE`` generated from the bands."""
    h = _col(hour_col)
    out = None
    for lo, hi, label in rules.sessions:
        cond = h.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(rules.session_default))


def route_path(source_col, destination_col) -> Column:
    """``Source-Destination``; NULL when either side is NULL."""
    return F.concat(_col(source_col), F.lit("-"), _col(destination_col))
