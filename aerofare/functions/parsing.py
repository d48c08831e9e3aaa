"""Column expressions that turn the text fields of a fare sheet into typed values.

All of them are built from native Spark SQL expressions, so they run inside whole-stage codegen
and return NULL on bad input instead of raising; the cleaning operators turn those NULLs into
reject reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop labels of a fare sheet and the stop counts they stand for.
STOP_LABELS = {"non-stop": 0, "1 stop": 1, "2 stops": 2, "3 stops": 3, "4 stops": 4}

_DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_CLOCK = r"^(\d{1,2}):(\d{1,2})$"
CLOCK_PATTERN = _CLOCK


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def day_first_date(c, allow_iso: bool = True) -> Column:
    """Day-first ``d/M/yyyy`` text (or ISO ``yyyy-MM-dd``) as a date; NULL when impossible.

    The shape is checked first, so ``14.06.2025`` or a two-digit year never reach the parser, and
    the strict resolver rejects impossible days such as ``31/02/2025``.
    """
    t = strip_white_space(c)
    out = F.when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy"))
    if allow_iso:
        out = out.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    return out


def day_first_date_of_stripped(t: Column) -> Column:
    """As ``day_first_date`` for text whose surrounding white space is already removed."""
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy")).when(
        t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` text as a date; anything else (day-first, impossible days) is NULL."""
    t = _col(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def clock_parts(c) -> tuple[Column, Column]:
    """``H:M`` text to (hour, minute) integers, both NULL unless hour is 0-23 and minute 0-59."""
    t = _col(c)
    h = F.regexp_extract(t, _CLOCK, 1).try_cast("int")
    m = F.regexp_extract(t, _CLOCK, 2).try_cast("int")
    ok = t.rlike(_CLOCK) & h.between(0, 23) & m.between(0, 59)
    return F.when(ok, h), F.when(ok, m)


def leading_token(c) -> Column:
    """The text before the first space (an arrival time may carry a trailing date)."""
    return F.substring_index(_col(c), " ", 1)


def duration_minutes(c) -> Column:
    """Duration text such as ``2h 50m``, ``19h`` or ``5m`` to whole minutes.

    The text is split on white space. A token containing ``h`` sets the hours to the integer left
    after removing ``h``; otherwise a token containing ``m`` sets the minutes likewise. Later tokens
    win, a missing unit counts as 0, and tokens with neither letter are ignored. When any unit
    token does not leave an integer (``2h50m``), the result is NULL. NULL input gives NULL.
    """
    return minutes_of_tokens(F.split(strip_white_space(_col(c)), r"\s+"))


def minutes_of_tokens(tokens: Column) -> Column:
    """Whole minutes from the white-space tokens of a duration (see ``duration_minutes``).

    NULL tokens (a NULL duration) or a unit token that does not leave an integer give NULL.
    """
    hour_tokens = F.filter(tokens, lambda x: x.contains("h"))
    minute_tokens = F.filter(tokens, lambda x: ~x.contains("h") & x.contains("m"))

    def as_int(x, unit):
        return F.replace(x, F.lit(unit), F.lit("")).try_cast("bigint")

    bad = F.exists(hour_tokens, lambda x: as_int(x, "h").isNull()) | F.exists(
        minute_tokens, lambda x: as_int(x, "m").isNull())
    hours = F.coalesce(as_int(F.try_element_at(hour_tokens, F.lit(-1)), "h"), F.lit(0).cast("bigint"))
    minutes = F.coalesce(as_int(F.try_element_at(minute_tokens, F.lit(-1)), "m"),
                         F.lit(0).cast("bigint"))
    return F.when(tokens.isNotNull() & ~bad, hours * 60 + minutes)


def stop_count(c, labels: dict[str, int] | None = None) -> Column:
    """Exact stop label to its count as a double; any other label (or NULL) is NULL."""
    labels = labels or STOP_LABELS
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), _col(c))
