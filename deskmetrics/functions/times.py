"""Time parsing, durations and period labels, all without a time zone.

Ticket exports carry creation and resolution times in several layouts, one
per source system. :func:`parse_ticket_time` tries the readings in a fixed
order (year first, then day first, then month first, then a named month) and
keeps the first one that is a real calendar date and time. The value is cast
to a timestamp without time zone, so neither the session time zone nor
daylight-saving gaps can shift it.

The expressions are kept short: Java does not compile the code that Spark
generates for a step once it is longer than 8,000 bytes, and then runs it many
times slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.labels import strip_space
from deskmetrics.functions.reuse import per_context

# Accepted layouts. Each pattern fixes the shape only; whether a text is a real
# date and time shows when its digits, put in year-month-day order, are cast.
_CLOCK = "[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
_FIXED_WIDTH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?$"
# yyyy-M-d with optional H:mm[:ss] behind a space or T, yyyy/M/d with optional H:mm[:ss]
_YEAR_FIRST = rf"^[0-9]{{4}}(?:-[0-9]{{1,2}}-[0-9]{{1,2}}(?:[ T]{_CLOCK})?|/[0-9]{{1,2}}/[0-9]{{1,2}}(?: {_CLOCK})?)$"
# d-M-yyyy or d/M/yyyy with optional H:mm[:ss], d/M/yyyy h:mm AM/PM; also with the month first
_YEAR_LAST = (
    rf"^[0-9]{{1,2}}(?:-[0-9]{{1,2}}-[0-9]{{4}}(?: {_CLOCK})?"
    rf"|/[0-9]{{1,2}}/[0-9]{{4}}(?: {_CLOCK}| [0-9]{{1,2}}:[0-9]{{2}} [AaPp][Mm])?)$"
)
_NAMED_MONTH = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"  # d MMM yyyy
_NUMERIC_DATE = r"^([0-9]+).([0-9]+).([0-9]{4}).*$"

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = "janfebmaraprmayjunjulaugsepoctnovdec"


def _cast(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def fixed_width_time(text: Column) -> tuple[Column, Column]:
    """(applies, value) for yyyy-MM-dd[ HH:mm[:ss]], also with a T, which exports mostly use."""
    return text.rlike(_FIXED_WIDTH), _cast(text)


def _clock(text: Column) -> Column:
    """What follows the date of a numeric layout, on the 24-hour clock; NULL for an hour that the 12-hour clock lacks."""
    hour = F.regexp_extract(text, " ([0-9]+):", 1).try_cast("int")
    hour24 = F.when(hour.between(1, 12), hour % 12 + F.when(text.rlike("[Pp][Mm]$"), 12).otherwise(0))
    # Of h:mm AM, the minutes start five characters before the end.
    half_day = F.concat(F.lit(" "), hour24.cast("string"), F.lit(":"), F.substring(text, -5, 2))
    return F.when(text.rlike("[Mm]$"), half_day).otherwise(F.regexp_replace(text, "^[^ ]+", ""))


def _named_month(text: Column) -> Column:
    place = F.instr(F.lit(MONTH_ABBREVIATIONS), F.lower(F.substring(text, -8, 3)))
    month = F.when(place % 3 == 1, ((place + 2) / 3).cast("int").cast("string"))
    return F.concat(F.substring(text, -4, 4), F.lit("-"), month, F.lit("-"), F.substring_index(text, " ", 1))


def year_first_text(text: Column) -> Column:
    """A stripped time text with its date as year-month-day, read day first; NULL for any other layout."""
    return (
        F.when(text.rlike(_YEAR_LAST), F.concat(F.regexp_replace(text, _NUMERIC_DATE, "$3-$2-$1"), _clock(text)))
        .when(text.rlike(_YEAR_FIRST), F.when(text.contains("/"), F.translate(text, "/", "-")).otherwise(text))
        .when(text.rlike(_NAMED_MONTH), _named_month(text))
    )


def read_time(text: Column, year_first: Column) -> Column:
    """The value of a stripped time text; ``year_first`` is its :func:`year_first_text`."""
    applies, value = fixed_width_time(text)
    month_first = F.when(text.rlike(_YEAR_LAST), F.regexp_replace(year_first, "^([0-9]+)-([0-9]+)-([0-9]+)", "$1-$3-$2"))
    return F.when(applies, value).otherwise(F.coalesce(_cast(year_first), _cast(month_first)))


def time_stages(columns: list[str]) -> tuple[list[dict], list[str]]:
    """Staged projections that parse the named raw time columns (see :func:`_time_stages`)."""
    return _time_stages(tuple(columns))


@per_context
def _time_stages(columns: tuple[str, ...]) -> tuple[list[dict], list[str]]:
    """Staged projections that parse the named raw time columns, and the helper columns to drop.

    Stage 1 strips the text, stage 2 puts the year first, stage 3 reads the
    value.
    """
    stages = [
        {f"__{c}_text": strip_space(F.col(c)) for c in columns},
        {f"__{c}_iso": year_first_text(F.col(f"__{c}_text")) for c in columns},
        {c: read_time(F.col(f"__{c}_text"), F.col(f"__{c}_iso")) for c in columns},
    ]
    return stages, [f"__{c}_{part}" for c in columns for part in ("text", "iso")]


def apply_stages(df: DataFrame, *staged: tuple[list[dict], list[str]]) -> DataFrame:
    """Apply several staged projections side by side: stage i of each in one projection."""
    depth = max(len(stages) for stages, _ in staged)
    out = df
    for i in range(depth):
        merged = {}
        for stages, _ in staged:
            if i < len(stages):
                merged.update(stages[i])
        out = out.withColumns(merged)
    return out.drop(*[name for _, helpers in staged for name in helpers])


def with_parsed_times(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named raw time column by its parsed ``timestamp_ntz`` value.

    Readings are tried in a fixed order (year first, day first, month first,
    named month) and the first valid calendar date and time wins, so
    ``08/04/2025`` is 8 April, ``04/25/2025`` is 25 April and
    ``31/02/2025 10:00`` is NULL. The work is staged over helper columns so
    that each step runs once per value and the generated code stays small.
    """
    return apply_stages(df, time_stages(columns))


def parse_ticket_time(c: Column | str) -> Column:
    """Parse one raw time text into ``timestamp_ntz`` as a single expression.

    Same readings as :func:`with_parsed_times`; prefer that function inside
    jobs, where staging keeps the generated code compact.
    """
    text = strip_space(F.col(c) if isinstance(c, str) else c)
    return read_time(text, year_first_text(text))


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from ``start`` to ``end``, unrounded; negative when end is earlier."""
    return (end - start).cast("decimal(24,6)").cast("double") / F.lit(3600.0)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, without any zone."""
    since = (ts - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("decimal(24,6)")
    return (since * F.lit(1_000_000)).cast("bigint")


def day_label(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp."""
    return F.to_date(ts).cast("string")


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.substring(F.to_date(ts).cast("string"), 1, 7)


def week_start(ts: Column) -> Column:
    """The Monday of the timestamp's week, as a date."""
    return F.trunc(F.to_date(ts), "week")


def week_label(ts: Column) -> Column:
    """Monday and Sunday of the timestamp's week, as ``yyyy-MM-dd/yyyy-MM-dd``."""
    monday = week_start(ts)
    return F.concat(monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string"))
