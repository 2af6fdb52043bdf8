"""Label clean-up: missing-value tokens, white space and title case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.reuse import per_context

# Cell values that mean "missing" in a ticket export, compared exactly,
# untrimmed and case-sensitively (the default missing-value tokens of common
# CSV readers).
MISSING_TOKENS = [
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Characters treated as white space when a value is stripped: the ASCII
# controls tab to carriage return and 0x1C-0x1F, space, next line, no-break
# space and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Labels made only of ASCII letters and spaces: title case is then exactly
# Spark's initcap, which skips the general letter-run path.
_ASCII_LETTERS_AND_SPACE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz "


# Whole-value fixes applied after title case, per label column: acronyms that
# title case would otherwise spoil.
ACRONYM_FIXES = {
    "channel": {"Api Monitoring": "API Monitoring"},
    "source_system": {"Crm": "CRM"},
    "category": {"Api Error": "API Error", "Oauth Issue": "OAuth Issue"},
}

# Label columns whose missing value becomes this default after cleaning.
UNKNOWN_DEFAULTS = {"category": "Unknown", "assigned_team": "Unknown"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when a raw cell is empty or one of :data:`MISSING_TOKENS`."""
    c = _col(c)
    return (c == F.lit("")) | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """NULL for an empty cell or a missing-value token, the value otherwise."""
    c = _col(c)
    return F.when(~is_missing_token(c), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Characters that are not letters are kept as they are, so ``e-mail bounce``
    becomes ``E-Mail Bounce`` and ``2fa`` becomes ``2Fa``.
    """
    value = _col(c)
    runs = F.regexp_extract_all(value, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    plain = (F.length(value) > 0) & (F.translate(value, _ASCII_LETTERS_AND_SPACE, "") == "")
    return F.when(plain, F.initcap(value)).otherwise(F.array_join(cased, ""))


def fix_label(value: Column, column_name: str) -> Column:
    """Apply the acronym fixes and the missing-value default to a title-cased label."""
    fixes = ACRONYM_FIXES.get(column_name, {})
    if fixes:
        mapping = F.create_map(*[F.lit(x) for pair in fixes.items() for x in pair])
        value = F.coalesce(mapping[value], value)
    default = UNKNOWN_DEFAULTS.get(column_name)
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return value


def normalize_label(c: Column | str, column_name: str) -> Column:
    """Clean one label value of ``column_name`` the way the ticket job does.

    Strip white space, title-case letter runs, fix known acronyms, and give
    category and assigned_team the default ``Unknown`` when missing. A value
    of only white space becomes ``''``.
    """
    return fix_label(title_case(strip_space(c)), column_name)


def label_stages(columns: list[str]) -> tuple[list[dict], list[str]]:
    """Staged projections that clean the named label columns, and the helper columns to drop."""
    return _label_stages(tuple(columns))


@per_context
def _label_stages(columns: tuple[str, ...]) -> tuple[list[dict], list[str]]:
    stages = [
        {f"__{c}_label": strip_space(F.col(c)) for c in columns},
        {f"__{c}_title": title_case(F.col(f"__{c}_label")) for c in columns},
        {c: fix_label(F.col(f"__{c}_title"), c) for c in columns},
    ]
    return stages, [f"__{c}_{part}" for c in columns for part in ("label", "title")]


def with_normalized_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named label column by its cleaned value (see :func:`normalize_label`).

    The stripped and the title-cased value are staged in helper columns, so that
    no later step repeats the work.
    """
    stages, helpers = label_stages(columns)
    for stage in stages:
        df = df.withColumns(stage)
    return df.drop(*helpers)


def report_label(c: Column | str) -> Column:
    """A label as reports see it: ``''`` and missing-value tokens become NULL.

    Clean tables keep such values as text; reports group them with missing
    labels, as a reader of the published table would.
    """
    return null_if_missing(c)
