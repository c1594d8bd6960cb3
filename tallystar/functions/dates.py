"""Strict date parsing and calendar helpers, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.columns import ColumnOrName, column

ISO_DATE = "yyyy-MM-dd"
UNDATED = "undated"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Maps each supported format token to its timestamp field and regex. Longer tokens come first.
_FORMAT_TOKENS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MMMM": ("month", "|".join(MONTH_NAMES)),
    "MMM": ("month", "|".join(name[:3] for name in MONTH_NAMES)),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[01][0-9]|2[0-3]"),
    "H": ("hour", "[01]?[0-9]|2[0-3]"),
    "mm": ("minute", "[0-5][0-9]"),
    **{
        f"ss.{'S' * n}": ("second", rf"[0-5][0-9]\.[0-9]{{{n}}}")
        for n in range(6, 0, -1)
    },
    "ss": ("second", "[0-5][0-9]"),
}
_TIMESTAMP_FIELDS = ("year", "month", "day", "hour", "minute", "second")


def _tokenize_format(date_format: str) -> list[str]:
    """Validate a date format and split it into alternating separators and tokens."""
    segments = re.split(f"({'|'.join(map(re.escape, _FORMAT_TOKENS))})", date_format)
    fields = [_FORMAT_TOKENS[token][0] for token in segments[1::2]]
    has_valid_fields = set(_TIMESTAMP_FIELDS[:3]) <= set(fields) and len(
        set(fields)
    ) == len(fields)
    if not has_valid_fields or re.search("[A-SU-Za-z']", "".join(segments[::2])):
        raise ValueError(
            f"unsupported date format {date_format!r}: use yyyy, one of M to MMMM, and d or dd; "
            "optionally H or HH, mm and ss or ss.SSS; and punctuation, spaces or T between them"
        )
    return segments


def _format_to_regex(date_format: str) -> str:
    """Convert a date format to an anchored regex with one capture group per field."""
    patterns = [
        (
            f"({_FORMAT_TOKENS[segment][1]})"
            if segment in _FORMAT_TOKENS
            else re.escape(segment)
        )
        for segment in _tokenize_format(date_format)
    ]
    return r"\A" + "".join(patterns) + r"\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = column(text)
    return F.when(text.rlike(_format_to_regex(ISO_DATE)), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName, date_format: str = ISO_DATE) -> Column:
    """Parse text as ``timestamp_ntz``, returning null for any format mismatch or invalid date."""
    text = column(text)
    if date_format == ISO_DATE:
        return parse_iso_date(text).cast("timestamp_ntz")
    pattern = _format_to_regex(date_format)
    fields = dict.fromkeys(_TIMESTAMP_FIELDS, F.lit(0))
    for group_index, token in enumerate(_tokenize_format(date_format)[1::2], 1):
        field = _FORMAT_TOKENS[token][0]
        value = F.regexp_extract(text, pattern, group_index)
        if token.startswith("MMM"):
            value = F.find_in_set(
                value.substr(1, 3), F.lit(_FORMAT_TOKENS["MMM"][1].replace("|", ","))
            )
        fields[field] = value.try_cast("decimal(8,6)" if field == "second" else "int")
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*fields.values()))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days between two ``timestamp_ntz`` values, rounded down."""
    return F.floor(F.floor(seconds_between(start, end)).cast("bigint") / 86_400)


def month_name(date: ColumnOrName) -> Column:
    """Return the English month name."""
    # Avoid element_at: in ANSI mode it returns the last element for a null index.
    return F.get(F.lit(list(MONTH_NAMES)), F.month(date) - 1)


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, returning ``undated`` for null."""
    return F.coalesce(
        F.substring(column(date).cast("date").cast("string"), 1, 7), F.lit(UNDATED)
    )


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)
