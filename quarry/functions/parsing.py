"""Column expressions that parse and normalise raw text fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII punctuation characters removed from cleaned text.
ASCII_PUNCTUATION = string.punctuation


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, precision: int = 14, scale: int = 2) -> Column:
    """Money text such as ``$12,500.00`` as a decimal; null or unparseable gives null."""
    return F.translate(_col(c), "$,", "").try_cast(f"decimal({precision},{scale})")


def timestamp_from_us_date_time(date_col, time_col) -> Column:
    """``MM/dd/yyyy`` date text plus ``HH:mm:ss`` time text as TIMESTAMP_NTZ, null if unparseable.

    One anchored pattern check, then fixed-position substrings into ``try_make_timestamp_ntz``
    (impossible dates such as 02/31 give null). No session time zone or daylight-saving gap applies.
    """
    d, t = _col(date_col), _col(time_col)
    shaped = F.concat_ws(" ", d, t).rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$")

    def part(c, pos, length):
        return F.substring(c, pos, length).cast("int")

    ts = F.try_make_timestamp_ntz(part(d, 7, 4), part(d, 1, 2), part(d, 4, 2), part(t, 1, 2), part(t, 4, 2),
                                  part(t, 7, 2).cast("decimal(8,6)"))
    return F.when(shaped, ts)


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``: seconds apart floor-divided by 60 (30 s early is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(60_000_000.0)).cast("int")


def weekday_monday0(c) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(c))


def strip_non_alnum_key(c, chars: str = " -.") -> Column:
    """Text with the given characters removed: the loose comparison key for names."""
    return F.translate(_col(c), chars, "")


def file_name(path) -> Column:
    """Last path component."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def title_from_path(path) -> Column:
    """Song title: file name without folder and extension, minus a leading track number.

    Falls back to the bare file name (without extension) when nothing is left.
    """
    stem = F.regexp_replace(file_name(path), r"\.[^.]*$", "")
    title = F.regexp_replace(stem, r"^\d+\s*", "")
    return F.when(title == "", stem).otherwise(title)


def display_title(title) -> Column:
    """Each word's first letter upper-cased, the rest lower-cased."""
    return F.initcap(_col(title))


def clean_text(c) -> Column:
    """Text cleaning, in order: drop number-led words, collapse white space, trim, drop ASCII punctuation.

    ``' hey 2nd  time, baby! '`` becomes ``'hey time baby'``. Case is kept; Unicode letters stay.
    """
    x = F.regexp_replace(_col(c), r"(?U)\b\d+\S*\b", "")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    x = F.trim(x)
    return F.translate(x, ASCII_PUNCTUATION, "")
