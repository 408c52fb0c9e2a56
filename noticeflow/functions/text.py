"""Text cleaning and digest formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
STRIP_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

NOT_AVAILABLE = "N/A"
UNKNOWN_STATE = "??"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Stored form of a text field: strip outer white space, empty becomes null.

    The input is already text (a non-string JSON value arrives as its JSON
    text). Inner white space, case, accents and Unicode form are kept.
    """
    return F.nullif(F.btrim(_col(c), F.lit(STRIP_CHARS)), F.lit(""))


def truncate(c: Column | str, n: int) -> Column:
    """First n characters, counted as code points, with no ellipsis."""
    return F.substring(_col(c), 1, n)


def text_or_na(c: Column | str) -> Column:
    """Description for display: N/A when null or empty."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(NOT_AVAILABLE))


def state_or_unknown(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(UNKNOWN_STATE))


def format_money(c: Column | str) -> Column:
    """'R$ 1,234.50': comma thousands, dot decimal, half-even on the exact
    binary value; null is shown as zero."""
    return F.concat(F.lit("R$ "), F.format_number(F.coalesce(_col(c), F.lit(0.0)), 2))


def alert_line(state: Column, description: Column, deadline: Column, estimate: Column) -> Column:
    """Digest line of one alert: state, description, deadline and value."""
    return F.concat(
        F.lit("["), state_or_unknown(state), F.lit("] "),
        truncate(text_or_na(description), 70),
        F.lit(" | Encerra: "), F.coalesce(deadline, F.lit(NOT_AVAILABLE)),
        F.lit(" | Valor est.: "), format_money(estimate),
    )


def new_notice_line(state: Column, description: Column, estimate: Column) -> Column:
    """Digest line of one new notice in the day comparison."""
    return F.concat(
        F.lit("["), state_or_unknown(state), F.lit("] "),
        truncate(text_or_na(description), 65),
        F.lit(" | "), format_money(estimate),
    )


def first_day(c: Column | str) -> Column:
    """Publication day: the first ten characters of the timestamp text."""
    return F.substring(_col(c), 1, 10)
