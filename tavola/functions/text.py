"""Reading the dirty text columns of the order tables.

"Nothing" is spelled three ways in these tables: SQL NULL, the empty string and the text
``'null'``. Quantities carry units (``'7.5 km'``, ``'25mins'``), times are stored as text and
topping lists are ids joined by ``', '``. Everything here is a plain Column expression, so it
runs inside whole-stage code generation and never touches Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder spellings of "no value" that appear in text columns.
NULL_TEXT = "null"
LIST_SEPARATOR = ", "
# Wall-clock timestamps are stored as 'YYYY-MM-DD HH:MM:SS'.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A decimal number: digits, optionally a point and more digits.
NUMBER_PATTERN = r"([0-9]+(?:[.][0-9]+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_list(c: Column | str) -> Column:
    """True when a list column holds no ids: SQL NULL, '' or the text 'null'."""
    c = _col(c)
    return c.isNull() | c.isin("", NULL_TEXT)


def missing_to_null(c: Column | str, sentinels: tuple[str, ...] = ("", NULL_TEXT)) -> Column:
    """The value with placeholder spellings of nothing turned into SQL NULL."""
    c = _col(c)
    return F.when(~c.isin(*sentinels), c)


def id_tokens(c: Column | str) -> Column:
    """The list text split on ', ' into string tokens; an empty array for blank lists."""
    c = _col(c)
    return F.when(is_blank_list(c), F.array().cast("array<string>")).otherwise(
        F.split(c, LIST_SEPARATOR))


def id_values(c: Column | str) -> Column:
    """The list as ``array<bigint>``, in written order with repeats; non-integer tokens dropped."""
    as_longs = F.transform(id_tokens(c), lambda t: t.try_cast("long"))
    return F.filter(as_longs, lambda v: v.isNotNull())


def delivered(pickup_time: Column | str) -> Column:
    """An order counts as delivered when its pickup text is neither SQL NULL nor 'null'."""
    c = _col(pickup_time)
    return c.isNotNull() & (c != NULL_TEXT)


def read_wall_clock(c: Column | str) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' as ``timestamp_ntz`` (no zone shift); NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(WALL_CLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def first_number(c: Column | str, kind: str = "double") -> Column:
    """The first decimal number in the text, as a value of type ``kind``; NULL when there is none."""
    c = _col(c)
    found = F.regexp_extract(c, NUMBER_PATTERN, 1)
    return F.when(found != "", found.try_cast(kind))


def digits_value(c: Column | str) -> Column:
    """All digits of the text concatenated and read as an integer ('7.5 km' reads as 75)."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def text_before(c: Column | str, marker: str) -> Column:
    """The text before the first ``marker`` (all of it if absent), trimmed, read as a decimal.

    SQL NULL, 'null' and text that is not a number give NULL.
    """
    c = _col(c)
    piece = F.trim(F.split_part(c, F.lit(marker), F.lit(1)))
    return F.when(c != NULL_TEXT, piece.try_cast("decimal(20,6)"))
