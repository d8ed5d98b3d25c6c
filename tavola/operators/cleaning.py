"""Table-wide cleaning of placeholder text and of quantities written with units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tavola.functions.text import digits_value, first_number, missing_to_null, text_before


def clean_missing(df: DataFrame, columns: Sequence[str],
                  sentinels: tuple[str, ...] = ("", "null"), suffix: str = "") -> DataFrame:
    """Turn placeholder spellings of nothing into SQL NULL in the given columns.

    With a ``suffix`` the cleaned values go to new columns and the raw text stays beside them.
    """
    return df.withColumns({f"{c}{suffix}": missing_to_null(c, sentinels) for c in columns})


def parse_quantity(df: DataFrame, column: str, mode: str, name: str | None = None) -> DataFrame:
    """Add the number written in a text column with a unit.

    Modes: ``before_unit`` (text before the first 'k', as a decimal; 'null' gives NULL),
    ``digits`` (every digit concatenated, as an integer) and ``decimal`` (the first number,
    digits optionally followed by a point and digits, as a double).
    """
    readers = {
        "before_unit": lambda c: text_before(c, "k"),
        "digits": digits_value,
        "decimal": first_number,
    }
    if mode not in readers:
        raise ValueError(f"unknown mode {mode!r}")
    return df.withColumn(name or f"{column}_value", readers[mode](column))
