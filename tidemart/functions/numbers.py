"""Strict parsing of numbers carried as text in change images and events."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain integer: optional sign, then ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal: optional sign, digits, optionally a point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type`` (int, bigint or double); null if it does not fit."""
    pattern = DECIMAL_TEXT if sql_type == "double" else INTEGER_TEXT
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def position_number(logfile_name: Column) -> Column:
    """The integer after the last dot of a log file name (``mysql-bin.000123`` gives 123)."""
    return F.substring_index(logfile_name, ".", -1).try_cast("bigint")
