"""Column expressions for delimited records and strict number parsing.

Record files are split with Spark's ``split`` on a literal delimiter. Two
field-count rules exist, matching the two record jobs:

* ``java_field_count``: Java's ``String.split`` drops every trailing empty
  field, so ``a|b||`` has two fields and an empty line has none. The balance
  job keeps only lines with exactly eight such fields.
* ``scanner_field_count``: the orders job's scanner drops only the one empty
  field after a final delimiter, so ``a|b||`` has three fields.

Numbers that must parse are checked against a pattern first and raise an
error naming the line otherwise, so bad input fails the job instead of
silently turning into NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer as Java's Integer.parseInt / Long.parseLong reads it.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal or exponent number as Java's Double.parseDouble reads it.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Exact type for summing money given as decimal text.
MONEY_TYPE = "decimal(38,10)"


def split_fields(line: Column, sep: str = "|") -> Column:
    """All fields of a line, trailing empty fields included."""
    return F.split(line, re.escape(sep), -1)


def strip_trailing_separators(line: Column, sep: str = "|") -> Column:
    return F.regexp_replace(line, re.escape(sep) + "+\\z", "")


def java_fields(line: Column, sep: str = "|") -> Column:
    """Fields after Java's ``split``: trailing empty fields removed."""
    stripped = strip_trailing_separators(line, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def java_field_count(line: Column, sep: str = "|") -> Column:
    return F.size(java_fields(line, sep))


def scanner_field_count(line: Column, sep: str = "|") -> Column:
    """Field count of a scanner that drops only the empty field after a final delimiter."""
    n = F.size(split_fields(line, sep))
    drop_last = (line == "") | line.endswith(sep)
    return n - F.when(drop_last, 1).otherwise(0)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based), NULL when missing."""
    return F.get(fields, pos)


def is_int_text(text: Column) -> Column:
    return text.rlike(INT_PATTERN)


def is_number_text(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def try_int(text: Column, type_name: str = "bigint") -> Column:
    """Decimal integer text as ``type_name``; NULL when it does not parse or fit."""
    return F.when(is_int_text(text), text.try_cast(type_name))


def strict_int(text: Column, what: str, line: Column, type_name: str = "bigint") -> Column:
    """Decimal integer text as ``type_name``; raises an error naming the line otherwise."""
    value = try_int(text, type_name)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot parse {what} in line: "), line))
    ).cast(type_name)


def strict_money(text: Column, what: str, line: Column) -> Column:
    """Decimal number text as an exact decimal; raises an error naming the line otherwise."""
    value = F.when(is_number_text(text), text.try_cast(MONEY_TYPE))
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot parse {what} in line: "), line))
    ).cast(MONEY_TYPE)
