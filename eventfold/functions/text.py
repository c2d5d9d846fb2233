"""Lenient parsing of payload text: malformed input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, regexp_extract
from pyspark.sql.types import DataType, IntegralType, StringType

from eventfold.functions.columns import ColumnOrName, to_column

_INTEGER_PART_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"


def as_text(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(to_column(payload).cast("string"))


def lenient_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits as an integer, allowing a sign and surrounding whitespace and truncating any fraction.

    '12.7' yields 12 and ' -0.9 ' yields 0. Non-numeric text, exponents and out-of-range values yield null.
    """
    return regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast(data_type)


def lenient_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to any atomic type, returning null if it cannot be parsed."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return lenient_integer(text, data_type)
    return text.try_cast(data_type)
