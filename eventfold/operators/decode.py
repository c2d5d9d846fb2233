"""Parse text payloads into typed columns, in batch or streaming. Malformed payloads never fail the job."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, split
from pyspark.sql.types import StructField, StructType

from eventfold.functions.aggregates import make_struct
from eventfold.functions.json import (
    extract_valid_object,
    parse_with_sentinel,
    get_parse_type,
    strict_cast,
)
from eventfold.functions.text import lenient_cast
from eventfold.sources.schemas import to_struct_type


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a plain projection into every filter that references it, which would parse
    a payload several times. A generator acts as an optimization barrier.
    """
    return rows.select("*", inline(array(make_struct(**columns))))


def decode_delimited(
    rows: DataFrame, text: Column, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Parse delimited text into one column per field of `schema`, matched by position.

    Quoting is not supported and whitespace is not trimmed. Extra tokens are ignored; missing or
    unparseable ones are null.
    """
    fields = to_struct_type(schema).fields
    tokenized = rows.withColumn(
        "_tokens", split(text, re.escape(separator), len(fields) + 1)
    )
    typed_columns = {
        field.name: lenient_cast(get("_tokens", position), field.dataType)
        for position, field in enumerate(fields)
    }
    return with_columns_evaluated_once(tokenized, **typed_columns).drop("_tokens")


def with_json_object(
    rows: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse `text` into a struct column with `schema`; null unless it is exactly one valid JSON object."""
    parsed = with_columns_evaluated_once(
        rows, _framed=parse_with_sentinel(text, schema)
    )
    return with_columns_evaluated_once(
        parsed, **{output_col: extract_valid_object(col("_framed"))}
    ).drop("_framed")


def decode_json(rows: DataFrame, text: Column, schema: StructType | str) -> DataFrame:
    """Parse a JSON object into one column per field of `schema`, matched by name, and add `valid_json`.

    Formatting, field order and extra fields are ignored. An invalid field does not affect the others.
    """
    fields = to_struct_type(schema).fields
    parse_schema = StructType(
        [StructField(field.name, get_parse_type(field.dataType)) for field in fields]
    )
    json_object = col("_object")
    typed_columns = {
        field.name: strict_cast(json_object[field.name], field.dataType)
        for field in fields
    }
    parsed = with_json_object(rows, text, parse_schema, "_object")
    return with_columns_evaluated_once(
        parsed, valid_json=json_object.isNotNull(), **typed_columns
    ).drop("_object")
