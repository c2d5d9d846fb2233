"""Strict parsing of JSON objects with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Spark's parser rejects more than 1,000 nesting levels. The layer depth is even so that, when objects
# and arrays alternate, every split falls on an array.
_DEEPEST, _LAYER_DEPTH = 900, 500
_JSON_TOKEN_PATTERN = r"""r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++|.'"""
_END_SENTINEL = "end_of_json_text_7c1e5b"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_DECIMAL_PATTERN = (
    r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,4})?)\s*\z"
)


def parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse text as the first element of an array that ends in a sentinel, for `extract_valid_object`.

    Spark's parser stops after the first value and ignores the rest. The wrapper forces it to read
    the whole input, so concatenated records and trailing garbage are detected.
    """
    element_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    )
    wrapper_schema = StructType(
        [
            StructField("items", ArrayType(element_schema)),
            StructField("flawed", StringType()),
        ]
    )
    return from_json(
        concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def extract_valid_object(wrapper: Column) -> Column:
    """Unwrap a `parse_with_sentinel` result, returning null unless the text was exactly one valid JSON object.

    A field of the wrong type becomes null without affecting the others. The parser marks both type
    mismatches and syntax errors as corrupt, so the few corrupt records are reparsed to tell them apart.
    """
    items = wrapper["items"]
    corrupt_record = wrapper["flawed"]
    is_single_object = (array_size(items) == 2) & get(items, 1)[_END_SENTINEL]
    return when(
        is_single_object
        & (corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()),
        get(items, 0),
    )


def get_parse_type(data_type: DataType) -> DataType:
    """Return the type to parse a field as, so that `strict_cast` can still inspect the original JSON value."""
    return (
        VariantType() if isinstance(data_type, (StringType, DecimalType)) else data_type
    )


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a field parsed as `get_parse_type(data_type)` to `data_type`, returning null on a JSON type mismatch.

    Strings must be JSON strings, and integers must be JSON integers within range. Decimals may be quoted,
    as producers do to preserve precision, and are rounded half away from zero to their scale.
    """
    if isinstance(data_type, StringType):
        return when(schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(data_type, DecimalType):
        return regexp_extract(value.cast("string"), _DECIMAL_PATTERN, 1).try_cast(
            data_type
        )
    return value


def split_json_layers(column_name: str) -> Column:
    """Split JSON that is nested too deeply for Spark's parser into parseable layers. Other text yields null.

    An array or object that starts a new layer is replaced by its index in the result, whose last element
    is the outermost layer. If any part of the input is invalid, that element is invalid too.
    """
    quoted_col = f"`{column_name}`"
    tokens_sql = f"regexp_extract_all({quoted_col}, {_JSON_TOKEN_PATTERN}, 0)"
    depth_delta_sql = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    open_count_sql = f"octet_length({quoted_col}) - octet_length(replace(replace({quoted_col}, '['), '{{'))"
    max_depth_sql = f"aggregate({tokens_sql}, array(0, 0), (at, token) -> array(at[0] + {depth_delta_sql}, greatest(at[1], at[0])))[1]"
    empty_array_sql = "CAST(array() AS array<string>)"
    # Conditions are ordered cheapest first, and the first two rule out almost all rows.
    return expr(f"""
        CASE WHEN octet_length({quoted_col}) > {_DEEPEST} AND {open_count_sql} > {_DEEPEST} AND {max_depth_sql} > {_DEEPEST}
        THEN aggregate(
            {tokens_sql},
            named_struct('depth', 0, 'part', '', 'waiting', {empty_array_sql}, 'done', {empty_array_sql}),
            (cut, token) -> CASE
                WHEN token IN ('[', '{{') AND cut.depth > 0 AND cut.depth % {_LAYER_DEPTH} = 0 THEN named_struct(
                    'depth', cut.depth + 1, 'part', token,
                    'waiting', array_prepend(cut.waiting, cut.part), 'done', cut.done)
                WHEN token IN (']', '}}') AND cut.depth > 1 AND cut.depth % {_LAYER_DEPTH} = 1 THEN named_struct(
                    'depth', cut.depth - 1, 'part', concat(cut.waiting[0], ' ', size(cut.done), ' '),
                    'waiting', slice(cut.waiting, 2, size(cut.waiting)),
                    'done', array_append(cut.done, concat(cut.part, token)))
                ELSE named_struct(
                    'depth', cut.depth + {depth_delta_sql}, 'part', concat(cut.part, token),
                    'waiting', cut.waiting, 'done', cut.done)
            END,
            cut -> array_append(
                cut.done, if(cut.depth = 0 AND forall(cut.done, it -> try_parse_json(it) IS NOT NULL), cut.part, ''))
        ) END""")
