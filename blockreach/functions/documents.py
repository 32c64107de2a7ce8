"""JSON parsing and serialization. Parsing uses Spark's variant type, which distinguishes ``7`` from ``"7"``."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# JSON types that can be cast to each column type. Any value can be cast to string.
_ACCEPTED_JSON_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "boolean": ["boolean"],
}

# A variant does not preserve the original notation of numbers with 19 or more digits, so such field values are
# wrapped in an object that stores the number as a string under this key.
_BIG_NUMBER_KEY = "blockreach:number"
_BIG_NUMBER_PATTERN = r"\s*+-?[1-9]\d{18}"
_UP_TO_BIG_NUMBER_PATTERN = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!{_BIG_NUMBER_PATTERN}))*+:\s*+'
)
_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?"


def to_document(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), WRITE_OPTIONS)


def parse_document(spark: SparkSession, text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one well-formed JSON value.

    Use ``cast_json_value`` to read the result. Spark ignores anything after the first value, so the input is parsed
    as the first element of a two-element array to detect trailing content. Duplicate keys are allowed, and the last
    value wins. Spark only supports this through a session config, which this function enables as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = regexp_replace(
        text,
        rf"\G({_UP_TO_BIG_NUMBER_PATTERN})({_NUMBER_PATTERN})",
        f'$1{{"{_BIG_NUMBER_KEY}":"$2"}}',
    )
    text = when(text.rlike(f":{_BIG_NUMBER_PATTERN}"), wrapped).otherwise(text)
    values = try_variant_get(
        try_parse_json(concat(lit("["), text, lit(",0]"))), "$", "array<variant>"
    )
    return transform(array(values), lambda pair: when(array_size(pair) == 2, pair[0]))[
        0
    ]


def members(value: Column, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map of variants, or null if there is no object."""
    return try_variant_get(value, path, "map<string,variant>")


def to_json_string(value: Column) -> Column:
    """Serialize a parsed object, array or ``members`` map back to JSON, unwrapping big numbers."""
    return regexp_replace(
        to_json(value), rf'\{{"{_BIG_NUMBER_KEY}":"({_NUMBER_PATTERN})"\}}', "$1"
    )


def json_type(value: Column, allow_overflow: bool = True) -> Column:
    """Infer a JSON value's type: ``bigint``, ``double``, ``boolean`` or, for anything else, ``string``.

    Returns null for a null or missing value. A ``bigint`` has no fraction or exponent, and must also fit in 64 bits
    unless ``allow_overflow`` is set.
    """
    type_prefix = _type_name_prefix(value)
    big_number = _extract_big_number(value)
    is_integer = (
        big_number.rlike(r"\A-?\d+\z")
        if allow_overflow
        else big_number.try_cast("bigint").isNotNull()
    )
    return (
        when(value.isNull() | is_variant_null(value), lit(None))
        .when((type_prefix == "BIG") | is_integer, "bigint")
        .when(type_prefix.isin("DEC", "DOU") | big_number.isNotNull(), "double")
        .when(type_prefix == "BOO", "boolean")
        .otherwise("string")
    )


def cast_json_value(value: Column, column_type: str) -> Column:
    """Cast a JSON value to ``bigint``, ``double``, ``boolean`` or ``string``, returning null on a type mismatch.

    Any value can be cast to ``string``: strings are unchanged, and other values are serialized as JSON.
    """
    converted = try_variant_get(value, "$", column_type)
    if column_type == "string":
        # Spark would serialize 3.0 as 3, which changes its inferred type.
        decimal_text = regexp_replace(to_json(value), r"\A-?\d+\z", "$0.0")
        is_nested = _type_name_prefix(value).isin("OBJ", "ARR")
        return (
            when(_type_name_prefix(value) == "DEC", decimal_text)
            .when(is_nested, to_json_string(value))
            .otherwise(converted)
        )
    if column_type not in _ACCEPTED_JSON_TYPES:
        raise ValueError(
            f"a JSON value can be read as string, {', '.join(_ACCEPTED_JSON_TYPES)}, not as {column_type}"
        )
    converted = coalesce(converted, _extract_big_number(value).try_cast(column_type))
    return when(json_type(value).isin(_ACCEPTED_JSON_TYPES[column_type]), converted)


def _type_name_prefix(value: Column) -> Column:
    """Return the first three characters of the variant's Spark type name."""
    return substring(schema_of_variant(value), 1, 3)


def _extract_big_number(value: Column) -> Column:
    return try_variant_get(value, f"$['{_BIG_NUMBER_KEY}']", "string")
