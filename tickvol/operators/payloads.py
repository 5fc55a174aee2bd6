"""Strict parsing of potentially malformed JSON payloads."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from tickvol.session import session_setting

# Without these options Spark's reader accepts non-standard JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    rows: DataFrame, json_column: str, output_column: str, schema: str
) -> DataFrame:
    """Parse ``json_column`` into a struct with ``schema``; null unless it is a single JSON object.

    Values that do not match the declared type are null. For duplicate keys, the last value is used.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input
    is wrapped in an array that ends with a sentinel holding the input's hash, which is only reached
    if nothing trails the object. ``from_json`` discards a whole array if one element has the wrong
    type, so the rare corrupt records fall back to the slower but more tolerant variant parser.
    """
    array_type = f"array<struct<{schema}, _seal bigint>>"
    checksum = f"xxhash64({json_column})"
    wrapped_json = (
        f"""concat('{{"items":[', {json_column}, ',{{"_seal":', {checksum}, '}}]}}')"""
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    fast_parse = from_json(
        expr(wrapped_json), f"items {array_type}, misfit string", options
    )
    fallback_parse = (
        f"try_variant_get(try_parse_json(_read.misfit), '$.items', '{array_type}')"
    )
    with duplicate_keys_allowed(rows):
        parsed = rows.withColumn("_read", fast_parse).withColumn(
            "_items", expr(f"if(_read.misfit IS NULL, _read.items, {fallback_parse})")
        )
    validated_object = expr(
        f"if(get(_items, 1)._seal = {checksum}, get(_items, 0), NULL)"
    )
    return parsed.withColumn(output_column, validated_object).drop("_read", "_items")


def duplicate_keys_allowed(rows: DataFrame) -> AbstractContextManager[None]:
    """Allow duplicate JSON keys in variant parsing for columns added within this context."""
    return session_setting(
        rows.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    )


def json_string(variant_sql: str) -> Column:
    """Return the value of a variant SQL expression if it is a JSON string, otherwise null."""
    return expr(
        f"if(schema_of_variant({variant_sql}) = 'STRING', string({variant_sql}), NULL)"
    )


def json_integer(variant_sql: str) -> Column:
    """Return the value of a variant SQL expression if it is a JSON integer, otherwise null."""
    return expr(
        f"if(schema_of_variant({variant_sql}) = 'BIGINT', bigint({variant_sql}), NULL)"
    )
