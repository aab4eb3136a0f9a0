"""Helpers for parsing JSON columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that input documents cannot collide with or forge the sentinel.
_SENTINEL = f"seal{uuid4().hex[-15:]}"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated once per row.

    Predicate pushdown inlines a projected expression into every pushed filter, which would parse
    a document once per condition. The generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str | None = None
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless `text` is exactly one JSON object.

    `schema` is a DDL string of field names and types. If omitted, the result is a map of all keys to string values.
    """
    object_type = (
        f"struct<{schema}, {_SENTINEL} string>" if schema else "map<string, string>"
    )
    parsed = _parse_with_sentinel(text, object_type, f'{{"{_SENTINEL}":""}}')
    return df.withColumn("_frame", evaluate_once(parsed)).selectExpr(
        "* EXCEPT (_frame)",
        f"IF({_is_fully_parsed_sql(f'.{_SENTINEL} IS NOT NULL')}, _frame.{_SENTINEL}[0], NULL) AS {output_col}",
    )


def with_is_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add `output_col`, which is true if `text` is exactly one JSON value of any type."""
    parsed = _parse_with_sentinel(text, "string", f'"{_SENTINEL}"')
    sentinel_check = f" = '{_SENTINEL}'"
    return df.withColumn("_frame", evaluate_once(parsed)).selectExpr(
        "* EXCEPT (_frame)", f"{_is_fully_parsed_sql(sentinel_check)} AS {output_col}"
    )


def _parse_with_sentinel(text: Column, value_type: str, sentinel_json: str) -> Column:
    """Parse `text` as the first element of a two-element array that ends with a sentinel.

    On its own, `from_json` ignores trailing content and returns partial results for malformed input. Here, anything
    other than exactly one value shifts the sentinel or invalidates the array, and the input cannot forge either.
    """
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    return F.from_json(
        wrapped, f"{_SENTINEL} array<{value_type}>, broken string", options
    )


def _is_fully_parsed_sql(sentinel_check: str) -> str:
    return f"_frame.broken IS NULL AND get(_frame.{_SENTINEL}, 1){sentinel_check}"


def mark_strings(document: Column) -> Column:
    """Mark every string in a JSON document with a leading space.

    When parsed as strings, the number 1 and the string "1" are identical. Inserting a space after every
    double quote distinguishes them and keeps the document valid.
    """
    return F.replace(document, F.lit('"'), F.lit('" '))


def unmark_string(marked_string: Column) -> Column:
    """Restore a string value by removing the spaces added by `mark_strings`."""
    return F.replace(F.substr(marked_string, F.lit(2)), F.lit('" '), F.lit('"'))


def json_type_name(marked_value: Column) -> Column:
    """Return the JSON type of a value from a `mark_strings` document. Only its first character is required."""
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(first_char == " ", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
