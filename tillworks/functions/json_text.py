r"""Parse the fields of a JSON object while preserving their exact text.

``from_json`` alone cannot validate a message. It converts unquoted numbers through a double, treats a missing
field as null, treats a nested object like a string containing JSON, and ignores trailing content after the
object. To avoid this, a single regular expression first rewrites every scalar as a tagged string.
``from_json`` then returns one of the following for each field:

===================  ==============================================
``=text``            a string, number or boolean, as it was written
``null=``            an explicit null
``{...}``, ``[...]`` an object or an array
SQL null             a missing field
===================  ==============================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)

SCALAR_PREFIX = "="
NULL_MARKER = "null="

_STRING_BODY = r'(?>[^"\\]*(?:\\.[^"\\]*)*+)'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Each match starts where the previous one ended and skips entire strings, so a colon inside a string is never
# mistaken for the start of a value.
_UP_TO_SCALAR = rf'\G((?:[^":]+|"{_STRING_BODY}"|:(?=\s*[\[{{]))*+:\s*)'
_NEXT_SCALAR = rf'{_UP_TO_SCALAR}(?:"({_STRING_BODY})"|({_NUMBER}|true|false)|(null))'
_SCALAR_REPLACEMENT = f'$1"$4{SCALAR_PREFIX}$2$3"'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _build_string_schema(field_names: Sequence[str]) -> str:
    return "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">"


def with_json_fields(
    df: DataFrame, input_col: str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of tagged values for ``field_names``, or null unless ``input_col`` is exactly one JSON object.

    For duplicate JSON keys, the last value is used.
    """
    tagged_json = regexp_replace(input_col, _NEXT_SCALAR, _SCALAR_REPLACEMENT)
    # Wrap the input in an array followed by a sentinel element, which is only reached if there is no trailing
    # content. The input cannot forge the sentinel, because the sentinel's value is untagged.
    wrapped_json = concat(lit("["), tagged_json, lit(f',{{"{field_names[0]}":0}}]'))
    elements = from_json(
        wrapped_json,
        f"array<{_build_string_schema(field_names)}>",
        _STRICT_JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing expression in every filter.
    parsed_df = df.withColumn(output_col, explode(array(elements)))
    is_single_object = get(output_col, 1)[field_names[0]] == "0"
    return parsed_df.withColumn(output_col, when(is_single_object, get(output_col, 0)))


def parse_nested_fields(value: Column, field_names: Sequence[str]) -> Column:
    """Parse a tagged JSON object into a struct of tagged fields. Return null for any other value."""
    return when(
        value.startswith("{"), from_json(value, _build_string_schema(field_names))
    )


def extract_scalar_text(value: Column) -> Column:
    """Return the text of a tagged scalar, or null for a missing field, JSON null, object or array."""
    return when(
        value.startswith(SCALAR_PREFIX), substr(value, lit(len(SCALAR_PREFIX) + 1))
    )
