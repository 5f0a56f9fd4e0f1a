"""Strict JSON parsing; Spark's reader is lenient by default."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "skygap_end_of_text"


def parse_json(text: Column | str, schema: DataType | str) -> Column:
    """Parse standard JSON with an explicit schema; a value of the wrong type becomes null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_single_json_object(text: str) -> Column:
    """Check that the text is exactly one complete JSON object; false for null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array whose second element is a sentinel that the parser must reach. The sentinel holds a hash
    of the text, so the input cannot spoof it. Only syntax is checked; no input values are converted.
    """
    wrapped = expr(
        f"""concat('[', {text}, ',{{"{_END_SENTINEL}":', xxhash64({text}), '}}]')"""
    )
    expected = expr(
        f"array(struct(bigint(NULL) AS {_END_SENTINEL}), struct(xxhash64({text}) AS {_END_SENTINEL}))"
    )
    return parse_json(wrapped, f"array<struct<{_END_SENTINEL}: bigint>>").eqNullSafe(
        expected
    )


def json_type(variant: str) -> Column:
    """Classify a variant as ``null``, ``number``, ``text`` or ``other`` (boolean, array, object)."""
    type_map = "map('VOID', 'null', 'STRING', 'text', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    type_name = (
        f"substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '(', 1)"
    )
    # Short-circuit arrays, since inferring their schema would scan every element.
    has_elements = f"try_variant_get({variant}, '$[0]') IS NOT NULL"
    return expr(
        f"if({has_elements}, 'other', coalesce(try_element_at({type_map}, {type_name}), 'other'))"
    )
