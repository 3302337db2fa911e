"""Typed accessors for schemaless JSON documents stored as Spark variants.

Keys are case-sensitive. Missing keys, JSON nulls, type mismatches and non-object documents all
return null instead of failing the job.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "crewmart: end of text"

# Matches a JSON number, or a JSON string containing a plain decimal.
_NUMERIC_JSON = r'\A(-?[0-9].*|"[+-]?[0-9]+(\.[0-9]+)?")\z'

# The first character of a JSON value determines its type. Any other character starts a number.
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Spark's JSON reader accepts non-standard syntax by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text_col: str) -> Column:
    """Parse a text column as a variant, returning null unless it is exactly one valid JSON value."""
    return F.expr(parse_document_sql(text_col))


def parse_document_sql(text_col: str) -> str:
    return f"CASE WHEN {_is_single_json_value_sql(text_col)} THEN try_parse_json({text_col}) END"


def is_json(text_col: str) -> Column:
    """Check whether text of any size is exactly one valid JSON value, without materializing it."""
    wrapped_json = F.concat(F.lit('{"value":'), F.col(text_col), F.lit(',"ends":true}'))
    is_strict = F.from_json(wrapped_json, "ends boolean", _STRICT_JSON_OPTIONS)["ends"]
    return F.coalesce(
        F.expr(_is_single_json_value_sql(text_col)) & is_strict, F.lit(False)
    )


def parse_json_array(text_col: str) -> Column:
    """Parse text as an array of variants, returning null unless it is exactly one JSON array.

    Each element is a separate variant, so the 128 MB variant limit does not apply to the whole
    array. A sentinel appended to the text detects trailing content after the array.
    """
    wrapped_json = F.concat(
        F.lit("["), F.col(text_col), F.lit(f',["{_END_SENTINEL}"]]')
    )

    def unwrap(pair: Column) -> Column:
        sentinel = F.get(F.get(pair, 1), 0).try_cast("string")
        return F.when(sentinel == _END_SENTINEL, F.get(pair, 0))

    # Transform a single-element array to reference the parsed value twice without parsing it twice.
    return F.transform(
        F.array(
            F.from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON_OPTIONS)
        ),
        unwrap,
    )[0]


def object_to_map(document: Column) -> Column:
    """Convert a JSON object to a map of string keys to variant values."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    type_map = F.create_map(*map(F.lit, chain(*_TYPE_BY_FIRST_CHARACTER.items())))
    first_char = F.substring(F.to_json(value), 1, 1)
    return F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))


def is_object(compact_json: Column) -> Column:
    """Check whether a value serialized by ``to_json`` is a JSON object."""
    return compact_json.startswith("{")


def get_text(document: Column, key: str) -> Column:
    """Extract a value as text: strings unquoted and unescaped, other values as compact JSON."""
    return F.try_variant_get(document, f"$.{key}", "string")


def get_text_array(document: Column, key: str) -> Column:
    """Extract array elements as text, preserving order, nulls and duplicates."""
    return F.try_variant_get(document, f"$.{key}", "array<string>")


def get_string_elements(document: Column, key: str) -> Column:
    """Extract only the array elements that are JSON strings."""
    values = F.try_variant_get(document, f"$.{key}", "array<variant>")
    strings = F.filter(values, lambda value: F.to_json(value).startswith('"'))
    return strings.cast("array<string>")


def get_integer(document: Column, key: str) -> Column:
    """Extract a number or numeric string as bigint, rounded half away from zero; null on overflow."""
    json_text = F.to_json(F.try_variant_get(document, f"$.{key}", "variant"))
    numeric_text = F.btrim(F.regexp_extract(json_text, _NUMERIC_JSON, 1), F.lit('"'))
    return (
        F.nullif(numeric_text, F.lit("")).try_cast("decimal(20,0)").try_cast("bigint")
    )


def get_boolean(document: Column, key: str) -> Column:
    value = F.try_variant_get(document, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def _is_single_json_value_sql(text_col: str) -> str:
    """Build a SQL predicate that checks the text contains exactly one JSON value.

    Spark stops parsing after the first value and ignores the rest. Wrapping the text in an array
    and looking for a sentinel as the second element detects trailing content.
    """
    wrapped_sql = f"""concat('[', {text_col}, ',"{_END_SENTINEL}"]')"""
    return f"get_json_object({wrapped_sql}, '$[1]') = '{_END_SENTINEL}'"
