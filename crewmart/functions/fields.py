"""Cast raw text fields to typed values and report validation errors.

A field's raw text is in column ``NAME_text`` and its typed value is in ``NAME``. Rules are built as
Spark SQL strings because a record has dozens of them, and each string takes only one call to Spark.
"""

from collections.abc import Sequence

from crewmart.schemas import Field

# Spark's casts accept formats that source files must not use (padding, exponents, a bare year as
# a date), so validate the format before casting.
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_YEAR_FIRST_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DAY_FIRST_DATE = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"


def text_column(field: Field) -> str:
    return f"{field.name}_text"


def nullify_tokens_sql(text_col: str, null_tokens: Sequence[str]) -> str:
    """Build SQL that returns ``text_col``, or null if it matches one of ``null_tokens``."""
    tokens_sql = ", ".join(f"'{token}'" for token in null_tokens)
    return f"CASE WHEN {text_col} NOT IN ({tokens_sql}) THEN {text_col} END"


def cast_field_sql(field: Field) -> str:
    """Build SQL that casts the raw text of ``field``; null if malformed, too long or out of range."""
    text_col = text_column(field)
    if field.max_length:
        return f"CASE WHEN length({text_col}) <= {field.max_length} THEN {text_col} END"
    if field.type == "string":
        return text_col
    if field.day_first:
        pattern = _DAY_FIRST_DATE
        cast_sql = f"try_to_date({text_col}, 'd-M-yyyy')"
    else:
        pattern = {"bigint": _INTEGER, "date": _YEAR_FIRST_DATE}.get(
            field.type, _DECIMAL
        )
        cast_sql = f"try_cast({text_col} AS {field.type})"
    return f"CASE WHEN {text_col} RLIKE r'{pattern}' THEN {cast_sql} END"


def fault(field: Field) -> str:
    """Build SQL that returns the validation error code for ``field``, or null if it is valid."""
    text_col = text_column(field)
    missing_sql = "'MISSING'" if field.required else "NULL"
    error_code = {"string": "TOO_LONG", "date": "BAD_DATE"}.get(
        field.type, "BAD_NUMBER"
    )
    return f"CASE WHEN {text_col} IS NULL THEN {missing_sql} WHEN {field.name} IS NULL THEN '{error_code}' END"
