"""Parse staged CSV and JSON files and validate their records.

Each record has its ``file_path``, its ``position`` in the file, its ``record_text`` and one typed
column per field. A bad record also has a ``reason``, and ``bad_column`` names its first invalid
field. Bad records are never dropped here and never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.documents import (
    parse_json_array,
    get_integer,
    is_json,
    is_object,
    get_text,
)
from crewmart.functions.fields import (
    fault,
    text_column,
    cast_field_sql,
    nullify_tokens_sql,
)
from crewmart.operators.frames import with_columns_evaluated_once
from crewmart.schemas import Entity

# Strings treated as null in each file format.
CSV_NULL_TOKENS = ("NULL", "null", "N/A", "")
JSON_NULL_TOKENS = ("NULL", "null")

# Permissive mode pads a short line with nulls and drops the extra fields of a long one.
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "maxColumns": "1000000",
}


def is_bad() -> Column:
    return F.col("reason").isNotNull()


def parse_csv_records(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse each CSV line and validate it against the fields of ``entity``."""
    return _validate_records(parse_csv_fields(lines, entity), entity)


def parse_csv_fields(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse CSV fields by position, skipping the header and blank lines.

    Each field produces a typed column and a ``NAME_text`` column with its raw text. Null tokens
    are replaced with null.
    """
    schema = ", ".join(f"{text_column(field)} string" for field in entity.fields)
    # The leading space is ignored, and prevents Spark from dropping a stray byte order mark.
    fields = F.from_csv(F.concat(F.lit(" "), "record_text"), schema, _CSV_OPTIONS)
    records = (
        lines.filter((F.col("position") > 1) & (F.trim("record_text") != ""))
        .withColumn("fields", fields)
        .select(*lines.columns, "fields.*")
    )
    return _cast_fields(records, entity, CSV_NULL_TOKENS)


def csv_field_count() -> Column:
    """Count the fields in the raw line, since parsing pads short lines with nulls."""
    separators = F.regexp_replace("record_text", '"[^"]*"|[^,"]+|"', "")
    return F.length(separators) + 1


def parse_json_files(files: DataFrame) -> DataFrame:
    """Return one record per file, with its full text as ``document``.

    A valid file contains a single JSON value. If that is an array, the same parse also emits a row
    flagged ``is_element`` for each object in it, with its zero-based ``position`` among all
    elements, its ``employee_id`` and its JSON as ``document``.
    """
    items_with_placeholder = F.concat(
        F.array(F.lit(None).cast("variant")), F.coalesce("items", F.array())
    )
    # Emit the file text in the same explode as the elements to avoid copying it to every row.
    row_structs = F.transform(
        items_with_placeholder,
        lambda item, index: F.struct(
            F.nullif(index - 1, F.lit(-1)).cast("bigint").alias("position"),
            F.when(index == 0, F.col("file_text"))
            .otherwise(F.to_json(item))
            .alias("document"),
            item.alias("item"),
        ),
    )
    is_element = F.col("position").isNotNull()
    return (
        _with_array_elements(files)
        .select(
            "file_path",
            F.col("items").isNull().alias("is_no_array"),
            F.inline(row_structs),
        )
        .filter(~is_element | is_object(F.col("document")))
        .select(
            "file_path",
            "position",
            F.col("document").alias("record_text"),
            "document",
            get_integer(F.col("item"), "employeeId").alias("employee_id"),
            is_element.alias("is_element"),
            F.lit(None).cast("string").alias("bad_column"),
            F.when(F.col("is_no_array") & ~is_json("document"), "BAD_JSON").alias(
                "reason"
            ),
        )
    )


def parse_json_records(
    files: DataFrame, entity: Entity, json_keys: Sequence[str]
) -> DataFrame:
    """Parse and validate JSON array elements, mapping ``json_keys`` to ``entity`` fields in order.

    Positions are zero-based. A file that is not a valid array yields one bad record with a null
    position.
    """
    item = F.col("item")
    items = (
        _with_array_elements(files)
        .withColumn("unreadable", F.when(F.col("items").isNull(), F.col("file_text")))
        .select(
            "file_path",
            "unreadable",
            F.posexplode_outer("items").alias("index", "item"),
        )
        .filter(F.col("index").isNotNull() | F.col("unreadable").isNotNull())
    )
    field_key_pairs = zip(entity.fields, json_keys, strict=True)
    raw_records = items.select(
        "file_path",
        F.col("index").cast("bigint").alias("position"),
        F.coalesce("unreadable", F.to_json(item)).alias("record_text"),
        *(
            get_text(item, key).alias(text_column(field))
            for field, key in field_key_pairs
        ),
    )
    structure_error = F.when(F.col("position").isNull(), "BAD_JSON").when(
        ~is_object(F.col("record_text")), "NOT_AN_OBJECT"
    )
    return _validate_records(
        _cast_fields(raw_records, entity, JSON_NULL_TOKENS), entity
    ).withColumns(
        {
            "bad_column": F.when(structure_error.isNull(), F.col("bad_column")),
            "reason": F.coalesce(structure_error, "reason"),
        }
    )


def _with_array_elements(files: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(files, {"items": parse_json_array("file_text")})


def _cast_fields(
    records: DataFrame, entity: Entity, null_tokens: Sequence[str]
) -> DataFrame:
    text_columns = map(text_column, entity.fields)
    cleaned_columns = {
        name: F.expr(nullify_tokens_sql(name, null_tokens)) for name in text_columns
    }
    typed_columns = {
        field.name: F.expr(cast_field_sql(field)) for field in entity.fields
    }
    return with_columns_evaluated_once(
        records.withColumns(cleaned_columns), typed_columns
    )


def _validate_records(records: DataFrame, entity: Entity) -> DataFrame:
    bad_column_exprs = [
        f"nvl2({fault(field)}, '{field.name}', NULL)" for field in entity.fields
    ]
    return records.selectExpr(
        "file_path",
        "position",
        "record_text",
        *(field.name for field in entity.fields),
        *(f"CAST(NULL AS {field.type}) AS {field.name}" for field in entity.attached),
        f"coalesce({', '.join(bad_column_exprs)}) AS bad_column",
        f"coalesce({', '.join(map(fault, entity.fields))}) AS reason",
    )
