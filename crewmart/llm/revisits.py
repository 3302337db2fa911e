"""Resolve not-modified revisit records to the content they refer to.

When a server returns 304, a crawler stores only that response. Its content is that of the latest
earlier full response for the same URL, provided the validators match; the headers of the 304 then
update the stored ones (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only URLs and timestamps, and payloads are shuffled once. No step sends all
captures of a URL to a single task. Everything runs as Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.llm.frames import checkpoint_to_scratch
from crewmart.llm.warc import canonicalize_url, header_value
from crewmart.operators.frames import with_columns_evaluated_once

# These describe a 304's own connection or its absent body, so they never update stored headers.
NON_UPDATABLE_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]

_NOT_MODIFIED_PROFILE = r"/warc/[0-9.]+/revisit/server-not-modified>?$"

# Join key for payloads. The columns are not nested in a struct, so that payload deduplication and
# the join can share a shuffle.
_SOURCE_COLUMNS = ["source_id", "source_checksum"]


def resolve_revisits(
    records: DataFrame, bucket_seconds: int = 3600, revisits_per_task: int = 100
) -> DataFrame:
    """Resolve every revisit with the not-modified profile in the output of ``parse_records``.

    Returns one row per revisit: ``record_id``, ``url`` (canonical), ``date``, ``outcome``, the
    ``response_id`` and ``response_date`` of the latest strictly earlier complete 200 response,
    and, if resolved, the merged ``headers`` and the ``payload``. The outcomes are:

    - ``resolved``: the ETags match or, if either side lacks one, the Last-Modified dates match.
    - ``resolved_unvalidated``: the revisit has no validator, so the response is assumed to match.
    - ``validator_mismatch``: the revisit's validators are different or missing in the response.
    - ``no_earlier_response``: the URL has no earlier complete 200 response.
    - ``malformed``: the URL or date is null or invalid.

    Ties between responses on URL and date are broken by the greatest record id. Duplicate revisits
    are each returned. Null headers are treated as empty, payloads are never truncated, other
    columns are ignored, and empty input produces no rows. ``bucket_seconds`` and
    ``revisits_per_task`` only control how a skewed URL is split across tasks.
    """
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").rlike(
        _NOT_MODIFIED_PROFILE
    )
    is_full_response = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & ~F.coalesce("partial", F.lit(False))
    )
    # The checksum distinguishes records with null or duplicate ids.
    key_exprs = [
        F.coalesce("record_id", F.lit("")),
        F.xxhash64("target_uri", "date", "headers"),
    ]
    source_key = [expr.alias(name) for expr, name in zip(key_exprs, _SOURCE_COLUMNS)]
    captures = records.filter(is_revisit | is_full_response).select(
        "record_id",
        *source_key,
        is_full_response.eqNullSafe(True).alias("is_full"),
        canonicalize_url("target_uri").alias("url"),
        "date",
        F.coalesce("headers", F.array()).alias("headers"),
    )
    validated = _validate_revisits(
        _with_responses(checkpoint_to_scratch(captures, "captures"), bucket_seconds)
    )
    validated = checkpoint_to_scratch(validated, "judged")

    is_resolved = F.col("outcome").startswith("resolved")
    payloads = records.filter(is_full_response).select(*source_key, "payload")
    return (
        _with_payloads(validated.filter(is_resolved), payloads, revisits_per_task)
        .unionByName(validated.filter(~is_resolved), allowMissingColumns=True)
        .drop(*_SOURCE_COLUMNS)
    )


def merge_headers(stored: Column, update: Column) -> Column:
    """Return the ``stored`` headers not overridden by ``update``, then its updatable headers."""
    connection = F.filter(
        update, lambda header: F.lower(header["name"]) == "connection"
    )
    hop_by_hop = F.split(F.lower(F.array_join(connection["value"], ",")), r"\s*,\s*")
    excluded = F.concat(F.lit(NON_UPDATABLE_HEADERS), hop_by_hop)
    allowed = F.filter(
        update, lambda header: ~F.array_contains(excluded, F.lower(header["name"]))
    )

    def should_keep(header: Column) -> Column:
        name = F.lower(header["name"])
        is_updated = F.exists(update, lambda other: F.lower(other["name"]) == name)
        return ~is_updated | F.array_contains(excluded, name)

    return F.concat(F.filter(stored, should_keep), allowed)


def _with_responses(captures: DataFrame, bucket_seconds: int) -> DataFrame:
    """Left-join each revisit to its latest earlier ``response`` and ``response_date``."""
    responses = (
        captures.filter("is_full")
        .groupBy("url", F.col("date").alias("response_date"))
        .agg(
            F.max(F.struct("record_id", *_SOURCE_COLUMNS, "headers")).alias("response")
        )
    )
    return (
        captures.filter(~F.col("is_full"))
        .join(
            checkpoint_to_scratch(
                _find_prior_response_dates(captures, bucket_seconds), "as_of"
            ),
            ["url", "date"],
            "left",
        )
        .join(
            checkpoint_to_scratch(responses, "responses"),
            ["url", "response_date"],
            "left",
        )
    )


def _find_prior_response_dates(captures: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return the latest earlier ``response_date`` for each revisit ``url`` and ``date``.

    A running maximum is computed over the distinct timestamps in each time bucket. Each bucket is
    seeded with the running maximum over earlier buckets, which needs only one row per bucket.
    """
    bucket = F.floor(F.unix_seconds("date") / bucket_seconds).alias("bucket")
    timestamps = (
        captures.dropna(subset=["url", "date"])
        .groupBy("url", bucket, "date")
        .agg(
            F.max(F.when(F.col("is_full"), F.col("date"))).alias("answered"),
            F.bool_or(~F.col("is_full")).alias("revisited"),
        )
    )

    def get_prior_response_date(order_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        return F.max("answered").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # Seed rows have a null date, so they sort first within their bucket.
    bucket_seeds = (
        timestamps.groupBy("url", "bucket")
        .agg(F.max("answered").alias("answered"))
        .withColumn("answered", get_prior_response_date("bucket", "url"))
    )
    return (
        timestamps.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumn("response_date", get_prior_response_date("date", "url", "bucket"))
        .filter("revisited")
        .select("url", "date", "response_date")
    )


def _validate_revisits(revisits: DataFrame) -> DataFrame:
    """Check the validators of each revisit against its response, and merge their headers."""
    stored = F.col("response.headers")
    validators = {
        "tag": header_value("headers", "etag"),
        "stored_tag": header_value(stored, "etag"),
        "modified": header_value("headers", "last-modified"),
        "stored_modified": header_value(stored, "last-modified"),
    }
    etag, stored_etag, last_modified, stored_last_modified = map(F.col, validators)
    # A weak ETag matches a stored strong ETag with the same value, but not the reverse.
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    outcome = (
        F.when(F.col("url").isNull() | F.col("date").isNull(), "malformed")
        .when(F.col("response").isNull(), "no_earlier_response")
        .when(etag.isNull() & last_modified.isNull(), "resolved_unvalidated")
        .when(
            F.coalesce(etags_match, last_modified == stored_last_modified), "resolved"
        )
        .otherwise("validator_mismatch")
    )
    merged = F.when(
        outcome.startswith("resolved"), merge_headers(stored, F.col("headers"))
    )
    return with_columns_evaluated_once(revisits, validators).select(
        "record_id",
        "url",
        "date",
        outcome.alias("outcome"),
        F.col("response.record_id").alias("response_id"),
        "response_date",
        merged.alias("headers"),
        *(f"response.{name}" for name in _SOURCE_COLUMNS),
    )


def _with_payloads(
    revisits: DataFrame, payloads: DataFrame, revisits_per_task: int
) -> DataFrame:
    """Join revisits to the deduplicated payloads of their responses.

    Only payloads referenced by many revisits are salted across tasks, which takes a second shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_SOURCE_COLUMNS).orderBy("payload")
    )
    payloads = (
        payloads.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")
    )
    salt_counts = revisits.groupBy(*_SOURCE_COLUMNS).agg(
        F.ceil(F.count("*") / revisits_per_task).alias("salts")
    )
    skewed_keys = checkpoint_to_scratch(
        salt_counts.filter(F.col("salts") > 1), "popular"
    )
    if skewed_keys.isEmpty():
        return revisits.join(payloads, _SOURCE_COLUMNS)

    revisit_salt = F.pmod(
        F.hash("record_id", "date", F.spark_partition_id()), F.col("salts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    salted = (
        revisits.join(skewed_keys, _SOURCE_COLUMNS)
        .withColumn("salt", revisit_salt)
        .join(
            payloads.join(skewed_keys, _SOURCE_COLUMNS).withColumn("salt", all_salts),
            [*_SOURCE_COLUMNS, "salt"],
        )
        .drop("salt", "salts")
    )
    return (
        revisits.join(skewed_keys, _SOURCE_COLUMNS, "left_anti")
        .join(payloads, _SOURCE_COLUMNS)
        .union(salted)
    )
