"""Parse WARC records (ISO 28500) and their embedded HTTP messages into columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.operators.frames import with_columns_evaluated_once

_BLANK_LINE = "\r\n\r\n"

# Captures the scheme, userinfo, host, port, path and query of an absolute URL, but no fragment.
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*+)://([^/?#]*@)?(\[[^\]]*\]|[^/?#:]*+)(?::0*+(\d*+))?"
    r"([^?#]*+)\??([^#]*+).*"
)

# Percent-encodings of unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(?:[46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


def parse_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``date``, ``profile``, ``partial``
    (truncated or segmented), the HTTP ``status``, the HTTP ``headers`` as (``name``, ``value``)
    structs in their original order, and the raw ``payload``. Missing or malformed fields are null.
    """
    warc = _split_at_blank_line(
        records.select(F.col(record_column).cast("binary").alias("rest"))
    )
    fields = {
        "names": _field_names(F.lower("head")),
        "values": _field_values(F.col("head")),
    }

    def get_field(name: str) -> Column:
        return F.get("values", F.array_position("names", name).cast("int") - 1)

    content_length = get_field("content-length").try_cast("int")
    marked_partial = F.coalesce(
        get_field("warc-truncated"), get_field("warc-segment-number")
    ).isNotNull()
    is_truncated = F.coalesce(F.length("rest") < content_length, F.lit(False))
    blocks = with_columns_evaluated_once(warc, fields).select(
        get_field("warc-record-id").alias("record_id"),
        F.lower(get_field("warc-type")).alias("record_type"),
        F.btrim(get_field("warc-target-uri"), F.lit("<>")).alias("target_uri"),
        get_field("warc-date").try_cast("timestamp").alias("date"),
        get_field("warc-profile").alias("profile"),
        (marked_partial | is_truncated).alias("partial"),
        F.substring("rest", 1, F.coalesce(content_length, F.length("rest"))).alias(
            "rest"
        ),
    )
    head = F.col("head")
    headers = F.arrays_zip(
        _field_names(head).alias("name"), _field_values(head).alias("value")
    )
    return _split_at_blank_line(blocks).select(
        *blocks.columns[:-1],
        F.regexp_extract("head", r"^HTTP/\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        headers.alias("headers"),
        F.col("rest").alias("payload"),
    )


def header_value(headers: Column | str, name: str) -> Column:
    """Return the first matching header's value, ignoring case. ``name`` must be lowercase."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, normalizes percent-encoding and resolves dot segments per
    RFC 3986. Removes the default port, the fragment and the host's trailing dot, and sorts query
    parameters. Differences in scheme, "www." prefix and trailing slash are preserved, since
    servers may treat those URLs as different resources.
    """
    # URLs cannot contain newlines, so one regex match can emit all six parts newline-delimited.
    lines = F.regexp_replace(F.trim(url), _URL_PATTERN, "$1\n$2\n$3\n$4\n$5\n$6")
    return _evaluate_once(
        F.split(lines, "\n"),
        lambda parts: F.when(F.size(parts) == 6, _build_url(parts)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _build_url(parts: Column) -> Column:
    scheme, userinfo, host, port, path, query = (parts[i] for i in range(6))
    scheme = F.lower(scheme)
    host = F.lower(F.rtrim(host, F.lit(".")))
    is_default_port = (port == "") | F.concat(scheme, F.lit(":"), port).isin(
        "http:80", "https:443"
    )
    has_query = F.btrim(query, F.lit("&")) != ""
    query_params = F.sort_array(
        F.array_remove(F.split(_normalize_escapes(query), "&"), "")
    )
    components = [
        F.concat(scheme, F.lit("://"), userinfo, host),
        F.when(~is_default_port, F.concat(F.lit(":"), port)),
        _evaluate_once(_normalize_escapes(path), _remove_dot_segments),
        F.when(has_query, F.concat(F.lit("?"), F.array_join(query_params, "&"))),
    ]
    return F.when(host != "", F.concat_ws("", *components))


def _split_at_blank_line(df: DataFrame) -> DataFrame:
    """Split the binary message in ``rest`` into headers (``head``) and body (``rest``).

    If there is no blank line, the whole message is treated as headers.
    """
    separator_pos = F.instr(F.decode("rest", "ISO-8859-1"), _BLANK_LINE)
    head_end = F.when(F.col("found") > 0, F.col("found") - 1).otherwise(
        F.length("rest")
    )
    parts = {
        "head": F.make_valid_utf8(F.substring("rest", 1, head_end).cast("string")),
        "rest": F.substr("rest", head_end + len(_BLANK_LINE) + 1),
    }
    return (
        with_columns_evaluated_once(df, {"found": separator_pos})
        .withColumns(parts)
        .drop("found")
    )


def _field_names(head: Column) -> Column:
    return F.regexp_extract_all(head, F.lit(r"\n([^:\s]++):"), 1)


def _field_values(head: Column) -> Column:
    """Extract header values in ``_field_names`` order, unfolding continuation lines."""
    unfolded = F.regexp_replace(head, r"\r\n[ \t]+", " ")
    return F.regexp_extract_all(unfolded, F.lit(r"\n[^:\s]++:[ \t]*+([^\r\n]*\S|)"), 1)


def _normalize_escapes(text: Column) -> Column:
    def normalize_part(part: Column, index: Column) -> Column:
        code = F.substring(part, 1, 2)
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                code.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(code).cast("string"), rest),
            )
            .when(
                code.rlike(r"\p{XDigit}{2}"), F.concat(F.lit("%"), F.upper(code), rest)
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    normalized = F.array_join(F.transform(F.split(text, "%"), normalize_part), "")
    return F.when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    resolved = F.aggregate(
        F.split(F.substr(terminated, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.contains("/.") | (path == ""), resolved).otherwise(path)
