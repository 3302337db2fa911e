"""Test WARC revisit resolution on synthetic records, some of them deliberately malformed."""

import datetime
import random

from crewmart.llm.revisits import resolve_revisits
from crewmart.llm.warc import canonicalize_url, parse_records
from tests.llm.corpora import with_conflicting_columns

NOT_MODIFIED_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 06 Jan 2025 00:00:00 GMT"


def record(
    warc_type, record_id, url, offset_seconds, http_lines, payload=b"", fields=()
) -> bytes:
    timestamp = datetime.datetime(2025, 1, 7) + datetime.timedelta(
        seconds=offset_seconds
    )
    content_block = "\r\n".join([*http_lines, "", ""]).encode() + payload
    warc_header = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {timestamp.isoformat()}Z",
        f"Content-Length: {len(content_block)}",
        *fields,
    ]
    return "\r\n".join([*warc_header, "", ""]).encode() + content_block + b"\r\n\r\n"


def response(
    record_id, url, offset_seconds, *headers, payload=b"body", status=200, fields=()
) -> bytes:
    http_lines = [f"HTTP/1.1 {status} X", *headers]
    return record(
        "response", record_id, url, offset_seconds, http_lines, payload, fields
    )


def revisit(
    record_id, url, offset_seconds, *headers, profile=NOT_MODIFIED_PROFILE_HEADER
) -> bytes:
    return record(
        "revisit",
        record_id,
        url,
        offset_seconds,
        ["HTTP/1.1 304 X", *headers],
        fields=[profile],
    )


def resolved(spark, records, **options) -> list:
    raw_df = spark.createDataFrame(
        [(raw_record,) for raw_record in records], "record binary"
    )
    parsed_df = parse_records(with_conflicting_columns(raw_df))
    return resolve_revisits(with_conflicting_columns(parsed_df), **options).collect()


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://Example.COM.:80#top": "http://example.com/",
        "https://example.com:0443/A/./b/../c/..?b=2&&a=1": "https://example.com/A/?a=1&b=2",
        "https://example.com:80/%7ea%2fb%2E%zz%?": "https://example.com:80/~a%2Fb.%zz%",
        "http://Bo@[::1]:8080/../a//b/": "http://Bo@[::1]:8080/a//b/",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url("url")).collect()) == cases


def test_outcome_depends_on_timestamps_and_http_validators(spark):
    url_a, url_b, url_c = (f"http://example.com/{path}" for path in "abc")
    records = [
        response("old", url_a, 10, 'ETag: "1"', LAST_MODIFIED_HEADER),
        *[response("new", url_a, 9000, 'ETag: "2"')] * 2,
        response("error", url_a, 9001, 'ETag: "3"', status=404),
        response(
            "truncated", url_a, 9002, 'ETag: "3"', fields=["WARC-Truncated: length"]
        ),
        response("cut short", url_a, 9003, 'ETag: "3"')[:-6],
        response("tie 1", url_b, 10, 'ETag: W/"1"'),
        response("tie 2", url_b, 10, 'ETag: W/"1"'),
        revisit(
            "other profile", url_a, 20, profile="WARC-Profile: identical-payload-digest"
        ),
        b"not a record",
        b"",
        None,
    ]
    cases = [
        (("HTTP://EXAMPLE.com:80/a#x", 20, 'etag: "1"'), "resolved", "old"),
        ((url_a, 20, 'ETag: W/"1"'), "resolved", "old"),
        ((url_a, 20, LAST_MODIFIED_HEADER), "resolved", "old"),
        ((url_a, 9000, 'ETag: "1"'), "resolved", "old"),
        ((url_a, 20, 'ETag: "2"', LAST_MODIFIED_HEADER), "validator_mismatch", "old"),
        ((url_a, 99_000, 'ETag: "2"'), "resolved", "new"),
        ((url_a, 99_000, 'ETag: "1"'), "validator_mismatch", "new"),
        ((url_a, 99_000, LAST_MODIFIED_HEADER), "validator_mismatch", "new"),
        ((url_a, 99_000), "resolved_unvalidated", "new"),
        ((url_b, 20, 'ETag: "1"'), "validator_mismatch", "tie 2"),
        ((url_a, 5), "no_earlier_response", None),
        ((url_c, 20), "no_earlier_response", None),
        (("nowhere", 20), "malformed", None),
    ]
    revisits = [revisit(record_id, *args) for record_id, (args, *_) in enumerate(cases)]
    invalid_date_revisit = revisit(12, url_a, 20).replace(b"2025-01-07", b"some day")
    rows = resolved(spark, [*records, *revisits, revisits[0], invalid_date_revisit])
    assert sorted(int(row.record_id) for row in rows) == [0, *range(len(cases)), 12]
    for row in rows:
        assert (row.outcome, row.response_id) == cases[int(row.record_id)][1:]
        assert row.payload == (b"body" if row.outcome.startswith("resolved") else None)


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    url = "http://example.com/"
    payload = bytes(range(256)) * 8000 + b"\r\n\r\n\xff"
    stored_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "X-Hop: kept",
        "Set-Cookie: b",
        "Server: é",
    ]
    revisit_headers = [
        "content-length: 0",
        "Connection: close, X-HOP",
        "X-Hop: 1",
        "set-cookie: c",
    ]
    revisit_headers += ["Set-Cookie: d", "Expires: Tue,", "\t07 Jan"]
    (row,) = resolved(
        spark,
        [
            response("r", url, 1, *stored_headers, payload=payload),
            revisit("v", url, 2, *revisit_headers),
        ],
    )
    assert [": ".join(header) for header in row.headers] == [
        "Content-Length: 9",
        "X-Hop: kept",
        "Server: é",
        "set-cookie: c",
        "Set-Cookie: d",
        "Expires: Tue, 07 Jan",
    ]
    assert row.payload == payload


def test_matches_brute_force_on_skewed_urls(spark):
    rng = random.Random(0)
    urls = [f"http://example.com/{max(rng.randint(-20, 20), 0)}" for _ in range(900)]
    captures = [(f"{i:03d}", url, rng.randint(0, 300)) for i, url in enumerate(urls)]
    responses, revisits = captures[:40], captures[40:]
    records = [response(*capture, payload=capture[0].encode()) for capture in responses]
    records += [revisit(*capture) for capture in revisits]

    expected = {}
    for record_id, url, revisit_ts in revisits:
        candidates = [
            (ts, response_id)
            for response_id, response_url, ts in responses
            if response_url == url and ts < revisit_ts
        ]
        expected[record_id] = max(candidates)[1].encode() if candidates else None
    rows = resolved(spark, records, bucket_seconds=7, revisits_per_task=5)
    assert (
        len(rows) == len(revisits)
        and {row.record_id: row.payload for row in rows} == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []) == []
