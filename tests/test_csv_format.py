"""Round-trip random synthetic values through every representation the CSV format allows."""

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from crewmart.schemas import ATTENDANCE, DEPARTMENT
from crewmart.sources.records import CSV_NULL_TOKENS, csv_field_count, parse_csv_records
from tests.support import collect_sorted_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    " ",
    " ",
    "\\",
    "#",
    "'",
    "a",
    "é",
    "𠮷",
    "\u00a0",
    "\ufeff",
    "NULL",
    "N/A",
]


def create_lines_df(spark, lines: list[str]):
    positions = range(2, len(lines) + 2)
    columns = {
        "file_path": ["file"] * len(lines),
        "position": positions,
        "record_text": lines,
    }
    return spark.createDataFrame(pa.table(columns))


def format_csv_field(rng: random.Random, value: str) -> str:
    needs_quotes = '"' in value or "," in value or value != value.strip(" ")
    if needs_quotes or rng.random() < 0.3:
        value = '"' + value.replace('"', '""') + '"'
    return " " * rng.choice([0, 0, 2]) + value + " " * rng.choice([0, 0, 1])


def test_strings_round_trip_with_quoting_and_padding(spark):
    rng = random.Random(8)
    lines, expected = [], []
    for record_id in range(20_000):
        lengths = [rng.randrange(6) for _ in range(rng.randrange(6))]
        values = ["".join(rng.choices(CSV_FRAGMENTS, k=length)) for length in lengths]
        lines.append(
            ",".join(
                format_csv_field(rng, value) for value in [str(record_id), *values]
            )
        )
        fields = [None if value in CSV_NULL_TOKENS else value for value in values] + [
            None
        ] * 3
        expected.append((record_id, *fields[:3], len(values) + 1))
    parsed_df = parse_csv_records(create_lines_df(spark, lines), DEPARTMENT)
    actual = collect_sorted_rows(
        parsed_df.select(*DEPARTMENT.columns, csv_field_count())
    )
    cases = zip(lines, actual, expected, strict=True)
    assert [
        (line, row) for line, row, expected_row in cases if row != expected_row
    ] == []


def test_number_and_date_parsing_matches_standard_library(spark):
    rng = random.Random(9)
    lines, expected = [], []
    for record_id in range(5_000):
        year, month, day = rng.choice([1, 1900, 2000, 2025]), *rng.choices(
            range(32), k=2
        )
        month %= 14
        hours = f"{rng.uniform(-101, 101):+0{rng.randrange(9)}.{rng.randrange(5)}f}"
        fields = [
            str(record_id),
            "",
            f"{year:04}-{month:0{rng.choice([1, 2])}}-{day}",
            "",
            hours,
        ]
        lines.append(",".join(format_csv_field(rng, field) for field in fields))
        try:
            date = datetime.date(year, month, day)
        except ValueError:
            date = None
        rounded_hours = Decimal(hours).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected_hours = rounded_hours if abs(rounded_hours) < 100 else None
        reason = (
            "BAD_DATE"
            if date is None
            else "BAD_NUMBER" if expected_hours is None else None
        )
        expected.append((record_id, date, expected_hours, reason))
    parsed_df = parse_csv_records(create_lines_df(spark, lines), ATTENDANCE)
    actual_df = parsed_df.select(
        "attendance_id", "attendance_date", "working_hours", "reason"
    )
    assert collect_sorted_rows(actual_df) == expected


def test_rejects_number_with_mid_file_byte_order_mark(spark):
    parsed_df = parse_csv_records(create_lines_df(spark, ["\ufeff1,Sales"]), DEPARTMENT)
    assert collect_sorted_rows(parsed_df.select("reason")) == [("BAD_NUMBER",)]
