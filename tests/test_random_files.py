"""Compare ingestion of random CSV files with a Python reference parser. All data is synthetic."""

import csv
import io
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.builders import write_landing_file, collect_sorted_rows
from tillhouse.session import configured
from tillhouse.streaming.bronze import ingest_landing

COLUMNS = ("transaction_id", "payment", "price")
HEADER_NAMES = [*COLUMNS, "TRANSACTION_ID", "Price", "", "Unnamed: 3"]
VALUES = [
    "",
    "1",
    "02",
    " 3.0 ",
    "-4.00005",
    "5.",
    " ",
    "a,b",
    '7"',
    '"',
    "é\U0001f600",
    "\\",
]


def generate_random_csv(rng: random.Random) -> str:
    header = rng.choices(HEADER_NAMES, k=rng.randint(2, 6))
    field_counts = (
        max(2, len(header) + rng.choice([0, 0, 0, -1, 1]))
        for _ in range(rng.randrange(30))
    )
    buffer = io.StringIO()
    for fields in (header, *(rng.choices(VALUES, k=count) for count in field_counts)):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n", "\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerow(fields)
    body = buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))
    return rng.choice(["", "\ufeff", "\ufeff\r\n"]) + body


def parse_expected_value(column: str, text: str | None) -> object:
    if text is None or column == "payment":
        return text
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return None
    number = Decimal(text)
    if column == "price":
        return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return int(number) if number == int(number) else None


def expected_rows(file_name: str, content: str):
    header_line, *lines = filter(
        None, re.split(r"\r?\n", content.removeprefix("\ufeff"))
    )
    header = [field.lower() for field in next(csv.reader([header_line]))]
    min_fields = max((n for n, field in enumerate(header, 1) if field), default=0)
    for line_no, line in enumerate(lines, 1):
        fields = next(csv.reader([line]))
        first_by_column = dict(reversed(list(zip(header, fields, strict=False))))
        raw_values = {
            column: first_by_column[column]
            for column in COLUMNS
            if first_by_column.get(column)
        }
        values = {
            column: parse_expected_value(column, raw_values.get(column))
            for column in COLUMNS
        }
        has_null_key = values["transaction_id"] is None
        rescued = {
            column: raw_values[column]
            for column in raw_values
            if has_null_key or values[column] is None
        }
        if not min_fields <= len(fields) <= len(header):
            rescued["raw_line"] = line
        yield file_name, line_no, *values.values(), (
            rescued if rescued or has_null_key else None
        )


def test_bronze_matches_reference_parser(spark, warehouse):
    rng = random.Random(2)
    files = {f"{n:02}.csv": generate_random_csv(rng) for n in range(60)}
    for name, content in files.items():
        write_landing_file(warehouse, name, content)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        ingest_landing(warehouse)

    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "file_name", "line_no", *COLUMNS, "rescued_data"
    )
    assert [(*row[:-1], row[-1] and json.loads(row[-1])) for row in bronze_rows] == [
        row for name, content in files.items() for row in expected_rows(name, content)
    ]
