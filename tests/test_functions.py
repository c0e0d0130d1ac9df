"""Test the SQL parsing functions against hand-picked cases and the Python standard library."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, LongType

from tests.builders import columns
from tillhouse.functions import csv_text, json_text, numbers, times
from tillhouse.functions.names import literal
from tillhouse.model import MONEY


def evaluate_sql(spark, sql: str, values) -> list:
    return columns(spark, x=values).selectExpr(sql).toArrow().column(0).to_pylist()


def assert_sql_outputs(spark, sql: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate_sql(spark, sql, cases), strict=True)) == cases


def test_integer_parser_accepts_only_plain_whole_numbers_in_range(spark):
    valid_cases = {
        "7": 7,
        " +007 ": 7,
        "7.00": 7,
        "-0": 0,
        "9223372036854775807.0": 2**63 - 1,
    }
    invalid_inputs = [
        "",
        " ",
        "7.5",
        "7.",
        ".0",
        "1e3",
        "\t7",
        "7\n",
        "\u0667",
        "9223372036854775808",
    ]
    assert_sql_outputs(
        spark,
        numbers.parse_number("x", LongType()),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    assert_sql_outputs(
        spark, numbers.parse_number("x", IntegerType()), {"2147483648": None}
    )


def test_amounts_are_rounded_half_up_before_the_range_check(spark):
    cases = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1." + "0" * 50 + "1": Decimal(1),
        "0" * 50 + "2": Decimal(2),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "99999999999999.99995": None,
    }
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "$3.10", "3,10", "9" * 60])
    assert_sql_outputs(spark, numbers.parse_number("x", MONEY), cases | invalid_cases)


def test_event_times_are_parsed_strictly_as_month_first_utc(spark):
    valid_cases = {
        "5/1/2022 1:02": datetime(2022, 5, 1, 1, 2, tzinfo=UTC),
        " 02/29/2024 23:59 ": datetime(2024, 2, 29, 23, 59, tzinfo=UTC),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        "2/30/2024 1:00",
        "14/3/2024 10:05",
        "3/1/2024 24:00",
        "3/7/24 8:30",
        "2024-03-10",
    ]
    assert_sql_outputs(
        spark, times.event_time("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_utc_functions_handle_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    assert_sql_outputs(
        spark, times.utc_date("x"), {timestamp: date(1969, 12, 31), None: None}
    )
    assert_sql_outputs(spark, times.utc_hour("x"), {timestamp: 23})
    assert_sql_outputs(
        spark,
        times.format_utc_timestamp("x"),
        {timestamp: "1969-12-31 23:59:59.000005", None: None},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=2), min_size=20, max_size=40
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate_sql(spark, csv_text.split_fields("x"), lines) == records
    assert evaluate_sql(spark, csv_text.field_count("x"), lines) == list(
        map(len, records)
    )


def test_long_quoted_field_is_parsed_intact(spark):
    line = '1,"' + 'a,""' * 200_000 + '",2'
    assert evaluate_sql(spark, csv_text.split_fields("x"), [line]) == [
        ["1", 'a,"' * 200_000, "2"]
    ]


def test_member_names_requires_well_formed_json_object(spark):
    valid_cases = {"{}": [], ' {"a":1,"A":{"b":2},"a":3} ': ["a", "A"]}
    invalid_inputs = [
        "",
        "[1]",
        '{"a":1',
        '{"a":{"b":1}',
        '{"a":1} x',
        '{"a":1}{}',
        "{'a':1}",
    ]
    assert_sql_outputs(
        spark, json_text.member_names("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_string_member_extracts_only_top_level_strings(spark):
    cases = {
        '{"p":"1"}': "1",
        '{"p":1}': None,
        '{"P":"1"}': None,
        '{"q":{"p":"1"}}': None,
    }
    assert_sql_outputs(spark, json_text.string_member("x", "p"), cases)


def test_sql_literal_escapes_special_characters(spark):
    text = "it's \\n ${system:user.name} \"`\n"
    assert evaluate_sql(spark, literal(text), [0]) == [text]
