"""Test cell cleaning, casting and labelling, and payload and CSV serialization."""

import csv
import io
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, transform

from clareira import AMAZON
from clareira.functions import cells, csv_text, payloads
from clareira.functions.lenient import parse_record
from clareira.operators import messages
from tests import awkward, brute_force
from tests.helpers import assert_same_rows, evaluate_column_function, rows_of

# Each Hypothesis example triggers a Spark job, so batch many strings into one example.
few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
ALPHABET = "'\"\\,\r\n\t 07-\x00\x85\xa0\xadé\u2028\ufeff\U0001f333\U000e0001"
# Characters newer than the JVM's Unicode version, plus one unassigned code point.
ALPHABET += "\u20c0\U0001fae0\u0378"
texts = st.text(st.sampled_from(ALPHABET))
text_lists = st.lists(texts, min_size=150, max_size=150).map(
    lambda values: values + awkward.EDGE_CASE_CELLS
)


def assert_column_mapping(spark, function, expected):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, list(expected))))
        == expected
    )


def test_clean_keeps_only_digits_and_hyphens(spark):
    expected = {
        "1.234": "1234",
        "12,5": "125",
        "-7%": "-7",
        "42 km2": "422",
        "None": "",
    }
    assert_column_mapping(
        spark, cells.clean, {**expected, "Var. 2001-2002*": "2001-2002", None: None}
    )


def test_number_returns_null_for_unparseable_cells(spark):
    unparseable = dict.fromkeys(["", "-", "10-11", "--5", "2147483648", "１２", None])
    assert_column_mapping(
        spark, cells.number, {"007": 7, "-5": -5, "\N{MINUS SIGN}5": 5, **unparseable}
    )
    assert_column_mapping(
        spark, lambda cell: cells.number(cell, "bigint"), {"2147483648": 2**31}
    )


def test_intended_number_handles_separators_signs_and_units(spark):
    expected = {
        "1.234": 1234,
        "1.234,5": 1234.5,
        "4 160": 4160,
        "0.123": 0.123,
        "1.2345": 1.2345,
    }
    expected |= {
        "42 km2": 42,
        "359 (1)": 359,
        "<132": 132,
        "\N{MINUS SIGN}13": -13,
        "１７": 17,
    }
    assert_column_mapping(
        spark, cells.intended_number, expected | dict.fromkeys(["10-11", "--8", "n/d"])
    )


def test_is_missing_matches_null_blank_and_none_string(spark):
    missing = dict.fromkeys(
        [None, "", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}\n", "None"], True
    )
    present = dict.fromkeys(["null", "none", " None", "None\n", "0", "-"], False)
    assert_column_mapping(spark, cells.is_missing, missing | present)


def test_percentages_are_parsed_strictly_and_zero_is_no_decrease(spark):
    expected = {
        "-29%": -29.0,
        "%+5.5%%": 5.5,
        "0": 0.0,
        "3,5%": None,
        "5 %": None,
        "": None,
    }
    assert_column_mapping(spark, cells.parse_percent, expected)
    labels = {"-1%": "decrease", "-0%": "no_decrease", "8%": "no_decrease", "?": None}
    assert_column_mapping(
        spark, lambda cell: cells.label_sign(cells.parse_percent(cell)), labels
    )


@few_examples
@given(text_lists)
def test_clean_is_idempotent_and_number_matches_python_reference(spark, values):
    def clean_and_parse(cell):
        return struct(
            cells.clean(cells.clean(cell)).alias("text"), cells.number(cell).alias("n")
        )

    expected = [
        {"text": brute_force.clean(value), "n": brute_force.number(value)}
        for value in values
    ]
    assert evaluate_column_function(spark, clean_and_parse, values) == expected


@few_examples
@given(text_lists)
def test_python_literals_match_repr_and_round_trip(spark, values):
    literals = evaluate_column_function(spark, payloads.python_literal, values)
    assert literals == [repr(value) for value in values]
    assert evaluate_column_function(spark, payloads.literal_text, literals) == values


@pytest.mark.parametrize("style", ["dict", "json"])
@few_examples
@given(values=text_lists)
def test_records_round_trip_through_messages(spark, style, values):
    values = [*values, ":null", '","', "', '"]
    rows = [(value, "acre", "1", "2") for value in values] + [
        ("1", "acre", "2", value) for value in values
    ]
    records_df = spark.createDataFrame(
        rows, ", ".join(f"{f} string" for f in AMAZON.record_fields)
    )
    messages_df = messages.to_messages(records_df, style)
    assert_same_rows(rows_of(messages.from_messages(messages_df, style)), rows)


@few_examples
@given(text_lists)
def test_csv_parsing_matches_standard_library(spark, values):
    def parse(text):
        return transform(csv_text.split_records(text), csv_text.split_fields)

    # Python's reader treats a bare carriage return as a line terminator; standard CSV does not.
    contents = [value.replace("\r", "\r\n") for value in values if value is not None]
    assert evaluate_column_function(spark, parse, contents) == list(
        map(brute_force.parse_csv, contents)
    )


@few_examples
@given(text_lists)
def test_csv_rendering_matches_standard_library(spark, values):
    def render_with_stdlib(value):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(["a", value])
        return buffer.getvalue().removesuffix("\r\n")

    rendered = evaluate_column_function(
        spark, lambda cell: csv_text.render_record([lit("a"), cell]), values
    )
    assert rendered == list(map(render_with_stdlib, values))


def test_megabyte_field_does_not_overflow_regex_stack(spark):
    field = 'a"\n,' * 250_000
    record = '1,"' + field.replace('"', '""') + '"'
    parsed = evaluate_column_function(
        spark, lambda t: csv_text.split_fields(csv_text.first_record(t)), [record]
    )
    assert parsed == [["1", field]]


# The malformed and malicious payloads below are synthetic.
@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (rb"{'b': None, 'a': '\xa0\t'}", ["\xa0\t", None]),
        (json.dumps({"a": "á", "b": -12}).encode(), ["á", "-12"]),
        (b' { "a" : null , "b" : "" }\n', [None, ""]),
        (b"{'a': 1.5, 'b': '1'}", None),
        (b"{'a': True, 'b': '1'}", None),
        (b"{'a': 0x10, 'b': '1'}", None),
        (b"{'a': '1', 'a': '2', 'b': '1'}", None),
        (b"{'a': '1'}", None),
        (b"{'a': '\xff', 'b': '1'}", None),
        (b"{'a': print('ran'), 'b': '1'}", None),
        (b"[" * 100_000, None),
        (None, None),
    ],
    ids=lambda value: repr(value)[:40],
)
def test_lenient_decoder_requires_complete_records_and_never_executes_code(
    payload, expected, capsys
):
    assert parse_record(payload, ["a", "b"]) == expected
    assert capsys.readouterr().out == ""
