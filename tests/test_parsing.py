"""Tests for parsing raw strings. The malformed inputs are synthetic."""

import math
import re
from datetime import datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from penstock.functions import parsing
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def assert_parses(spark, parser, expected):
    input_df = create_literal_table(
        spark, "text string", [(text,) for text in expected]
    )
    assert_rows(
        input_df.select("text", parser("text").alias("value")), expected.items()
    )


def as_number(text):
    return (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def test_parse_number_matches_reference_for_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e+- ", repeat=length)
    ]
    texts += [
        "1e999",
        "NaN",
        "inf",
        "-Infinity",
        "1.5d",
        "2f",
        "0x1p3",
        "1,5",
        "1\n",
        "\t1",
        "٣",
    ]
    assert_parses(
        spark, parsing.parse_number, {text: as_number(text) for text in texts}
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.floats().map(repr) | st.text(max_size=6), min_size=20))
def test_parse_number_returns_finite_value_or_null(spark, texts):
    assert_parses(
        spark, parsing.parse_number, {text: as_number(text) for text in texts}
    )


def test_parse_timestamp(spark):
    noon = datetime(2026, 3, 30, 12)
    valid_cases = {
        "2026-03-30 12:00:00": noon,
        " 2026-03-30T12:00:00Z ": noon,
        "2026-03-30T13:00:00+01:00": noon,
        "2026-03-30 11:30:00-00:30": noon,
        "2026-03-30 12:00:00.9999999": noon.replace(microsecond=999_999),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "12:00:00",
        "30/03/2026 12:00",
        "2026-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2026-03-30 24:00:00",
        "2026-03-30 23:59:60",
        "2026-03-30 12:00:00\n",
        "2026-03-30 12:00:00 Europe/London",
    ]
    assert_parses(
        spark, parsing.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer(spark):
    valid_cases = {"007": 7, "+1": 1, "-9223372036854775808": -(2**63)}
    invalid_inputs = ["", "1.0", " 1", "1e3", "9223372036854775808", "٣"]
    assert_parses(
        spark, parsing.parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_normalise_status_trims_only_spaces(spark):
    expected = {
        " on ": "ON",
        "Auto\t": "AUTO\t",
        "off\xa0": "OFF\xa0",
        "  ": "",
        "": None,
    }
    assert_parses(spark, parsing.normalise_status, expected)


def test_null_markers_require_exact_match(spark):
    expected = {
        "NA": None,
        "None": None,
        "": None,
        "na": "na",
        " NA": " NA",
        "NULL": "NULL",
    }
    assert_parses(spark, parsing.missing_to_null, expected)
