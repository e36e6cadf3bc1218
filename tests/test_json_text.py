"""Tests comparing the iterative JSON parser with Python's on generated valid and malformed input."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from penstock.functions.json_text import to_compact_json, parse, parse_iteratively

SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text()
)
VALUES = st.recursive(
    SCALARS, lambda children: st.lists(children) | st.dictionaries(st.text(), children)
)


def outcome(parser, text):
    try:
        return to_compact_json(parser(text))
    except ValueError:
        return None


@given(VALUES, st.sampled_from([None, 1]))
def test_json_values_round_trip(value, indent):
    assert (
        json.loads(to_compact_json(parse_iteratively(json.dumps(value, indent=indent))))
        == value
    )


@settings(max_examples=1000)
@given(
    st.lists(st.sampled_from([*"{}[]:, ", '"k"', "1", "null", "NaN", '{"k":', "[1,"]))
)
def test_both_parsers_accept_the_same_inputs(tokens):
    assert outcome(parse_iteratively, "".join(tokens)) == outcome(
        parse, "".join(tokens)
    )


def test_preserves_deep_nesting_and_literal_formatting():
    text = '[{"a":' * 50_000 + '[1e400,10.0,"\\ud800"]' + "}]" * 50_000
    assert to_compact_json(parse(text)) == text
    assert outcome(parse, text[:-1]) is None
