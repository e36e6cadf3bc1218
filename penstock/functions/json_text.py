"""Parse and serialise strict JSON without depth or size limits, preserving number literals.

Objects are represented as ordered tuples of (key, value) pairs, and arrays as lists.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


class RawJson(str):
    """JSON text that is serialised verbatim. The parser uses it for number literals."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=RawJson,
        parse_float=RawJson,
        parse_constant=_reject_constant,
    )


def parse(text: str) -> object:
    """Parse exactly one JSON value. Raise ``ValueError`` for any other input."""
    try:
        return _build_decoder().decode(text)
    except RecursionError:
        return parse_iteratively(text)


def parse_iteratively(text: str) -> object:
    """Parse JSON like ``parse``, using an explicit stack to avoid the recursion limit."""
    read_scalar = _build_decoder().raw_decode

    def consume(pos: int, expected: str = "") -> int:
        pos = _WHITESPACE.match(text, pos).end()
        if not text.startswith(expected, pos):
            raise ValueError(f"Expected {expected} at character {pos}")
        return _WHITESPACE.match(text, pos + len(expected)).end()

    # Each open container's closing bracket and contents. An object's keys and values alternate.
    stack: list[tuple[str, list]] = [("", [])]
    pos = consume(0)
    while len(stack) > 1 or not stack[0][1]:
        closing_bracket, contents = stack[-1]
        expects_value = closing_bracket == "}" and len(contents) % 2 == 1
        if (
            closing_bracket
            and not expects_value
            and text.startswith(closing_bracket, pos)
        ):
            stack.pop()
            pairs = zip(contents[::2], contents[1::2])
            stack[-1][1].append(tuple(pairs) if closing_bracket == "}" else contents)
            pos = consume(pos, closing_bracket)
            continue
        if contents:
            pos = consume(pos, ":" if expects_value else ",")
        next_char = text[pos : pos + 1]
        if closing_bracket == "}" and not expects_value and next_char != '"':
            raise ValueError(f"Expected a key at character {pos}")
        if next_char in _CLOSING_BRACKETS:
            stack.append((_CLOSING_BRACKETS[next_char], []))
            pos = consume(pos, next_char)
        else:
            scalar, pos = read_scalar(text, pos)
            contents.append(scalar)
            pos = consume(pos)
    if pos < len(text):
        raise ValueError(f"Expected the end at character {pos}")
    return stack[0][1][0]


def to_compact_json(value: object) -> str:
    """Serialise a parsed value to JSON with no whitespace between tokens."""
    fragments, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, tuple):
            parts = [
                part for k, v in value for part in (RawJson(","), k, RawJson(":"), v)
            ]
            stack += [RawJson("}"), *parts[:0:-1], RawJson("{")]
        elif isinstance(value, list):
            parts = [part for element in value for part in (RawJson(","), element)]
            stack += [RawJson("]"), *parts[:0:-1], RawJson("[")]
        elif isinstance(value, RawJson):
            fragments.append(value)
        else:
            fragments.append(json.dumps(value, ensure_ascii=False))
    # Re-escape unpaired surrogates, which UTF-8 cannot encode.
    return "".join(fragments).encode(errors="backslashreplace").decode()
