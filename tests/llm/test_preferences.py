"""Test preference pair formatting on synthetic chat turns."""

import random
import re
from itertools import takewhile

from penstock.llm.preferences import SIDES, ChatTemplate, format_preferences
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "pair_id long, side string, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ">", "|", " ", trained_role="a", missing_role="?")


def make_turn_rows(pair_id, chosen, rejected):
    sides = zip(SIDES, (chosen, rejected))
    return [
        (pair_id, side, n, *turn)
        for side, turns in sides
        for n, turn in enumerate(turns)
    ]


def get_masked_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_mask_covers_only_responses(spark, capsys):
    prefix = [("user", "Hi 🌊"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen = [*prefix, ("assistant", "4 🌊"), ("user", "Sure?"), ("assistant", "Yes")]
    rows = make_turn_rows(1, chosen, [*prefix, ("assistant", "5"), ("user", "Sure?")])
    pairs_df = format_preferences(create_literal_table(spark, SCHEMA, rows[::-1]))
    [pair] = pairs_df.collect()
    assert pair.prompt == (
        "<|im_start|>user\nHi 🌊<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert get_masked_spans(pair, "chosen") == ["4 🌊<|im_end|>", "Yes<|im_end|>"]
    assert get_masked_spans(pair, "rejected") == ["5<|im_end|>"]
    assert (pair.shared_turns, pair.trainable) == (3, True)
    pairs_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_concatenated_parts_reconstruct_full_pair(spark):
    rng = random.Random(0)

    def generate_turns(max_turns):
        return [
            (rng.choice("ua"), rng.choice("xy"))
            for _ in range(rng.randint(0, max_turns))
        ]

    def render_turns(turns):
        return "".join(f"<{role}>{text}| " for role, text in turns)

    prefixes = [[("u", "x"), *generate_turns(7)] for _ in range(60)]
    pairs = [
        (prefix + generate_turns(6), prefix + generate_turns(6)) for prefix in prefixes
    ]
    rows = [
        row
        for pair_id, pair in enumerate(pairs)
        for row in make_turn_rows(pair_id, *pair)
    ]
    result_rows = format_preferences(
        create_literal_table(spark, SCHEMA, rows), SHORT_TEMPLATE, turns_per_part=3
    ).collect()
    for pair_id, pair in enumerate(pairs):
        parts = sorted(row for row in result_rows if row.pair_id == pair_id)
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        responses = [
            [f"{text}|" for role, text in turns[prefix_length:] if role == "a"]
            for turns in pair
        ]
        assert "".join(part.prompt for part in parts) == render_turns(
            pair[0][:prefix_length]
        )
        assert {part.trainable for part in parts} == {all(responses)}
        for side, turns, expected in zip(SIDES, pair, responses):
            assert "".join(part[side] for part in parts) == render_turns(
                turns[prefix_length:]
            )
            assert [
                text for part in parts for text in get_masked_spans(part, side)
            ] == expected


def test_handles_edge_case_rows(spark):
    long_text = "x" * 200_000
    rows = [
        *make_turn_rows(1, [(None, None), ("a", long_text)], [(None, ""), ("a", None)])
        * 2,
        *make_turn_rows(
            2, [("u", "same"), ("a", "too")], [("u", "same"), ("a", "too")]
        ),
        (3, "chosen", 5, "a", "tie 2"),
        (3, "chosen", 5, "a", "tie 1"),
        (3, "chosen", None, "u", "first"),
        (4, None, 0, "u", "no side"),
        (None, "chosen", 0, "u", "no pair"),
    ]
    pairs_df = format_preferences(
        add_conflicting_columns(create_literal_table(spark, SCHEMA, rows)),
        SHORT_TEMPLATE,
    )
    assert_rows(
        pairs_df.select("pair_id", "prompt", *SIDES, "trainable"),
        [
            (1, "<?>| ", f"<a>{long_text}| ", "<a>| ", True),
            (2, "<u>same| <a>too| ", "", "", False),
            (3, "", "<u>first| <a>tie 1| <a>tie 2| ", "", False),
        ],
    )
    assert format_preferences(create_literal_table(spark, SCHEMA)).isEmpty()
