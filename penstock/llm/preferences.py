"""Format conversation pairs for preference training, using only Spark SQL expressions.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt.
The remaining turns on each side form its completion, which comes with a loss mask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn.role, F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = F.lit(self.end_of_turn + self.after_turn)
        rendered = F.transform(
            turns, lambda turn: F.concat(self._header(turn), turn.text, suffix)
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the span in ``render(turns)`` of each ``trained_role`` text and its end marker."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.offset + F.length(self._header(turn))
            end = start + F.length(turn.text) + len(self.end_of_turn)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role == self.trained_role, appended).otherwise(
                acc.spans
            )
            return F.struct(
                (end + len(self.after_turn)).alias("offset"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans).spans


def _collect_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Collect each side's turns into a sorted, deduplicated array per pair and part."""
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit(template.missing_role)).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    # Spark infers that this is non-nullable, so both downstream branches reuse the same shuffle.
    part = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    sides = [
        F.sort_array(F.collect_set(F.when(F.col("side") == s, turn))).alias(s)
        for s in SIDES
    ]
    valid_turns = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES))
    return valid_turns.groupBy("pair_id", part).agg(*sides)


def _common_prefix_length() -> Column:
    def is_same_turn(left: Column, right: Column) -> Column:
        return left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text)

    matches = F.array_append(F.zip_with(*SIDES, is_same_turn), False)
    return (F.array_position(matches, False) - 1).cast("int")


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render preference pairs from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    ``side`` is ``chosen`` or ``rejected``. The output has ``shared_turns`` (the common prefix
    length), the rendered prefix as ``prompt``, the completions ``chosen`` and ``rejected``, and the
    loss masks ``chosen_mask`` and ``rejected_mask``: zero-based, end-exclusive code point spans in
    the completion. A pair is ``trainable`` if both completions contain a ``trained_role`` turn.

    To bound task memory, each row covers ``turns_per_part`` turn numbers. Longer pairs span
    multiple rows and must number their shared turns identically on both sides. Concatenate the
    texts in ``part`` order to reconstruct the pair; mask offsets are relative to their own row.

    Duplicate rows are dropped. Distinct turns with the same number are all kept, ordered by role
    and text, and null turn numbers sort first. Null text becomes an empty string, and a null role
    becomes the template's ``missing_role``. Identical sides produce only a prompt, and a missing
    side is empty. Rows with a null pair id or invalid side are dropped. Other columns are ignored.
    """
    parts = _collect_turns(turns, template, turns_per_part).withColumn(
        "common", _common_prefix_length()
    )

    def has_trainable_turn(side: str, offset: Column) -> Column:
        roles = F.slice(F.col(side).role, offset + 1, F.size(side))
        return F.array_contains(roles, template.trained_role)

    # Compute cross-part state from small per-part summaries to keep the text out of the window.
    pair_window = Window.partitionBy("pair_id")
    sides_differ = F.col("common") < F.greatest(*map(F.size, SIDES))
    summaries = parts.select(
        "pair_id",
        "part",
        F.when(sides_differ, F.col("part")).alias("fork"),
        *(
            has_trainable_turn(side, F.col("common")).alias(f"{side}_after_common")
            for side in SIDES
        ),
        *(
            has_trainable_turn(side, F.lit(0)).alias(f"{side}_anywhere")
            for side in SIDES
        ),
    )
    is_after_divergence = F.coalesce(
        F.col("part") > F.min("fork").over(pair_window), F.lit(False)
    )
    chosen_trainable, rejected_trainable = (
        F.max(F.expr(f"if(is_past_fork, {side}_anywhere, {side}_after_common)")).over(
            pair_window
        )
        for side in SIDES
    )
    summaries = summaries.withColumn("is_past_fork", is_after_divergence).select(
        "pair_id",
        "part",
        "is_past_fork",
        (chosen_trainable & rejected_trainable).alias("trainable"),
    )

    prefix_length = F.when(F.col("is_past_fork"), 0).otherwise(F.col("common"))
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in SIDES
    }
    return parts.join(summaries, ["pair_id", "part"]).select(
        "pair_id",
        "part",
        prefix_length.alias("shared_turns"),
        template.render(F.slice("chosen", F.lit(1), prefix_length)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        "trainable",
    )
