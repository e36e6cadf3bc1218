"""Test applying Arrow functions to a text column in size-bounded slices."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from penstock.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    SLICE_ROWS,
    gathered,
    with_computed_columns,
)


def test_groups_batches_in_order_until_byte_threshold():
    batches = [pa.array([letter * 40]) for letter in "abcdefg"]
    assert list(gathered(batches, 100)) == [batches[:3], batches[3:6], batches[6:]]
    assert list(gathered([])) == []


def test_groups_batches_of_empty_strings_by_row_count():
    batches = [pa.array([""] * (SLICE_ROWS // 2))] * 5
    assert [len(group) for group in gathered(batches)] == [2, 2, 1]


@pytest.fixture(params=[BATCH_BYTES // 16, BATCH_BYTES, 16 * SLICE_BYTES])
def any_batch_size(request, spark):
    spark.conf.set(BATCH_BYTES_SETTING, str(request.param))
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_results_align_with_input_rows_and_slice_size_is_bounded(spark, any_batch_size):
    def split_words(texts):
        return {
            "words": pc.ascii_split_whitespace(texts),
            "seen": [texts.nbytes] * len(texts),
        }

    text_col = F.expr("concat(id, ' ', repeat('x', 1 + id * 7919 % 8000))")
    input_df = spark.range(3000, numPartitions=1).withColumn("text", text_col)
    result_df = with_computed_columns(
        input_df, F.col("text"), split_words, "words array<string>, seen long"
    )
    matches_input = F.array_join("words", " ") == F.col("text")
    match_count, max_slice_bytes = result_df.agg(
        F.count_if(matches_input), F.max("seen")
    ).first()
    assert match_count == 3000
    assert SLICE_BYTES - BATCH_BYTES < max_slice_bytes < SLICE_BYTES + 2 * BATCH_BYTES
