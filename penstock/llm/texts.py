"""Shared helpers for tokenisation, fold assignment and batched NumPy or Arrow text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A word is a sequence of characters other than ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

# Peak memory is proportional to the slice size, or to the largest single value.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 10_000
# Size of the Arrow batches transferred between the JVM and Python.
BATCH_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.regexp_count(sanitised_text(), F.lit(WORD)).cast("long")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size is at most ``limit`` plus one item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null string or binary values into slices of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(values).to_numpy(), limit)


def gathered(batches: Iterable, limit: int = SLICE_BYTES) -> Iterator[list]:
    """Buffer arrays or record batches, flushing at ``limit`` bytes or ``SLICE_ROWS`` rows."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + len(batch)
        if n_bytes >= limit or n_rows >= SLICE_ROWS:
            yield buffer
            buffer, n_bytes, n_rows = [], 0, 0
    if buffer:
        yield buffer


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given per-item part counts, return each part's parent index and position in that parent."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the index of each word's source text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to ``BATCH_BYTES``, unless it is already configured.

    The JVM holds several off-heap copies of each batch, and the process retains much of that memory
    afterwards. Code that benefits from larger batches combines them in Python using ``gathered``.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def with_computed_columns(
    df: DataFrame, input_col: Column, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` receives size-bounded slices of ``input_col`` and returns a sequence of values for
    each new column. ``input_col`` must be a non-null string or binary column, or a struct with one
    as its first field. No other column leaves the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def get_payload(batch: pa.Array) -> pa.Array:
        return batch.field(0) if pa.types.is_struct(batch.type) else batch

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(get_payload(batch), BATCH_BYTES)
        )
        for group in gathered(chunks):
            outputs = compute(pa.concat_arrays(group))
            columns = [
                pa.array(outputs[field.name], field.type) for field in arrow_fields
            ]
            results = pa.StructArray.from_arrays(columns, fields=arrow_fields)
            for start, end in pairwise(
                sizes_to_offsets([len(chunk) for chunk in group])
            ):
                yield results[start:end]
        # Release unused buffers so an idle worker does not hold memory that other workers need.
        pa.default_memory_pool().release_unused()

    result = compute_udf(input_col)
    return limit_arrow_batch_size(df).withColumns(
        {name: result[name] for name in output_schema.names}
    )
