"""Split large multiline CSV files into chunks that tasks can parse independently.

The files are read as plain text, which is splittable. Each split is summarised by how it changes
the quote state, and the summaries are combined to find the first record boundary in each split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from penstock.operators.layout import with_join_hint
from penstock.sources.files import read_last_byte, scratch_path
from penstock.sources.tables import materialise, create_literal_table

# After a misplaced closing quote, the parser reads the rest of a field as if it were unquoted.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_UNTERMINATED_RECORD_PATTERN = (
    rf'(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,\n]*+[,\n])*+{_OPEN_QUOTE_PATTERN}'
)

# A split's lines before ``own_from`` belong to the previous chunk, identified by ``earlier``.
# ``open_line`` is the split's last line if it ends inside quotes, and null otherwise.
_SPLIT_BOUNDARY_SCHEMA = (
    "file int, start long, own_from long, earlier long, open_line long"
)


def _header(lines_df: DataFrame, limit: int = 16) -> list[str]:
    """Return the first file's header lines, up to the end of its first record."""
    first_lines = [
        row.value
        for row in lines_df.where("file = 0").orderBy("start", "line").take(limit)
    ]
    in_quotes = False
    for line_number, line in enumerate(first_lines, 1):
        in_quotes = bool(
            re.fullmatch(_UNTERMINATED_RECORD_PATTERN, '"' * in_quotes + line)
        )
        if line.strip() and not in_quotes:
            return first_lines[:line_number]
    return first_lines if len(first_lines) < limit else _header(lines_df, 16 * limit)


def _summarise_splits(lines_df: DataFrame) -> list[Row]:
    """Return each split's final quote state for both possible initial states, in file order.

    If the split starts inside quotes, ``closing_line`` is the line that ends the continued record.
    """

    def ends_in_quotes(line: Column) -> Column:
        return line.rlike(rf"\A{_UNTERMINATED_RECORD_PATTERN}\z").cast("int")

    from_outside = F.col("outside")
    from_inside = F.col("inside")
    transitions_df = lines_df.where(F.col("value").contains('"')).select(
        "file",
        "start",
        "line",
        ends_in_quotes(F.col("value")).alias("outside"),
        ends_in_quotes(F.concat(F.lit('"'), "value")).alias("inside"),
    )
    # Each line preserves the quote state, toggles it, or resets it to a fixed value.
    split_window = Window.partitionBy("file", "start").orderBy("line")
    toggle_count = F.count_if(from_outside > from_inside).over(split_window)
    transitions_df = transitions_df.where(from_outside >= from_inside).withColumn(
        "flips", toggle_count
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")), True
    ).over(split_window)
    quote_states = {
        name: (F.coalesce(last_reset, F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state, name in enumerate(("from_outside", "from_inside"))
    }
    summaries_df = (
        transitions_df.withColumns(quote_states)
        .groupBy("file", "start")
        .agg(
            *(F.max_by(name, "line").alias(name) for name in quote_states),
            F.min(F.when(~F.col("from_inside"), F.col("line"))).alias("closing_line"),
        )
    )
    splits_df = lines_df.groupBy("file", "start").agg(F.max("line").alias("last_line"))
    return sorted(splits_df.join(summaries_df, ["file", "start"], "left").collect())


def _iter_split_boundaries(summaries: list[Row]) -> Iterator[tuple]:
    """Yield one row matching ``_SPLIT_BOUNDARY_SCHEMA`` for each split."""
    file_id, chunk_start, in_quotes = None, 0, False
    for split in summaries:
        if split.file != file_id:
            file_id, in_quotes = split.file, False
        first_record_line = 0
        if in_quotes:
            first_record_line = (
                None if split.closing_line is None else split.closing_line + 1
            )
        if split.from_outside is not None:
            in_quotes = split.from_inside if in_quotes else split.from_outside
        yield file_id, split.start, first_record_line, chunk_start, (
            split.last_line if in_quotes else None
        )
        if first_record_line is not None:
            chunk_start = split.start


def write_csv_chunks(text_df: DataFrame, files: list[str], line_sep: str) -> str:
    """Write a text scan as CSV chunks of about one split each, and return their scratch directory.

    The scan must be delimited by ``line_sep``, the last character of the files' line ending.
    """
    spark = text_df.sparkSession
    file_ids_df = with_join_hint(
        create_literal_table(spark, "file int, name string", enumerate(files)),
        len(files),
    )
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    file_id = F.coalesce(
        "file", F.raise_error(F.concat(F.lit("Unexpected file "), "name"))
    )
    lines_df = (
        lines_df.join(file_ids_df, "name", "left")
        .withColumn("file", file_id)
        .drop("name")
    )
    lines_df = materialise(lines_df, "csv-lines")

    boundaries = list(_iter_split_boundaries(_summarise_splits(lines_df)))
    boundaries_df = create_literal_table(spark, _SPLIT_BOUNDARY_SCHEMA, boundaries)
    # The writer appends a separator to every line. Close any quoted field truncated at EOF so that
    # the separator does not become part of its value.
    truncated_line_ids = [
        line_id
        for file_id, line_id in {
            file_id: open_line for file_id, *_, open_line in boundaries
        }.items()
        if line_id is not None
        and read_last_byte(spark, unquote(files[file_id])) != ord(line_sep)
    ]
    closing_quote = F.when(F.col("line").isin(truncated_line_ids), '"').otherwise("")
    lines_df = lines_df.withColumn("value", F.concat("value", closing_quote))
    chunk_start = F.when(F.col("line") >= F.col("own_from"), F.col("start")).otherwise(
        F.col("earlier")
    )
    body_df = lines_df.join(
        with_join_hint(boundaries_df, len(boundaries)), ["file", "start"]
    )
    header = F.lit(line_sep.join(_header(lines_df)))
    headerless_chunks_df = boundaries_df.where("start > 0 AND own_from IS NOT NULL")
    headers_df = headerless_chunks_df.select("file", "start", F.lit(-1), header)
    output_df = body_df.select(
        "file", chunk_start.alias("piece"), "line", "value"
    ).union(headers_df)
    output_df = output_df.repartition(len(boundaries), "file", "piece")
    output_df = output_df.sortWithinPartitions("file", "piece", "line").drop("line")
    output_dir = f"{scratch_path(spark, 'csv-pieces')}/rows"
    writer = output_df.write.partitionBy("file", "piece").option("maxRecordsPerFile", 0)
    writer.text(output_dir, lineSep=line_sep)
    return output_dir


def with_source_metadata(chunks_df: DataFrame, files: list[str]) -> DataFrame:
    """Add a ``_metadata`` column with each chunk's original file path and split offset."""

    def extract_partition_value(group: int) -> Column:
        return F.regexp_extract(
            "_metadata.file_path", r"/file=(\d+)/piece=(\d+)/[^/]*$", group
        )

    path = F.lit(files)[extract_partition_value(1).cast("int")]
    start = extract_partition_value(2).cast("long")
    source_metadata = F.struct(path.alias("file_path"), start.alias("file_block_start"))
    return chunks_df.withColumn("_metadata", source_metadata)
