"""Parse CSV files uploaded from the field, stored one file per row in the ``csv_text`` column.

Each file has its own header, but Spark's CSV reader applies a single header to all files.
The text is therefore parsed with built-in string and array functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import (
    missing_to_null,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from penstock.operators.layout import evaluate_once, spread
from penstock.schema import (
    GATE_REQUIRED_COLUMNS,
    READING_FIELDS,
    SILVER_REQUIRED_COLUMNS,
)

# Validation statuses that allow loading. ``gate_only`` files lack only columns that Silver needs.
ACCEPTED_STATUSES = ("ok", "gate_only")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines, stripping any leading byte-order mark."""
    body = F.regexp_replace(F.coalesce(text, F.lit("")), r"\A\x{FEFF}", "")
    return F.array_remove(F.split(body, r"\r?\n"), "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, handling quoted commas and escaped (doubled) quotes."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _inspect_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` fields and ``records``, and add the validation results."""
    lines = F.col("lines")
    missing_columns = F.col("missing_columns")
    status = (
        F.when(F.size("records") == 0, "empty")
        .when(F.size(missing_columns) == 0, "ok")
        .when(
            ~F.arrays_overlap(missing_columns, F.lit(list(GATE_REQUIRED_COLUMNS))),
            "gate_only",
        )
        .otherwise("missing_columns")
    )
    parsed_df = (
        spread(files_df, "file_id")
        .withColumn("lines", split_lines(F.col("csv_text")))
        .select(
            "file_id",
            "file_name",
            F.coalesce(split_fields(F.get(lines, 0)), F.array()).alias("header"),
            F.slice(lines, 2, F.size(lines)).alias("records"),
        )
    )
    return (
        evaluate_once(parsed_df, "header", "records")
        .withColumn(
            "missing_columns",
            F.array_except(F.lit(sorted(SILVER_REQUIRED_COLUMNS)), "header"),
        )
        .withColumn("verdict", status)
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's column and record counts, missing columns and validation status."""
    return _inspect_files(files_df).select(
        "file_id",
        "file_name",
        F.size("header").alias("column_count"),
        F.size("records").cast("bigint").alias("record_count"),
        "missing_columns",
        "verdict",
    )


def read_accepted_records(files_df: DataFrame) -> DataFrame:
    """Return the records of accepted files, selecting ``READING_FIELDS`` by header name."""
    positions = [
        F.nullifzero(F.array_position("header", name)).cast("int")
        for name in READING_FIELDS
    ]
    records_df = (
        _inspect_files(files_df)
        .where(F.col("verdict").isin(*ACCEPTED_STATUSES))
        .withColumn("places", F.array(*positions))
        .select(
            "file_id",
            "file_name",
            "places",
            F.posexplode("records").alias("index", "line"),
        )
        .withColumn("fields", split_fields(F.col("line")))
    )
    return records_df.select(
        "file_id",
        (F.col("index") + 1).alias("record_no"),
        *(
            missing_to_null(F.try_element_at("fields", F.col("places")[i])).alias(name)
            for i, name in enumerate(READING_FIELDS)
        ),
        F.col("file_name").alias("source_file"),
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    text = F.col("text")
    type_checks = {
        "integer": parse_integer(text).isNotNull(),
        "double": parse_number(text).isNotNull(),
        "timestamp": parse_timestamp(text).isNotNull(),
        "boolean": F.lower(text).isin("true", "false"),
    }
    cells_df = (
        spread(files_df, "file_id")
        .select(
            "file_id",
            F.posexplode(split_lines(F.col("csv_text"))).alias("line_no", "line"),
        )
        .select(
            "file_id",
            "line_no",
            F.posexplode(split_fields(F.col("line"))).alias("i", "text"),
        )
    )
    is_header = F.col("line_no") == 0
    is_value = ~is_header & (text != "")
    candidate_types = [
        F.when(F.every(F.when(is_value, check)), name)
        for name, check in type_checks.items()
    ]
    columns_df = cells_df.groupBy("file_id", (F.col("i") + 1).alias("column_no")).agg(
        F.max(F.when(is_header, text)).alias("column_name"),
        F.count_if(is_value).alias("value_count"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )
    return columns_df.where(F.col("column_name").isNotNull())
