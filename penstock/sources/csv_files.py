"""Read and write CSV files with headers, preserving field text exactly."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from penstock.functions.parsing import quoted
from penstock.session import configure
from penstock.sources.arrival import assign_sequence_numbers, with_place
from penstock.sources.csv_pieces import with_source_metadata, write_csv_chunks
from penstock.sources.files import detect_line_ending
from penstock.sources.tables import existing_input

# RFC 4180 quoting, with whitespace preserved and UTC timestamps at microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

Paths = str | list[str]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files, one per partition and named in partition order."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    writer.option("timestampFormat", TIMESTAMP_FORMAT).csv(path)


def literal_path(uri: str) -> str:
    """Decode a Spark file URI and escape its glob characters so readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _find_header_and_partial_lines(lines_df: DataFrame) -> DataFrame:
    """Return metadata for lines that are header candidates or contain a partial record."""
    line = F.col("value")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & (
        F.trim(line) != ""
    )
    metadata_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias(
            "is_split"
        ),
        F.when(is_header_candidate, F.xxhash64(line)).alias("digest"),
        F.when(is_header_candidate, F.monotonically_increasing_id()).alias("place"),
        (line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)).alias(
            "is_partial"
        ),
    )
    return metadata_df.where("place IS NOT NULL OR is_partial")


def _build_scans(
    spark: SparkSession, paths: Paths, schema: StructType | None, infer_types: bool
) -> list[DataFrame]:
    """Build separate scans for files grouped by header and by presence of multiline records.

    Spark applies one header to all files in a scan, and multiline CSV is not splittable, so the
    files are first classified with a splittable text scan. Multiline files that span several
    splits are then chunked at record boundaries.
    """
    with existing_input(str(paths)):
        lines_df = configure(spark).read.text(paths)
    files_df = (
        _find_header_and_partial_lines(lines_df)
        .groupBy("file")
        .agg(
            F.min_by("digest", "place").alias("header"),
            F.bool_or("is_partial").alias("spans_lines"),
            (F.bool_or("is_partial") & F.bool_or("is_split")).alias("needs_cuts"),
        )
    )
    # This only collects file paths, which the driver has already listed.
    groups = files_df.dropna().groupBy("header", "spans_lines", "needs_cuts")
    groups = groups.agg(F.array_agg("file").alias("files")).collect()
    scan_specs = sorted(
        (sorted(group.files), group.spans_lines, group.needs_cuts) for group in groups
    )

    def scan_csv(source: Paths, multiline: bool, **options) -> DataFrame:
        reader = spark.read.options(
            **CSV_OPTIONS, enforceSchema=False, multiLine=multiline
        )
        return reader.csv(source, schema, inferSchema=infer_types, **options)

    def scan_in_chunks(uris: list[str], line_ending: str) -> DataFrame:
        text_df = spark.read.text(
            list(map(literal_path, uris)), lineSep=line_ending[-1]
        )
        chunks_dir = write_csv_chunks(text_df, uris, line_ending[-1])
        return with_source_metadata(
            scan_csv(chunks_dir, True, recursiveFileLookup=True), uris
        )

    def scan_group(
        uris: list[str], multiline: bool, needs_chunking: bool
    ) -> list[DataFrame]:
        if not needs_chunking:
            return [
                scan_csv(
                    list(map(literal_path, uris)) if len(scan_specs) > 1 else paths,
                    multiline,
                )
            ]
        uris_by_ending = defaultdict(list)
        for uri in uris:
            uris_by_ending[detect_line_ending(spark, unquote(uri))].append(uri)
        return [
            scan_in_chunks(group_uris, ending)
            for ending, group_uris in uris_by_ending.items()
        ]

    return [
        scan
        for spec in scan_specs or [([], False, False)]
        for scan in scan_group(*spec)
    ]


def _drop_file_metadata(df: DataFrame) -> DataFrame:
    has_metadata = dict(df.dtypes).get("_metadata", "").startswith("struct")
    return df.drop("_metadata") if has_metadata else df


def _union_scans(scans: list[DataFrame]) -> DataFrame:
    """Union scans by column name, casting columns with incompatible inferred types to string."""
    scans, types_by_column = list(map(_drop_file_metadata, scans)), defaultdict(set)
    for field in (field for scan in scans for field in scan.schema):
        types_by_column[field.name].add(
            isinstance(field.dataType, NumericType) or field.dataType
        )
    mixed_type_cols = [
        name for name, types in types_by_column.items() if len(types) > 1
    ]
    aligned_scans = [
        scan.withColumns(
            {
                c: F.col(quoted(c)).cast("string")
                for c in mixed_type_cols
                if c in scan.columns
            }
        )
        for scan in scans
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aligned_scans
    )


def read_csv(
    spark: SparkSession,
    paths: Paths,
    *,
    schema: StructType | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files using their headers: as strings, with a given schema, or with inferred types.

    Without a schema, files may have reordered or missing columns. Large files are split across
    tasks; those with multiline records are first copied to the scratch directory in chunks.
    Schema inference costs an extra pass.
    """
    return _union_scans(_build_scans(spark, paths, schema, infer_types))


def read_feed(
    spark: SparkSession, paths: Paths, *, infer_types: bool = False, first_seq: int = 0
) -> DataFrame:
    """Read files like ``read_csv``, adding each row's ``source_file`` and a unique ``seq``.

    If every file has a ``seq`` column it is reused; otherwise it is assigned by file path and line.
    """
    source_file = F.col("_metadata.file_path")
    scans = [
        df.withColumn("source_file", source_file)
        for df in _build_scans(spark, paths, None, infer_types)
    ]
    if all("seq" in scan.columns for scan in scans):
        return _union_scans(scans).withColumn("seq", F.col("seq").cast("bigint"))
    return assign_sequence_numbers(
        _union_scans(list(map(with_place, scans))), "seq", first_seq
    )
