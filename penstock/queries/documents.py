"""Queries over documents stored in a column: uploaded CSV files and HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penstock.plans.bronze import ingest_uploaded_files
from penstock.sources import html_tables, uploads
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table


def csv_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file has records and the required columns."""
    return uploads.validate_files(load_table(spark, data_dir, "scada_files")).drop(
        "file_name"
    )


def csv_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files into a Bronze table, regardless of column order."""
    files = load_table(spark, data_dir, "scada_files")
    base_dir = scratch_path(spark, "uploads")
    return ingest_uploaded_files(
        files, "bronze_uploads", f"{base_dir}/rejected", f"{base_dir}/bronze"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file to detect schema drift."""
    return uploads.infer_column_types(load_table(spark, data_dir, "scada_files"))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text of each HTML table row in the plan pages."""
    return html_tables.extract_table_rows(load_table(spark, data_dir, "grid_pages"))


def html_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse marks and their coordinates from the plan pages, skipping malformed rows."""
    return html_tables.parse_table_records(html_table_rows(spark, data_dir))
