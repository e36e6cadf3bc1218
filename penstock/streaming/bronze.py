"""Ingest CSV files into Bronze as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from penstock.operators.guards import require_columns
from penstock.plans.bronze import RAW_SCHEMA, to_bronze_rows
from penstock.schema import AUDIT_COLUMNS, GATE_REQUIRED_COLUMNS
from penstock.sources.csv_files import literal_path, read_feed
from penstock.sources.files import read_state_file, write_state_file
from penstock.sources.tables import create_literal_table
from penstock.streaming.job import StreamingJob, file_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def csv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the paths of new non-empty files under ``folder``, recursively, as column ``file``."""
    files_df = file_stream(
        spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, may_cut=True
    )
    return files_df.where("length > 0").select(
        F.col("_metadata.file_path").alias("file")
    )


class LiveBronze(StreamingJob):
    """Appends the rows of each ``csv_stream`` file to Bronze exactly once, with audit columns.

    Each micro-batch is read like a batch load, matching columns by header and splitting large
    files across tasks, then conformed to ``RAW_SCHEMA``. Rows without a ``seq`` are assigned
    sequence numbers that continue from earlier batches.
    """

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._land)

    def _note_path(self, batch_id: int) -> str:
        return f"{self.path}/next_seq/{batch_id % 2}.json"

    def _land(self, files_df: DataFrame, batch_id: int) -> None:
        state = read_state_file(self.spark, self._note_path(batch_id)) or {"seq": 0}
        if paths := [literal_path(row.file) for row in files_df.collect()]:
            bronze_df = to_bronze_rows(
                read_feed(self.spark, paths, first_seq=state["seq"])
            )
            require_columns(bronze_df, GATE_REQUIRED_COLUMNS, f"Batch {batch_id}")
            schema_df = create_literal_table(self.spark, RAW_SCHEMA)
            observation = Observation()
            bronze_df = schema_df.unionByName(bronze_df, allowMissingColumns=True)
            bronze_df = bronze_df.observe(observation, (F.max("seq") + 1).alias("seq"))
            self._append(
                "bronze", bronze_df.select(*schema_df.columns, *AUDIT_COLUMNS), batch_id
            )
            state = {"seq": max(state["seq"], observation.get["seq"] or 0)}
        write_state_file(self.spark, self._note_path(batch_id + 1), state)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._table("bronze")
