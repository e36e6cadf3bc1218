"""Streaming data quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from penstock.operators.guards import require_columns
from penstock.plans.gates import (
    READINGS_GATE,
    QualityGate,
    get_passed_rows,
    get_rejected_rows,
)
from penstock.streaming.job import StreamingJob, cached

# Day partitions wrap at this count, so bad timestamps cannot create unbounded partitions.
_DAY_FOLDERS = 1000


class LiveGate(StreamingJob):
    """Routes each row to the ``passed`` or ``quarantine`` table. Batches must arrive in row order.

    The first occurrence of every key is stored permanently, because duplicates must be detected
    however late they arrive. Keys with a timestamp are partitioned by day, and each batch reads
    only the partitions it has rows for. A bulk comparison is far cheaper than per-key state lookups.
    """

    def __init__(
        self, spark: SparkSession, path: str, gate: QualityGate = READINGS_GATE
    ) -> None:
        super().__init__(spark, path)
        self.gate = gate

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        require_columns(
            stream, (*self.gate.required, self.gate.order), self.gate.dataset
        )
        return stream.writeStream.foreachBatch(self._route)

    def _filed(self, keys: DataFrame) -> DataFrame:
        timestamp_cols = [
            name for name in self.gate.key if (name, "timestamp") in keys.dtypes
        ]
        day = F.coalesce(
            *(F.unix_date(F.to_date(name)) for name in timestamp_cols), F.lit(0)
        )
        return keys.withColumn("key_day", F.pmod(day, F.lit(_DAY_FOLDERS)))

    def _note_firsts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the key and order columns of the batch's first occurrences of a key."""
        key_cols = self.gate.key
        order_col = self.gate.order
        path = f"{self.path}/first_rows"
        keys = self._filed(self.gate.convert(batch_df).select(*key_cols, order_col))
        reader = self.spark.read.schema(
            keys.withColumn("batch_id", F.lit(0).cast("bigint")).schema
        )
        candidates = keys.withColumn("_earlier", F.lit(None))
        if batch_id:
            days = keys.agg(F.collect_set("key_day")).first()[0]
            partition_filter = (F.col("batch_id") < batch_id) & F.col("key_day").isin(
                days
            )
            seen_keys = (
                reader.parquet(path)
                .where(partition_filter)
                .withColumnRenamed(order_col, "_earlier")
            )
            candidates = candidates.unionByName(seen_keys, allowMissingColumns=True)
        min_per_key = candidates.groupBy(*key_cols).agg(
            *(F.min(c).alias(c) for c in (order_col, "_earlier"))
        )
        first_rows = min_per_key.where(
            F.col(order_col) <= F.coalesce("_earlier", order_col)
        ).drop("_earlier")
        batch_path = f"{path}/batch_id={batch_id}"
        self._filed(first_rows).write.parquet(batch_path, "overwrite", "key_day")
        return reader.parquet(batch_path)

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        order_col = self.gate.order
        markers = self._note_firsts(batch_df, batch_id).select(
            order_col, F.lit(True).alias("_marker")
        )
        rows = batch_df.select(order_col, F.struct("*").alias("_row"))
        combined = rows.unionByName(markers, allowMissingColumns=True)
        is_duplicate = F.count("_marker").over(Window.partitionBy(order_col)) == 0
        flagged = combined.withColumn("_repeat", is_duplicate).where(
            F.col("_marker").isNull()
        )
        validated = self.gate.judge_marked(
            flagged.select("_row.*", "_repeat"), "_repeat"
        )
        with cached(validated):
            self._append("passed", get_passed_rows(validated), batch_id)
            self._append("quarantine", get_rejected_rows(validated), batch_id)

    def passed(self) -> DataFrame:
        """Return the rows that passed every rule, with typed values."""
        return self._table("passed")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows as received, with their ``failed_rules``."""
        return self._table("quarantine")

    def read(self) -> DataFrame:
        """Return the validation result for every row in both tables."""
        no_failures = F.array().cast("array<string>").alias("failed_rules")
        passed = self.passed().select(
            self.gate.order, F.lit(True).alias("passed"), no_failures
        )
        return passed.union(
            self.quarantine().select(self.gate.order, F.lit(False), "failed_rules")
        )
