"""Stream history stored as date-partitioned Parquet, for lookups by later micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_date

from shopmill.sources import files


@dataclass(frozen=True)
class TimePartitionedTable:
    """An append-only table, partitioned on its ``time`` column into periods of ``days`` days."""

    folder: str
    time: str
    days: int

    def add(self, df: DataFrame, batch_id: int) -> None:
        tagged_df = df.withColumns(
            {"batch": lit(batch_id), "period": self._period(col(self.time))}
        )
        writer = tagged_df.hint("rebalance", "period").write.partitionBy("period")
        writer.mode("append").parquet(self.folder)

    def between(
        self,
        template_df: DataFrame,
        ranges_df: DataFrame,
        start: Column,
        end: Column,
        batch_id: int,
    ) -> DataFrame:
        """Return rows from batches before ``batch_id`` in partitions overlapping the time ranges.

        Only those partitions are listed and read. The result has the schema of ``template_df`` and
        may contain duplicates if a batch was retried after a failure.
        """
        spark = ranges_df.sparkSession
        bounds_df = ranges_df.select(
            self._period(start).alias("first"), self._period(end).alias("last")
        )
        periods_df = (
            bounds_df.distinct().select(explode(sequence("first", "last"))).distinct()
        )
        # Safe to collect: there is at most one row per calendar day.
        folders = [f"{self.folder}/period={row[0]}" for row in periods_df.collect()]
        folders = [folder for folder in folders if files.exists(spark, folder)]
        if not folders:
            return template_df.limit(0)
        stored_df = spark.read.schema(
            template_df.withColumn("batch", lit(batch_id)).schema
        ).parquet(*folders)
        return stored_df.filter(col("batch") < batch_id).drop("batch")

    def _period(self, timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / self.days)
