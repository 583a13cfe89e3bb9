"""Scoring rows as they arrive, with a flow that was fitted and saved beforehand."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def score_arrivals(spark: SparkSession, source: str, schema: StructType, flow_path: str,
                   enrich: Callable[[DataFrame], DataFrame], target: str, progress: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Score every file that ``source`` holds now and return all scores so far.

    ``enrich`` adds what plain tables know about a batch's rows. Each batch has its own
    folder in ``target``; a batch that was cut off is written again in full, so a stopped
    stream goes on where ``progress`` says and no row is scored twice.
    """
    flow = PipelineModel.load(flow_path)

    def write(batch: DataFrame, number: int) -> None:
        flow.transform(enrich(batch)).write.mode("overwrite").parquet(f"{target}/batch={number}")

    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    (arriving.writeStream.foreachBatch(write).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(target).drop("batch")
