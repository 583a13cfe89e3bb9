"""Restartable streaming ingestion of rides into an upserted table of distinct rides.

Files of rides are read as a stream; every micro-batch is deduplicated by trip_id and
merged into the target table with a left anti join on trip_id, so a repeated delivery
(in the same batch, a later batch, or a batch replayed after a restart) never adds or
changes a row. Progress lives in the checkpoint folder, so a stopped stream resumes
where it stopped. Each merge reads the ids of the whole target, so a batch takes as many
files as ``BATCH_SIZE`` holds, and adds at most one file per bucket to the target.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.session import shared_root
from tabflow.sources.tables import SCHEMAS, table_path

N_BUCKETS = 64
#: Bytes of files that one batch takes; a larger file is a batch of its own.
BATCH_SIZE = 1 << 30
RIDE_COLUMNS = [f.name for f in SCHEMAS["trips"].fields]
TARGET_SCHEMA = T.StructType([*SCHEMAS["trips"].fields, T.StructField("bucket", T.IntegerType())])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(N_BUCKETS)).cast("int")


def _target_exists(spark: SparkSession, target: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path.suffix("/_SUCCESS")) or (
        fs.exists(path) and len(fs.listStatus(path)) > 0)


def merge_batch(batch: DataFrame, target: str) -> None:
    """Append the batch's rides whose trip_id the target does not hold yet."""
    spark = batch.sparkSession
    new = batch.withColumn("bucket", _bucket()).dropDuplicates(["bucket", "trip_id"])
    if _target_exists(spark, target):
        # with a schema, a folder that holds only an interrupted first write reads as empty
        have = spark.read.schema(TARGET_SCHEMA).parquet(target).select("bucket", "trip_id")
        new = new.join(have, on=["bucket", "trip_id"], how="left_anti")
    # Dealt out by bucket, or every task would add a small file to every bucket.
    new.select(*RIDE_COLUMNS, "bucket").repartition("bucket").write.mode("append").partitionBy("bucket").parquet(target)


def stream_distinct_rides(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over every file available now and return the target table.

    Batches hold ``files_per_batch`` files, or up to ``BATCH_SIZE`` where it is None.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    stream = (spark.readStream.schema(SCHEMAS["trips"])
              .option("pathGlobFilter", file_glob)
              .option(*limit)
              .parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda batch, _batch_id: merge_batch(batch, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(target).select(*RIDE_COLUMNS)


def trip_stream_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the rides table of ``data_dir`` into a distinct-ride table.

    Output and progress folders are named by the source and the times and sizes of its
    files: reruns resume instead of adding rides again, and a replaced table starts anew.
    """
    source = table_path(data_dir, "trips")
    files = spark.read.schema(SCHEMAS["trips"]).parquet(source).select(
        "_metadata.file_name", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time").alias("time"))
    seen = files.distinct().agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    key = hashlib.md5(f"{data_dir.rstrip('/')}:{seen}".encode()).hexdigest()[:12]
    base = f"{out or shared_root(spark) + '/tabflow/trip_stream_dedup'}/{key}"
    # A pattern, since a stream takes a plain path for a folder, and the table may be one file.
    return stream_distinct_rides(spark, f"{data_dir.rstrip('/')}/{{trips.parquet}}", f"{base}/rides", f"{base}/progress")


DISTINCT_RIDES_SQL = "SELECT DISTINCT * FROM trips"
