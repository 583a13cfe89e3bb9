"""Streaming dedup: many batches, repeats across batches, and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabflow.sources.tables import SCHEMAS, table_path
from tabflow.streaming.dedup import N_BUCKETS, RIDE_COLUMNS, stream_distinct_rides, trip_stream_dedup


def test_stream_equals_batch_distinct_and_survives_restart(spark, odd, tmp_path):
    rides = spark.read.schema(SCHEMAS["trips"]).parquet(table_path(odd, "trips"))
    src = tmp_path / "src"
    parts = rides.withColumn("_p", F.pmod(F.xxhash64("trip_id", F.lit(1)), F.lit(4)))
    for p in range(4):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(str(src / f"part{p}"))
    # Repeated deliveries of rides already sent, in a later batch.
    rides.limit(200).write.parquet(str(src / "part9_repeats"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for f in sorted(src.rglob("*.parquet")):
        (flat / f"{f.parent.name}-{f.name}").write_bytes(f.read_bytes())
    target, progress = str(tmp_path / "rides"), str(tmp_path / "progress")
    got = stream_distinct_rides(spark, str(flat), target, progress, files_per_batch=1)
    want = rides.dropDuplicates(["trip_id"]).select(*RIDE_COLUMNS)
    assert got.count() == want.count() == want.select("trip_id").distinct().count()
    by_id = {r["trip_id"]: r for r in want.collect()}
    assert all(by_id[r["trip_id"]] == r for r in got.collect())
    (flat / "late-repeat.parquet").write_bytes(next((src / "part9_repeats").glob("*.parquet")).read_bytes())
    again = stream_distinct_rides(spark, str(flat), target, progress, files_per_batch=1)
    assert again.count() == want.count()
    assert again.select("trip_id").distinct().count() == want.count()


def test_stream_restarts_after_an_interrupted_first_write(spark, odd, tmp_path):
    rides = spark.read.schema(SCHEMAS["trips"]).parquet(table_path(odd, "trips"))
    rides.coalesce(1).write.parquet(str(tmp_path / "src"))
    (tmp_path / "rides" / "_temporary" / "0").mkdir(parents=True)
    got = stream_distinct_rides(spark, str(tmp_path / "src"), str(tmp_path / "rides"), str(tmp_path / "progress"))
    assert got.count() == rides.select("trip_id").distinct().count()


def test_replaced_source_is_read_again(spark, tmp_path):
    def write(n: int) -> None:
        columns = [(F.col("id") if f.name == "trip_id" else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in SCHEMAS["trips"].fields]
        spark.range(n).select(*columns).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/tables/trips.parquet")

    def stream() -> int:
        return trip_stream_dedup(spark, f"{tmp_path}/tables", f"{tmp_path}/out").count()
    write(5)
    assert stream() == stream() == 5
    write(12)
    assert stream() == 12


def test_many_small_files_make_few_target_files(spark, tmp_path):
    columns = [(F.col("id") if f.name == "trip_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["trips"].fields]
    spark.range(0, 3000, 1, 5).select(*columns).write.parquet(f"{tmp_path}/src")
    got = stream_distinct_rides(spark, f"{tmp_path}/src", f"{tmp_path}/rides", f"{tmp_path}/progress")
    assert got.count() == 3000
    assert len(list((tmp_path / "rides").rglob("*.parquet"))) <= N_BUCKETS
