"""Reading corpus tables, storing intermediate ones, and cutting rows into id ranges."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import shared_root, unique_suffix


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_id_range(docs: DataFrame, n_ranges: int, out: str = "_range",
                  key: str = "doc_id") -> DataFrame:
    """Number each row by the range of ids it falls in; ranges are in id order, null ids last.

    Range edges are approximate quantiles, one number per range. They only balance the
    ranges; any edges keep the order.
    """
    value = F.coalesce(F.col(key).cast("double"), F.lit(float("nan")))
    edges = []
    if n_ranges > 1:
        shares = [i / n_ranges for i in range(1, n_ranges)]
        edges = sorted(set(docs.select(F.col(key).cast("double").alias("k"))
                           .approxQuantile("k", shares, 1 / (4 * n_ranges))))
    splits = [-math.inf, *(edges or [0.0]), math.inf]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_cut", handleInvalid="keep")
    return (cut.transform(docs.withColumn("_key", value))
            .withColumn(out, F.col("_cut").cast("int")).drop("_key", "_cut"))


#: Folders of the stored tables, for callers that can tell when a table has served its purpose.
_listening: ContextVar[list[str] | None] = ContextVar("stored_tables", default=None)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and read only the columns
    they need.
    """
    path = f"{shared_root(df.sparkSession)}/tabflow/llm/{unique_suffix()}"
    df.write.parquet(path)
    made = _listening.get()
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listing_stored() -> Iterator[list[str]]:
    """List the folders of the tables that ``store`` writes inside the block, in order."""
    made: list[str] = []
    token = _listening.set(made)
    try:
        yield made
    finally:
        _listening.reset(token)


def remove_stored(spark: SparkSession, made: Sequence[str]) -> None:
    """Delete tables that ``listing_stored`` has listed in this run."""
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
