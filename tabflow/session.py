"""Session helpers: building a session and finding shared folders for durable output.

Durable output (written tables, checkpoints, saved models) always goes to a folder the
cluster shares. The folder comes from, in order: an explicit argument, the session's
``spark.checkpoint.dir`` setting, or the session's warehouse directory. Nothing here
picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tabflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes are sensible."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable output: ``spark.checkpoint.dir`` or the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str, path: str | None = None) -> str:
    """A new folder for one run's durable output; ``path`` wins when given."""
    if path:
        return path.rstrip("/")
    return f"{shared_root(spark)}/tabflow/{name}/{unique_suffix()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring ``spark.checkpoint.dir`` when set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/_tabflow_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return the reloaded frame.

    Used after iterative or multi-stage work so that a lost executor recomputes from the
    checkpoint, not from the start of the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]
