"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "orchard",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes (UTC, AQE)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext or ``spark.checkpoint.dir``. Only a local-mode session
    with neither set gets a fresh folder of its own (there every task runs on this machine);
    on a cluster an unset checkpoint folder is an error, since checkpoints must live on
    storage every executor can reach.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            import tempfile

            d = tempfile.mkdtemp(prefix="orchard-checkpoints-")
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh path for a model or table that a job keeps beside its result.

    It lies in the folder that ``spark.orchard.output.dir`` names, else in the checkpoint folder.
    """
    folder = spark.conf.get("spark.orchard.output.dir", None)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}" if folder else scratch_path(spark, name)


#: Rows of long texts that Spark hands to a Python worker at a time, where the session has no smaller limit.
TEXT_ROWS = 1_000


def text_batches(docs):
    """``docs``, after making sure that Python workers of this session get few texts at a time."""
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXT_ROWS:
        conf.set(key, str(TEXT_ROWS))
    return docs


def materialise(df, spark: SparkSession | None = None):
    """Cut lineage by a reliable checkpoint in the shared checkpoint folder.

    Used inside iterative jobs (alternating sweeps, label propagation) so that a lost
    executor recomputes from the last written round instead of from the first.
    """
    spark = spark or df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def fit_input(df):
    """Training input for an iterative MLlib fit, read back from a reliable checkpoint.

    Iterative optimisers launch one job per iteration; reading a checkpoint keeps each
    task's lineage (and its deserialisation cost) to a single file scan, and a lost
    executor recomputes from the checkpoint rather than from the raw tables.
    """
    return materialise(df)


#: Parts for each core of the training input of a long fit.
FIT_PARTS = 2


def long_fit_input(df):
    """:func:`fit_input` for fits of hundreds of jobs: in so few parts that what tasks report to the driver doesn't grow with the rows."""
    return fit_input(df).coalesce(FIT_PARTS * df.sparkSession.sparkContext.defaultParallelism)
