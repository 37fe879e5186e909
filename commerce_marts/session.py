"""Session settings and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

BATCH_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "commerce_marts", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """A session with UTC time, ANSI casts and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BATCH_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Compressed Parquet bytes for which a shuffle gets one more partition, how much shuffled data one task takes, and how much
#: of a file.  With more than 200 partitions Spark sorts what a task shuffles in memory, so a task must not read much either.
INPUT_PER_PARTITION = 16 << 20
SHUFFLED_PER_TASK = 16 << 20
SCANNED_PER_TASK = 32 << 20


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Lets shuffles start with enough partitions for an input of this size.

    With a fixed number of partitions, a task's memory would grow with the
    input.  Adaptive execution merges the partitions that turn out small, so the
    number is only ever raised.  Task sizes set by the user stay.
    """
    count = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # A product on a tenth of all lines fills one partition; joins split those over the last size.
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLED_PER_TASK, "spark.sql.files.maxPartitionBytes": SCANNED_PER_TASK,
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * SHUFFLED_PER_TASK}
    needed = -(-input_bytes // INPUT_PER_PARTITION)
    if needed > int(spark.conf.get(count, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(count, needed)
    for size, most in sizes.items():
        if spark.conf.get(size, None) is None:
            spark.conf.set(size, most)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage with ``DataFrame.checkpoint``.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a private folder; on a cluster an unset folder is
    an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="commerce-marts-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def durable(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a result is read by several actions and must be identical each
    time (for example before range sampling), and where a lost executor must
    not force recomputation of a long upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
