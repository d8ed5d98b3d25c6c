"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on; applied only when building a session ourselves.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "tavola", master: str | None = None,
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Rows of input for each task of a shuffle, and bytes of files for each task that reads them.
SHUFFLED_ROWS, READ_BYTES = 2_000_000, "16m"


def session_for(spark: SparkSession, rows: int) -> SparkSession:
    """A session like ``spark`` whose tasks grow in number with the input, not in size."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // SHUFFLED_ROWS))
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    session.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    On a local master with neither, a private temporary folder is taken instead; on a
    cluster the setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tavola-"))
    return context.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for results that are used many times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/tavola/{name}/{uuid.uuid4().hex}"
