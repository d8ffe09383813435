"""Session settings, shared work folders and lineage cuts.

Jobs that write intermediate tables or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by all executors, so a lost
executor never takes a written intermediate with it.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Short rows, such as ids and labels, that are broadcast to a join; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

# Short rows that one task writes, unless that leaves cores idle.
TASK_ROWS = 50_000

_LOCAL_ROOTS: dict[str, str] = {}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI).

    Output uses the version-2 file committer: task output is moved into
    place once, which matters for the per-bid exports that write one folder
    per bid.  Checkpoint files are removed once no DataFrame refers to them.
    Arrow batches for the per-page and per-file helpers hold at most 1000
    rows, so a batch of large pages stays well inside a Python worker.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName("noticeflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Pin the settings every job relies on.

    Timestamps in the tables are UTC instants and the portal dates are
    rendered as UTC minutes, so the session zone must be UTC.  Python tasks
    get at most 1000 rows at a time, so a batch of long texts, pages or file
    bodies fits in a worker.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    # JSON may repeat a key; the last one counts, as in any JSON reader.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up from the session's settings.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="noticeflow-")
    sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return sc.getCheckpointDir() or _LOCAL_ROOTS[key]


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work area for one written table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/noticeflow-work/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before numbering rows (so a recomputation after an executor loss sees
    the same partitions in the same order) and between the rounds of
    iterative jobs (so plans do not grow with the number of rounds).
    """
    checkpoint_root(df.sparkSession)
    # Without a cached copy the checkpoint write would compute the plan a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared work area, remove the shuffle files behind it and return what was written.

    Does what ``cut_lineage`` does for jobs with many steps, which would otherwise keep the shuffle files of
    every step on the executors' disks until the session ends.  The order of rows and partitions is not kept.

    ``rows`` is about how many rows the step has at most.  With few of them, it is not written as one small file for
    each shuffle partition, which takes longer than the step itself.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(max(2 * spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)))
    path, clean_up = work_path(spark, "step"), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean_up)
    spark.conf.set(clean_up, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(clean_up, before)
    return spark.read.schema(df.schema).parquet(path)


def few(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast in a join if there are few; they should be stored, since they are counted first."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
