"""Session settings the library relies on: the UTC time zone and a shared work folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


#: The setting for the largest number of tasks that list input files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so calendar parts and zoneless text mean UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def size_listings(spark: SparkSession) -> None:
    """Let each task that lists input files take many of them. By default Spark starts one task per path, which for
    thousands of small drops takes longer than reading them."""
    if not spark.sparkContext.getConf().contains(LISTING_TASKS):
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and materialised tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``), which every executor can reach. Only a local session
    without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="breachlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


#: Most jobs of one call that :func:`side_by_side` runs at the same time; each may keep its rows in memory.
MOST_AT_ONCE = 4


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """The results of ``jobs``, which run at the same time: while one is planned or waits for its last task, the others use
    the cores. None may need what another one writes."""
    with ThreadPoolExecutor(min(len(jobs), MOST_AT_ONCE) or 1) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]


_WRITTEN: set[str] = set()


def _plain(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return "/" + p.lstrip("/") if p.startswith("/") else p


def _owned(spark: SparkSession, path: str) -> bool:
    p = _plain(path)
    roots = {_plain(work_dir(spark))} | _WRITTEN
    return any(p == r or p.startswith(r + "/") for r in roots)


def replace_mode(spark: SparkSession, path: str) -> str:
    """Write mode for ``path``: ``overwrite`` when the path is new or was made by this run
    (it lies under this application's work folder or was written earlier in the run).
    Anything else already there is never replaced: the write is refused instead."""
    if _owned(spark, path) or not path_exists(spark, path):
        _WRITTEN.add(_plain(path))
        return "overwrite"
    raise FileExistsError(f"{path} exists and was not written by this run; choose a new location")


#: Input bytes per shuffle partition aimed for before AQE coalesces small partitions. Rows take about six times
#: the space of their compressed input, and a join sorts a whole partition; at this size it does so in memory.
TARGET_PARTITION_BYTES = 64 << 20


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total stored bytes under ``path``, from file-system metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def size_shuffles(spark: SparkSession, total_input_bytes: int) -> int:
    """Size ``spark.sql.shuffle.partitions`` to the input, about 64 MB of input per
    partition and at least two per core, unless the session set it at launch (then it is left
    alone). AQE still coalesces small partitions and splits skewed ones at run time."""
    conf = spark.sparkContext.getConf()
    if conf.contains("spark.sql.shuffle.partitions"):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = 2 * spark.sparkContext.defaultParallelism
    wanted = -(-total_input_bytes // TARGET_PARTITION_BYTES)
    partitions = int(max(floor, wanted))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions
