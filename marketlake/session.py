"""Session-level settings the jobs read: the shared checkpoint folder and the workspace.

Jobs that must cut lineage (for stable positions over a sorted table) use reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``. Jobs that write
the lake, the raw landing copies, the warehouse or the model default to a workspace under
``spark.marketlake.workspace`` or, when that is unset, under the checkpoint folder, so every
output lands on storage all executors share.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.marketlake.workspace"
# The shop's tables are mostly ids of hex digits, which Spark's default codec leaves as long as they are.
SHOP_CODEC = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; applies it to the context if needed.

    It is ``spark.checkpoint.dir`` or, where that is unset, a folder inside the warehouse
    (``spark.sql.warehouse.dir``), which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop remove an intermediate copy when the application's JVM ends."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    After this, partition contents and their order are fixed: a re-run of a lost task reads
    the saved files instead of re-evaluating a sort whose range bounds come from sampling.
    The copy is removed when the application ends.
    """
    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    file = saved._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        delete_at_exit(df.sparkSession, file.get())
    return saved


def materialize(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts lineage like a checkpoint but in one pass, and the copy behaves like any
    table: later reads prune columns, push filters into the scan and give the planner real
    size statistics. Use :func:`reliable_checkpoint` instead when partition order matters.
    The copy is removed when the application ends. Without a ``codec`` the session's applies.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=codec)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def workspace_root(spark: SparkSession) -> str:
    """Base folder for job outputs when the caller gives no explicit location."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/marketlake-workspace"


def workspace_for(spark: SparkSession, source_dir: str) -> str:
    """A workspace folder of its own for each source folder, so inputs never mix."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{workspace_root(spark)}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def exclusive(location: str):
    """Serialise the jobs of this process that replace the same output location.

    Two concurrent overwrites of one folder would delete each other's files; jobs started
    from several threads of one application take turns instead.
    """
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(location.rstrip("/"), threading.Lock())
    with lock:
        yield
