"""Session-level helpers: where jobs keep their working files.

Jobs that write and read back (Parquet snapshots, item stores, index dumps,
streaming checkpoints) need a folder that every executor can reach.  On a
cluster that is the shared folder named by ``spark.checkpoint.dir``; the
library reads it from the running session and never invents a machine-local
path there.  Only a local-mode session without that setting gets a private
temporary folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session needs a shared folder for job outputs"
        )
    key = id(sc)
    if key not in _FALLBACK:
        _FALLBACK[key] = tempfile.mkdtemp(prefix="tradewind-")
        sc.setCheckpointDir(_FALLBACK[key])
    return _FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a target and return the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/tradewind/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that later steps share one computation."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder at ``path``?  Any other failure to look is raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for libraries that need a plain local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
