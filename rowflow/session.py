"""Session-level helpers: where jobs put the files they write.

Jobs that write tables or text folders take their output location as an
argument. The ready-made queries that need scratch space put it under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a fresh
sub-folder per call, so that concurrent runs never collide and nothing
written by an earlier run is touched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``) is used as is. Only a local-mode session without one
    gets a fresh folder of its own; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to the executors.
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
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/rowflow/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its folders), replacing one that exists."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hadoop_path, True).close()
