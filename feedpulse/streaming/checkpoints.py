"""Where streaming state and lineage cuts live: the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Streaming checkpoints must survive the loss of any executor or of the
    driver host, so they never go to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming checkpoints")
    return root.rstrip("/")


def checkpoint_for(spark: SparkSession, job: str, name: str) -> str:
    return f"{checkpoint_root(spark)}/{job}/{name}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` where it is missing, so that a stream can watch it before the first file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
