"""Where jobs write: folders under the cluster's shared checkpoint directory.

Jobs never use a machine-local temporary folder. The shared root is the
session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder);
each run writes below it in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_root(spark)}/scolaria/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _write_marks(path: str) -> str:
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/_writes/{name}-"


def note_write(spark: SparkSession, path: str) -> None:
    """Leave an empty file beside an output for this write of it."""
    fs, mark = _fs_path(spark, _write_marks(path) + uuid.uuid4().hex)
    fs.create(mark).close()


def count_writes(spark: SparkSession, path: str) -> int:
    """How often an output was written, over all runs that worked in its folder."""
    fs, marks = _fs_path(spark, _write_marks(path) + "[0-9a-f]" * 32)
    return len(fs.globStatus(marks) or [])


class RunFolder:
    """A new folder of one run, which may therefore also remove what it holds."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, new_run_dir(spark, job)

    def remove(self, name: str) -> None:
        """Remove the subfolder ``name`` and all in it."""
        if not name.isidentifier():
            raise ValueError(f"not the name of a subfolder: {name}")
        fs, folder = _fs_path(self.spark, f"{self.path}/{name}")
        fs.delete(folder, True)


def write_then_read(df, path: str, partition_by=()):
    """Write ``df`` as Parquet to ``path`` and read it back with the same schema
    (an empty result writes no data file, so the schema cannot be inferred)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return read_written(df.sparkSession, path, df.schema)


def read_written(spark: SparkSession, path: str, schema=None):
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
