"""Where jobs may write intermediate and result tables.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` so that
lineage cuts and outputs survive the loss of an executor.  When the session
names no such folder, a local one gets a folder under the
warehouse directory; a cluster must name one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    chosen = f"{warehouse}/_quotestream_checkpoints"
    sc.setCheckpointDir(chosen)
    return chosen


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whichever store holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is not there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
