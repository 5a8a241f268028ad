"""Session helpers: shared work folders and the tables written there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and streaming state.

    It is ``spark.checkpoint.dir`` when the session names one, else the
    context's checkpoint folder. Only a local session may do without either:
    it then works under its warehouse folder. A cluster without a named folder
    is refused, because each machine would write to its own disk and later
    reads would miss those files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_tabsift_work"
        on_local_disk = root.startswith("file:") or "://" not in root
        if on_local_disk and not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share: "
                f"{root} is on each machine's own disk"
            )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/tabsift/{name}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared work folder and read it back.

    Cuts the lineage: later steps reread the files instead of computing the
    input again, and a lost executor loses nothing that they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
