"""The session's shared work folder, where jobs keep what later steps read.

Everything written here is read back by other executors, so on a cluster the
folder has to be one that all of them and the driver share.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or set as the context's checkpoint folder.

    A local session without one gets a fresh temporary folder. On a cluster that
    would be a different disk on every machine, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark.sparkContext
        root = context.getCheckpointDir()
        if not root:
            master = context.master
            if master != "local" and not master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="barwise-")
            context.setCheckpointDir(root)
    return root.rstrip("/")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the work folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of running the steps before them again.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/staged/{label}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system that the session can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)
