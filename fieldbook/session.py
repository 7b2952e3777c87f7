"""Session-level helpers: where jobs put the files they write.

Every output a job writes goes below one work root.  On a cluster that root is
the shared folder named by ``spark.checkpoint.dir`` (or set through
``SparkContext.setCheckpointDir``), so that checkpoints and written tables
survive the loss of an executor.  Only in local mode, when nothing is
configured, is a fresh temporary folder created and registered as the
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared work root of this session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint directory already set on
    the context).  When neither is set and the master is local, a new
    temporary folder is made and set as checkpoint directory; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    root = tempfile.mkdtemp(prefix="fieldbook-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the work root for one job's output.

    Each call gives a different path, so a DataFrame read back from it stays
    valid while later runs of the same job write elsewhere.
    """
    return f"{work_root(spark)}/fieldbook/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file holding table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame, name: str = "lineage") -> DataFrame:
    """Materialise ``df`` as a Parquet table below the shared work root and read it back.

    Used by iterative jobs so that their plans do not grow with every round.
    The table lives in the shared folder, so a lost executor costs nothing:
    later stages read the files, not the lost shuffle output.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def large_input_conf(
    shuffle_bytes: int,
    cores: int,
    target_partition_bytes: int = 128 * 1024 * 1024,
    max_split_bytes: int = 256 * 1024 * 1024,
) -> dict[str, str]:
    """Session settings for a run that shuffles about ``shuffle_bytes`` on ``cores`` cores.

    Starts with enough shuffle partitions that each holds about
    ``target_partition_bytes`` (at least two waves of tasks), lets adaptive
    execution coalesce small partitions and split skewed join partitions at
    run time, and caps scan splits at ``max_split_bytes`` so a task's input
    fits in executor memory.  Apply the settings when building the session.
    """
    partitions = max(2 * cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
    }
