"""Spark session construction and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folders that ``saved`` has written in the current ``saved_for_now`` block.
_FOR_NOW: ContextVar[list[str] | None] = ContextVar("saved_for_now", default=None)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "cairn", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(root: str, name: str) -> str:
    """Location of a catalogue table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a fresh folder, registered so that every later call sees
    the same location.  On a cluster the setting is required, because the
    executors could not reach a folder of the driver's machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        path = tempfile.mkdtemp(prefix="cairn-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared folder reserved for one job."""
    return f"{shared_dir(spark)}/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared folder; nothing is there yet."""
    return job_dir(spark, f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from the files, so a lost executor costs no recomputation,
    and values that depend on how tasks ran stay as they were written.
    """
    path = new_folder(df.sparkSession, name)
    made = _FOR_NOW.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(spark: SparkSession) -> Iterator[None]:
    """Remove what ``saved`` writes in the ``with`` block at its end; results must have been written by then."""
    made: list[str] = []
    before = _FOR_NOW.set(made)
    try:
        yield
    finally:
        _FOR_NOW.reset(before)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
