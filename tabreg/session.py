"""Session helpers: where jobs keep intermediate tables and outputs.

Jobs that write tables (feed loads, stream progress, exports) place them in the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session; only a local session without it gets a fresh temporary folder,
so nothing ever lands in a machine-local folder on a cluster.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new temporary folder for local sessions without one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabreg-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


#: Folders of intermediate tables made since each open :func:`intermediate_tables` began.
_MADE: list[list[str]] = []


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`written` makes inside the block when it ends.

    For jobs that return only finished results.  A lazy result still needs its intermediate tables: those
    of other calls stay until whoever owns the shared folder clears it.
    """
    made: list[str] = []
    _MADE.append(made)
    try:
        yield
    finally:
        _MADE.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later reads prune columns, push filters and know the table's size.
    """
    path = new_work_dir(df.sparkSession, name)
    for made in _MADE[-1:]:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
