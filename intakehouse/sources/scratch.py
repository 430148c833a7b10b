"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Results written there survive the loss of any executor. They last until the application ends, or
until the enclosing ``scratch_scope`` does.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from intakehouse.sources.files import Folder, TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="intakehouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder in shared scratch space."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), "intakehouse")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute the DataFrame once and return it with truncated lineage, in ``spark`` if given.

    A Parquet copy is preferred to ``checkpoint()`` because later reads get column pruning and
    Spark knows the actual size when deciding whether to broadcast.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark).uri}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
