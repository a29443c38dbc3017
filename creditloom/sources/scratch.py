"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is held only on an executor, so a lost executor costs recomputation and never a result.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.filesystem import resolve_hadoop_path
from creditloom.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. In local mode, create one in the warehouse if none is configured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_temp_dir(
                spark, spark.conf.get("spark.sql.warehouse.dir"), "scratch"
            )
        )
    return configured_dir or sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories and tables created in a block or decorated function when it exits.

    Any data needed afterwards must be written elsewhere first. Scopes may be nested.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def create_scoped_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a shared temp directory, deleted when its ``scratch_scope`` exits or otherwise at application exit."""
    temp_dir = create_app_temp_dir(spark, label)
    if stack := _cleanup_stack.get():
        filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        stack.callback(filesystem.cancelDeleteOnExit, hadoop_path)
        stack.callback(filesystem.delete, hadoop_path, True)
    return temp_dir


def create_app_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a shared temp directory that is kept until the application exits, regardless of scope."""
    return _create_temp_dir(spark, shared_folder(spark), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table so that downstream reads benefit from column pruning."""
    return write_table(df, f"{create_scoped_temp_dir(df.sparkSession, label)}/rows")


def _create_temp_dir(spark: SparkSession, parent_dir: str, label: str) -> str:
    temp_dir = f"{parent_dir.rstrip('/')}/creditloom-{label}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return temp_dir
