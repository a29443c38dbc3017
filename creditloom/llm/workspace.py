"""Session utilities for this package's operators: shipping code to executors and managing scratch storage."""

import io
import itertools
import zipfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.filesystem import resolve_hadoop_path
from creditloom.sources.scratch import (
    create_app_temp_dir,
    create_scoped_temp_dir,
    scratch_table,
)
from creditloom.sources.sinks import write_table

# A task needs about 40x its input text in memory, so Arrow batches are kept well below Spark's 64 MiB default.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE_NAME = "creditloom-modules.zip"

# Operators may run in multiple threads that share a session's configuration and files.
_session_lock = Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this library to the executors once, and limit the Arrow batch size unless it is already configured."""
    with _session_lock:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory until its scratch scope or the application ends."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch_table(df, label)


class Workspace:
    """A temporary directory in shared scratch storage for an operator's intermediate tables, deleted on exit.

    Storing a table truncates the lineage, so losing an executor recomputes at most part of one step.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = create_scoped_temp_dir(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, path = resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the workspace and return a DataFrame that reads it back."""
        with _shuffle_cleanup_enabled(self._spark):
            return write_table(df, f"{self._folder}/{next(self._numbers)}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for a write. The last concurrent write to finish restores the previous setting."""
    with _session_lock:
        _active_write_counts[spark] += 1
        _previous_cleanup_settings.setdefault(
            spark, spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _session_lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files("creditloom"), "creditloom"):
            archive.writestr(name, source)
    filesystem, path = resolve_hadoop_path(
        spark, f"{create_app_temp_dir(spark, 'modules')}/{_ARCHIVE_NAME}"
    )
    stream = filesystem.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return filesystem.makeQualified(path).toString()


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
