"""Atomic, versioned outputs.

Every run writes to a new numbered directory (``v000001``, ``v000002``, ...) under its output path and
writes a completion marker last. Readers only see completed versions, so a failed run does not affect
them, and a rerun never has to overwrite or rename anything. Only one writer per path is supported at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from posixpath import basename

from pyspark.sql import SparkSession

from creditloom.sources import filesystem

_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")
_STARTED_MARKER = "_STARTED"
_COMPLETE_MARKER = "_COMPLETE"
_VALUE_FILE = "value.json"


@contextmanager
def new_version(
    spark: SparkSession, root: str, after: str | None = None
) -> Iterator[str]:
    """Yield a new version directory under ``root`` and publish it if the block exits without an error.

    When writing many versions, pass the previous version's path as ``after`` to avoid listing all earlier ones.
    """
    last_version = (
        int(_VERSION_PATTERN.fullmatch(basename(after))[1])
        if after
        else max(_numbers(spark, root), default=0)
    )
    candidate_dirs = (_folder(root, version) for version in count(last_version + 1))
    version_dir = next(
        candidate
        for candidate in candidate_dirs
        if not filesystem.exists(spark, candidate)
    )
    filesystem.write_text(spark, f"{version_dir}/{_STARTED_MARKER}", "")
    yield version_dir
    filesystem.write_text(spark, f"{version_dir}/{_COMPLETE_MARKER}", "")


def iter_versions_newest_first(spark: SparkSession, root: str) -> Iterator[str]:
    """Iterate over the published version directories under ``root``, newest first."""
    version_dirs = (
        _folder(root, version)
        for version in sorted(_numbers(spark, root), reverse=True)
    )
    return (
        version_dir for version_dir in version_dirs if _is_complete(spark, version_dir)
    )


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest published version under ``path``, or ``path`` itself if it is a published version."""
    version_dir = (
        path
        if _is_complete(spark, path)
        else next(iter_versions_newest_first(spark, path), None)
    )
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been published under {path}")
    return version_dir


def load_or_compute(
    spark: SparkSession, root: str, compute: Callable[[], object]
) -> object:
    """Load the JSON value published under ``root``, or compute and publish it if none exists."""
    if latest_dir := next(iter_versions_newest_first(spark, root), None):
        return json.loads(filesystem.read_text(spark, f"{latest_dir}/{_VALUE_FILE}"))
    value = compute()
    with new_version(spark, root) as version_dir:
        filesystem.write_json(spark, f"{version_dir}/{_VALUE_FILE}", value)
    return value


def _numbers(spark: SparkSession, root: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, filesystem.list_names(spark, root))
    return [int(match[1]) for match in matches if match]


def _folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def _is_complete(spark: SparkSession, version_dir: str) -> bool:
    return filesystem.exists(spark, f"{version_dir}/{_COMPLETE_MARKER}")
