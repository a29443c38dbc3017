"""Shared test data builders and assertion helpers."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom import schemas
from creditloom.sources.tables import read_table_stream

AS_OF = date(2021, 1, 1)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(schema, rows), schema)


def _to_arrow(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_stored_table(path: Path, name: str, rows: Iterable[Sequence]) -> Path:
    pq.write_table(_to_arrow(schemas.TABLE_SCHEMAS[name], rows), path)
    return path


def make_model_matrix(
    spark: SparkSession, feature_rows: Iterable[Iterable[float]], targets: Iterable[int]
) -> DataFrame:
    """Build a model matrix from feature rows and targets, converting NaN to null."""
    arrays = (
        [None if math.isnan(value) else float(value) for value in row]
        for row in feature_rows
    )
    rows = [
        (f"U{i}", None, int(target), array)
        for i, (array, target) in enumerate(zip(arrays, targets))
    ]
    return table(
        spark, f"{schemas.APPLICATIONS_SCHEMA.toDDL()}, features array<double>", rows
    )


class StreamingTableSource:
    """A Parquet streaming source that adds one file per `deliver` call and reads one file per micro-batch."""

    def __init__(self, spark: SparkSession, data_dir: Path, name: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = data_dir / f"{name}.parquet"
        self.folder.mkdir()

    def deliver(self, rows: Iterable[Sequence]) -> Path:
        path = self.folder / f"part-{len(list(self.folder.iterdir()))}.parquet"
        return write_stored_table(
            self.folder.parent / path.name, self.name, rows
        ).rename(path)

    def stream(self) -> DataFrame:
        return read_table_stream(
            self.spark, str(self.folder.parent), self.name, files_per_batch=1
        )


def account_row(
    uid="A",
    kind="Car loan",
    amount=100.0,
    overdue=0.0,
    opened="2020-03-02",
    closed=None,
    history="000",
):
    return (uid, kind, amount, overdue, opened, closed, history)


def enquiry_row(uid="A", kind="Cash loans", amount=100.0, day="2020-07-03"):
    return (uid, kind, amount, day)


def json_body(columns: Sequence[str], *rows: Sequence) -> str:
    return json.dumps([[dict(zip(columns, row))] for row in rows])


def file_row(
    file_id: int,
    body: str | None,
    day: int = 1,
    batch: int = 1,
    data_set: str = "train",
):
    return (file_id, batch, data_set, datetime(2021, 1, day), body)


def make_files_df(spark: SparkSession, bodies: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        schemas.FILES_SCHEMA,
        [file_row(file_id, body) for file_id, body in enumerate(bodies)],
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_by_key(df: DataFrame, key: str = "uid") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


@contextmanager
def tasks_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage of the block's jobs, in stage order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numTasks for info in map(tracker.getStageInfo, sorted(stage_ids)) if info
    ]


def pairwise_auc(scores: Iterable[float], targets: Iterable[int]) -> float:
    """Compute ROC AUC by brute force over all positive (defaulted) and negative (repaid) pairs."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    return float(
        np.mean(
            np.sign(np.subtract.outer(scores[targets == 1], scores[targets == 0])) + 1
        )
        / 2
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the stored tables registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        (position, round(value, 4))
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
