import math
import os
from datetime import date
from pathlib import Path

from creditloom import schemas
from creditloom.streaming import ingest, rollups, runtime
from tests.support import (
    AS_OF,
    StreamingTableSource,
    account_row,
    assert_same_rows,
    enquiry_row,
    file_row,
    json_body,
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_account_ingest_resumes_without_losing_or_duplicating_rows(spark, tmp_path):
    source = StreamingTableSource(spark, tmp_path, "account_files")
    output_dir = tmp_path / "out"
    valid_row = account_row(amount=None)
    invalid_row = account_row(history="N/A")
    null_row = (None,) * 7

    def run_stream() -> None:
        ingest.ingest_accounts(source.stream(), str(output_dir)).awaitTermination()

    # The error message and the truncated document are synthetic test data.
    source.deliver(
        [
            file_row(
                1, json_body(schemas.ACCOUNT_COLUMNS, valid_row, invalid_row, null_row)
            ),
            file_row(2, "Timed out"),
        ]
    )
    run_stream()
    body_with_duplicates = json_body(
        schemas.ACCOUNT_COLUMNS,
        account_row(amount=math.nan),
        invalid_row,
        account_row(""),
    )
    source.deliver(
        [
            file_row(3, body_with_duplicates, day=30),
            file_row(4, "[[{"),
            file_row(5, None),
        ]
    )
    run_stream()
    delete_last_commit(output_dir)
    run_stream()

    def read_output(outcome: str, *columns: str):
        return ingest.read_ingested(spark, str(output_dir), outcome).select(
            *columns, "reason"
        )

    assert_same_rows(
        read_output(ingest.ACCEPTED, *schemas.ACCOUNT_COLUMNS),
        [(*valid_row, None), (*account_row(""), None)],
    )
    assert_same_rows(
        read_output(ingest.REJECTED_RECORD, *schemas.ACCOUNT_COLUMNS),
        [(*invalid_row, "bad_history"), (*null_row, "null_history")],
    )
    assert_same_rows(
        read_output(ingest.REJECTED_FILE, "file_id"),
        [("2", "malformed"), ("4", "malformed"), ("5", "unreadable")],
    )


def test_payment_summary_deduplicates_accounts_across_restarts(spark, tmp_path):
    source = StreamingTableSource(spark, tmp_path, "accounts")
    output_dir = tmp_path / "out"
    original_conf = spark.conf.getAll

    def run_stream() -> None:
        rollups.track_payments(source.stream(), str(output_dir)).awaitTermination()

    source.deliver(
        [
            account_row("A", history="030000"),
            account_row("B", history=""),
            account_row(None),
            account_row("C", history=None),
        ]
    )
    run_stream()
    source.deliver(
        [account_row("A", history="030000"), account_row("A", history="000000000060")]
    )
    run_stream()
    delete_last_commit(output_dir)
    run_stream()

    assert_same_rows(
        rollups.get_payment_summary_table(spark, str(output_dir)).read(),
        [("A", 2, 60, 60, 2, 6, 0, 0.375), ("B", 1, 0, 0, 0, 1, 1, 0.0)],
    )
    assert spark.conf.getAll == original_conf


def test_late_arriving_enquiry_updates_monthly_demand(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "BATCHES_PER_COMPACTION", 2)
    source = StreamingTableSource(spark, tmp_path, "enquiries")
    output_dir = str(tmp_path / "out")
    ignored_rows = [
        enquiry_row(day="2021-01-02"),
        enquiry_row(day=""),
        enquiry_row(day="unknown"),
        enquiry_row(kind=None),
    ]
    source.deliver(
        [
            enquiry_row(day="2015-03-02"),
            enquiry_row(day="2021-01-01", amount=None),
            *ignored_rows,
        ]
    )
    source.deliver(
        [
            enquiry_row(day="2015-03-02"),
            enquiry_row(None, day="2015-03-07T10:00", amount=5.0),
        ]
    )

    rollups.track_monthly_demand(source.stream(), output_dir, AS_OF).awaitTermination()

    # Backdate this file's modification time to years before the files already processed.
    os.utime(
        source.deliver([enquiry_row("late", day="2015-03-31", amount=None)] * 3),
        (10**9, 10**9),
    )
    query = rollups.track_monthly_demand(source.stream(), output_dir, AS_OF)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_same_rows(
        rollups.get_monthly_demand_table(spark, output_dir).read(),
        [
            (date(2015, 3, 1), "Cash loans", 3, 1, 105.0),
            (date(2021, 1, 1), "Cash loans", 1, 0, 0.0),
        ],
    )
