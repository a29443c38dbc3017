"""Synthetic loan data for tests, in which most late payers default. Includes edge-case rows."""

import csv
import io
import random
from pathlib import Path

from creditloom import schemas
from creditloom.sources.deliveries import FILE_TABLES
from tests.support import (
    account_row,
    enquiry_row,
    file_row,
    json_body,
    write_stored_table,
)

_RNG = random.Random(5)
IS_LATE = {f"U{i}": _RNG.random() < 0.3 for i in range(300)}

APPLICATIONS = [
    (uid, "Cash loans", int(is_late != (_RNG.random() < 0.1)))
    for uid, is_late in IS_LATE.items()
]
APPLICATIONS += [
    ("U0", "Revolving loans", None),
    ("no history", "Cash loans", 0),
    (None, None, 1),
]
LABELLED_APPLICATIONS = [row for row in APPLICATIONS if row[0] and row[2] is not None]

ACCOUNTS = [
    account_row(uid, history="000030" if is_late else "000000")
    for uid, is_late in IS_LATE.items()
]
ACCOUNTS += [account_row("U1", history="N/A"), account_row(None)]
ENQUIRIES = [enquiry_row(uid) for uid in IS_LATE] + [
    enquiry_row("U2", day="2030-01-01")
]


def _csv_body(rows: list[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("uid", "NAME_CONTRACT_TYPE", "TARGET"), *rows])
    return buffer.getvalue()


FILE_BODIES = (
    _csv_body(APPLICATIONS),
    json_body(schemas.ACCOUNT_COLUMNS, *ACCOUNTS),
    json_body(schemas.ENQUIRY_COLUMNS, *ENQUIRIES),
)


def write_tables(output_dir: Path) -> str:
    """Write the tables with every row duplicated, and the raw files once for training and once for scoring."""
    for name, rows in {
        "flags": APPLICATIONS,
        "accounts": ACCOUNTS,
        "enquiries": ENQUIRIES,
    }.items():
        write_stored_table(output_dir / f"{name}.parquet", name, rows * 2)
    for name, body in zip(FILE_TABLES, FILE_BODIES):
        write_stored_table(
            output_dir / f"{name}.parquet",
            name,
            [file_row(1, body), file_row(2, body, data_set="test")],
        )
    return str(output_dir)
