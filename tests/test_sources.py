import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.sources.deliveries import Delivery, read_file_table
from creditloom.sources.files import read_files
from creditloom.sources.filesystem import read_text, write_text
from creditloom.sources.json_files import (
    audit_json_files,
    profile_fields,
    ingest_json_files,
)
from creditloom.sources.scratch import create_scoped_temp_dir, shared_folder
from creditloom.sources.sinks import write_predictions
from creditloom.sources.tables import read_table
from creditloom.sources.versions import (
    resolve_current_version,
    new_version,
    iter_versions_newest_first,
)
from creditloom.validation import RejectedInputError
from tests.support import (
    assert_same_rows,
    collect_by_key,
    file_row,
    make_files_df,
    collect_rows,
    table,
    write_stored_table,
)

# All file bodies in this module, including the corrupted ones, are synthetic test data.
JSON_CASES_BY_STATUS = {
    "ok": [
        "[]",
        "[[], []]",
        ' [[{"+INF": NaN, "\\"-INF": -Infinity}], [], [{}, {"a": 1, "a": [2]}]]\n',
    ],
    "wrong_shape": [
        '{"a": 1}',
        '[{"a": 1}]',
        "[[{}], null]",
        "[[null]]",
        "[[{}], [1]]",
        "[[[]]]",
        "null",
        '"x"',
    ],
    "malformed": [
        "",
        "Service unavailable",
        '[[{"uid": "a"}',
        "[[{}]] x",
        "[[{}]][]",
        "[[{}]]]",
        "[[{},]]",
        "[[{'uid': 'a'}]]",
        '[[{"uid": tru, "b": 1}]]',
        '[[{}]], "more": []',
        '[[{}]], "document": []',
        "[[{}]]}}",
        '[[1], {"a": }]',
        '[[{"a": +INF}]]',
        '[[{"\\"": -INF}]]',
        '[[{"a": +Infinity}]]',
    ],
    "unreadable": [None],
}


def test_audit_assigns_a_status_to_every_json_file(spark):
    statuses, bodies = zip(
        *(
            (status, body)
            for status, bodies in JSON_CASES_BY_STATUS.items()
            for body in bodies
        )
    )
    files = make_files_df(spark, bodies)

    audit = collect_by_key(audit_json_files(files), "file_id")
    assert {body: audit[file_id].status for file_id, body in enumerate(bodies)} == dict(
        zip(bodies, statuses)
    )
    counts = [
        (audit[file_id].inner_lists, audit[file_id].empty_lists, audit[file_id].records)
        for file_id in range(4)
    ]
    assert counts == [(0, 0, 0), (2, 2, 0), (3, 1, 3), (None, None, None)]

    ingested = ingest_json_files(files, schemas.ENQUIRIES_SCHEMA)
    assert_same_rows(
        ingested.rejected_files,
        [pair for pair in enumerate(statuses) if pair[1] != "ok"],
    )
    assert collect_rows(ingested.records.select("file_id")) == [(2,)] * 3
    with pytest.raises(
        RejectedInputError, match="16 malformed, 1 unreadable, 8 wrong_shape"
    ):
        ingest_json_files(files, schemas.ENQUIRIES_SCHEMA, strict=True)


def test_json_fields_are_matched_by_exact_name(spark):
    body = r"""[[
        {"enquiry_amt": 5, "extra": {"uid": "x"}, "uid": " \u00e9 ", "enquiry_date": ""},
        {"UID": "x", "enquiry_amt": NaN, "enquiry_type": "007"},
        {"uid": "b", "enquiry_amt": 1e999},
        {"uid": "c", "enquiry_amt": [1]},
        {"uid": "d", "enquiry_amt": 0.1234567890123457}
    ]]"""
    records = ingest_json_files(
        make_files_df(spark, [body]), schemas.ENQUIRIES_SCHEMA, strict=True
    ).records
    assert collect_rows(records.select(*schemas.ENQUIRY_COLUMNS)) == [
        (" é ", None, 5.0, ""),
        (None, "007", None, None),
        ("b", None, None, None),
        ("c", None, None, None),
        ("d", None, 0.1234567890123457, None),
    ]


def test_profile_fields(spark):
    files = make_files_df(
        spark,
        ['[[{"a": null, "a": 1, "x": 1}, {}]]', '[[{"a": 1}]]', "[[]]", '[{"y": 1}]'],
    )
    assert_same_rows(
        profile_fields(files, ["a", "b"]),
        [("a", True, 2, 1, 2, 0), ("b", True, 0, 3, 0, 2), ("x", False, 1, 2, 1, 1)],
    )
    assert_same_rows(
        profile_fields(make_files_df(spark, []), ["a"]), [("a", True, 0, 0, 0, 0)]
    )


def test_batch_is_ready_as_soon_as_every_file_type_has_records(spark):
    applications = "uid,NAME_CONTRACT_TYPE\na,b"
    records = "[[{}]]"
    delivery = Delivery(
        table(
            spark,
            schemas.FILES_SCHEMA,
            [
                file_row(1, applications, day=2),
                file_row(2, applications, day=9, batch=2),
            ],
        ),
        table(
            spark,
            schemas.FILES_SCHEMA,
            [
                file_row(1, "[[]]"),
                file_row(2, records, day=5),
                file_row(3, records, day=8),
            ],
        ),
        table(
            spark,
            schemas.FILES_SCHEMA,
            [file_row(1, records, day=3), file_row(2, None, batch=2)],
        ),
    )
    assert_same_rows(
        delivery.batch_completeness().selectExpr(
            "* EXCEPT (ready_at)", "day(ready_at)"
        ),
        [(1, 5, 1, 2, 1, True, 5), (2, 2, 1, 0, 0, False, None)],
    )


def test_read_files_includes_empty_and_undecodable_files(spark, tmp_path):
    text = '[[{"uid": "é"}]]'
    contents = {
        "good one.json": text.encode(),
        "zero bytes.json": b"",
        "latin.json": text.encode("latin-1"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    audit = audit_json_files(read_files(spark, str(tmp_path))).collect()
    assert sorted(
        (row.file_id.rpartition("/")[2][:4], row.status) for row in audit
    ) == [
        ("good", "ok"),
        ("lati", "unreadable"),
        ("zero", "malformed"),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, str(tmp_path / "absent.json"))


def test_single_row_group_is_repartitioned_to_default_parallelism(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", 1)
    rows = [file_row(file_id, "[]") for file_id in range(5000)]
    write_stored_table(tmp_path / "account_files.parquet", "account_files", rows)
    partition_ids = (
        read_file_table(spark, str(tmp_path), "account_files")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() == spark.sparkContext.defaultParallelism


def test_read_table_rejects_missing_columns(spark, tmp_path):
    table(spark, "uid string, target int", [("a", 1)]).write.parquet(
        str(tmp_path / "flags.parquet")
    )
    with pytest.raises(ValueError, match="name_contract_type"):
        read_table(spark, str(tmp_path), "flags")


def test_write_predictions_preserves_edge_case_uids(spark, tmp_path):
    uids = [" padded ", 'a,"b"', None]
    write_predictions(
        table(spark, schemas.SCORES_SCHEMA, [(uid, "x", 0.75, 0.25) for uid in uids]),
        str(tmp_path / "out"),
    )
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in (tmp_path / "out").glob("*.csv")
    ]
    assert all(part[0] == ["0 Probability", "1 Probability", "uids"] for part in parts)
    assert_same_rows(
        [line for part in parts for line in part[1:]],
        [("0.75", "0.25", uid or "") for uid in uids],
    )


def test_interrupted_run_does_not_publish_a_version(spark, tmp_path):
    root = str(tmp_path / "not" / "yet" / "there")

    def write_version(text: str, interrupt: bool = False) -> str:
        with new_version(spark, root) as version_dir:
            write_text(spark, f"{version_dir}/result", text)
            if interrupt:
                raise InterruptedError
        return version_dir

    with pytest.raises(InterruptedError):
        write_version("half", interrupt=True)
    with pytest.raises(FileNotFoundError):
        resolve_current_version(spark, root)
    first_version = write_version("première")
    with pytest.raises(InterruptedError):
        write_version("half", interrupt=True)
    assert list(iter_versions_newest_first(spark, root)) == [first_version]
    assert (
        read_text(spark, f"{resolve_current_version(spark, root)}/result") == "première"
    )

    second_version = write_version("second")
    assert (
        resolve_current_version(spark, root),
        resolve_current_version(spark, first_version),
    ) == (second_version, first_version)


def test_temp_dir_is_created_under_the_checkpoint_dir(spark):
    temp_dir = create_scoped_temp_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(temp_dir).parent == Path(checkpoint_dir)


def test_shared_folder_requires_a_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
