"""Splitting a file into records must give the same result as reading it whole. All test files are synthetic."""

import gzip
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.sources.deliveries import Delivery
from creditloom.sources.json_files import parse_json_files
from creditloom.sources.large_files import MAX_WHOLE_BYTES_SETTING, read_json_files
from tests.support import assert_same_rows, enquiry_row, collect_rows

RECORDS = [
    dict(zip(schemas.ENQUIRY_COLUMNS, enquiry_row(f'é{{["{number}', amount=number)))
    for number in range(60)
]
JSON_DOCUMENT = json.dumps(
    [[], RECORDS[:40], [], [], [{}], RECORDS[40:], []], ensure_ascii=False
)
CSV_LINES = "".join(f'{number % 2},"a, ""b""",é{number}\r\n' for number in range(300))

SPLITTABLE_JSON = [
    JSON_DOCUMENT,
    " " + json.dumps([RECORDS], indent=2) + "\n",
    JSON_DOCUMENT[:-30],
    JSON_DOCUMENT[: JSON_DOCUMENT.rindex("}")],
    JSON_DOCUMENT + " x",
    JSON_DOCUMENT[:-1] + ", null]",
]
UNSPLITTABLE_JSON = [
    "",
    "[]",
    JSON_DOCUMENT + JSON_DOCUMENT,
    JSON_DOCUMENT + "}",
    JSON_DOCUMENT.replace("{}", '{"uid": "}"}'),
    JSON_DOCUMENT.replace("{}", '{"uid": "},{", "more": {"a": 1}}'),
    JSON_DOCUMENT.replace("[{}]", "null"),
    JSON_DOCUMENT.replace("[{}]", "[{} [[{}]"),
    JSON_DOCUMENT[JSON_DOCUMENT.index("}") + 1 :],
    "\N{BYTE ORDER MARK}" + JSON_DOCUMENT,
    json.dumps(RECORDS),
    "[" + "[], " * 50 + "[]]",
    JSON_DOCUMENT.replace("{}", '"{}"'),
    JSON_DOCUMENT.replace(
        "{}",
        r'{"a": {}, "uid": "\ud83d\ude00", "enquiry_type": [1.50], "enquiry_amt": NaN}',
    ),
]
SPLITTABLE_CSV = [
    "\N{BYTE ORDER MARK}\r\n\nTARGET,NAME_CONTRACT_TYPE,uid\r\n"
    + CSV_LINES
    + '\n1,5" loan\nlone\rreturn\n""\n,\r',
    ("uid,NAME_CONTRACT_TYPE\n" + CSV_LINES) * 2,
    CSV_LINES,
]
UNSPLITTABLE_CSV = [
    "",
    "\n" * 200,
    "uid,NAME_CONTRACT_TYPE\na,b",
    "uid,NAME_CONTRACT_TYPE\n" + CSV_LINES + 'a,"two\nlines"\n' + CSV_LINES,
    '\N{BYTE ORDER MARK}"uid",NAME_CONTRACT_TYPE\r\n'
    + '"a\r\n\n",\\b \r\n#, "c"\r\n"\\""",\0\n' * 99,
    "uid,NAME_CONTRACT_TYPE\n" + CSV_LINES + 'a,"never closed\nb,c\n',
    'uid,"a long\nheader",NAME_CONTRACT_TYPE\n' + CSV_LINES,
]


@pytest.fixture(autouse=True)
def tiny_splits(configure) -> None:
    configure(MAX_WHOLE_BYTES_SETTING, 100)
    configure("spark.sql.files.maxPartitionBytes", 2000)


def _write_files(directory, contents) -> str:
    for index, content in enumerate(contents):
        (directory / f"file {index}.txt").write_bytes(content)
    return str(directory)


def test_nested_json_is_parsed_in_parallel_and_errors_include_file_name(
    spark, tmp_path, configure, many_slices
):
    nested_json = json.dumps(
        [[{**record, "more": {"text": "}]"}} for record in RECORDS * 100]]
    )
    parsed_df = parse_json_files(
        read_json_files(spark, _write_files(tmp_path, [nested_json.encode()])),
        schemas.ENQUIRIES_SCHEMA,
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            parsed_df.filter("is_record").groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000

    configure("spark.sql.sources.binaryFile.maxLength", len(nested_json) - 1)
    assert parsed_df.count() == 6000
    malformed_df = read_json_files(
        spark, _write_files(tmp_path, [nested_json.replace(":", ";", 1).encode()])
    )
    with pytest.raises(Py4JJavaError, match="file%200.txt"):
        parse_json_files(malformed_df, schemas.ENQUIRIES_SCHEMA).count()


@pytest.mark.parametrize("limit", [100, 10**6])
def test_audit_has_one_row_per_file_regardless_of_size_limit(
    spark, tmp_path, configure, limit
):
    configure(MAX_WHOLE_BYTES_SETTING, limit)
    _write_files(
        tmp_path,
        map(str.encode, [SPLITTABLE_CSV[1], JSON_DOCUMENT, JSON_DOCUMENT[:-30]]),
    )
    delivery = Delivery.from_files(
        spark, *(f"{tmp_path}/file {index}.txt" for index in range(3))
    )
    expected = [
        ("flag_files", "ok", 601),
        ("account_files", "ok", 61),
        ("enquiry_files", "malformed", None),
    ]
    assert_same_rows(delivery.audit().drop("file_id"), expected)
