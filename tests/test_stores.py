import math
from pathlib import Path

import pytest
from creditloom.operators.skew import MAX_GROUP_ROWS_SETTING, build_key_prefilter
from tests.support import table

# File indices applied by each run: all at once, newest first, and oldest first with replays.
BATCH_SCHEDULES = [[[0, 1, 2]], [[2], [1, 0]], [[0], [1], [0, 1, 2]]]


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "id")
    matched_ids = [
        row.id
        for row in build_key_prefilter(df.filter("id % 4 = 0"), "key")(df).collect()
    ]
    assert set(matched_ids) >= set(range(0, 20_000, 4)) and len(matched_ids) < 5_050
