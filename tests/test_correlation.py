from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.functions.amounts import comparable
from creditloom.operators import correlation
from tests.support import assert_same_rows, make_model_matrix, collect_rows


@pytest.mark.parametrize("blocks_per_range", [100, 2])
def test_rank_correlation_is_exact_across_ranges_without_exploding_values(
    spark, monkeypatch, blocks_per_range
):
    rng = np.random.default_rng(3)
    scratch_dfs = []
    original_scratch_table = correlation.scratch_table
    steps = rng.integers(-40, 40, 300)
    edge_values = rng.choice(
        [0.0, -0.0, 1e-7, 1e300, -1e305, np.inf, 6e8 + 5e-7, 6e8 + 1e-6], 300
    )
    values = np.column_stack(
        [
            steps / 2e6,
            1 + steps / 2e6,
            steps + rng.normal(size=300),
            steps > 9,
            edge_values,
        ]
    )
    matrix_df = make_model_matrix(spark, values, steps > 0).repartition(3)
    rounded = [
        row
        for (row,) in collect_rows(
            matrix_df.select(F.transform("features", comparable))
        )
    ]
    expected = pd.DataFrame(rounded, columns=list("abcde")).rank().corr()

    monkeypatch.setattr(correlation, "_BLOCKS_PER_RANGE", blocks_per_range)
    monkeypatch.setattr(
        correlation,
        "scratch_table",
        lambda *args: scratch_dfs.append(original_scratch_table(*args))
        or scratch_dfs[-1],
    )
    result_df = correlation.correlated_features(
        matrix_df, list("abcde"), 0, block_rows=60
    )
    assert_same_rows(
        result_df, [(a, b, expected[a][b]) for a, b in combinations("abcde", 2)]
    )
    assert max(df.count() for df in scratch_dfs) < len(values) / 2
