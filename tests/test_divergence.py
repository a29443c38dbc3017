from collections import Counter

from creditloom.operators.divergence import compute_partial_counts
from tests.support import collect_rows, table


def test_partial_counts_aggregate_within_partition_and_distinguish_null_from_nan(spark):
    edge_values = [None, float("nan"), 0.0, float("inf"), -2.5]
    rows = [(i % 3 == 0, [float(i % 4), edge_values[i % 5], None]) for i in range(600)]
    partial_counts = collect_rows(
        compute_partial_counts(
            table(spark, "is_base boolean, features array<double>", rows).coalesce(1)
        )
    )
    expected = Counter(
        (index, str(value), is_base)
        for is_base, values in rows
        for index, value in enumerate(values)
    )
    actual = {
        (index, str(value), is_base): count
        for index, value, *counts in partial_counts
        for is_base, count in zip((True, False), counts)
    }
    assert actual == expected and len(partial_counts) == 10
