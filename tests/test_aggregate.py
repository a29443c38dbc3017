import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.operators import rollups, sketches, skew
from creditloom.operators.aggregate import (
    Measure,
    aggregate,
    aggregate_by_spec,
    count_category,
    build_measures,
)
from creditloom.operators.ordered import compute_exact_quantiles, running_totals
from tests.support import (
    account_row,
    assert_same_rows,
    enquiry_row,
    collect_rows,
    table,
)

STATISTICS = (
    "sum",
    "mean",
    "median",
    "min",
    "max",
    "count",
    "mode",
    "positive_count",
    "positive_share",
)


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return rows with a third on one hot key, plus duplicates, ties, null keys and an all-null group."""
    rng = random.Random(1)
    keys = ["hot"] * 15 + ["warm"] * 6 + [None, ""] + [f"k{i}" for i in range(22)]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 0.0, rng.randint(-20, 90) / 4]),
            rng.choice(["b", "a", None]),
        )
        for _ in range(900)
    ]
    return rows + [("void", None, None)] * 70 + [("single", 3.0, "z")]


def _reference_aggregates(rows) -> list[tuple]:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    groups.pop(None)

    expected = []
    for key, group_rows in groups.items():
        numbers, labels = (
            [value for value in column if value is not None]
            for column in zip(*group_rows)
        )
        positive_count = sum(number > 0 for number in numbers)
        summary_stats = [
            agg_fn(numbers) if numbers else None
            for agg_fn in (statistics.fmean, statistics.median, min, max)
        ]
        value_mode, label_mode = (
            min(statistics.multimode(values), default=None)
            for values in (numbers, labels)
        )
        positive_share = positive_count / len(group_rows)
        expected.append(
            (
                key,
                float(sum(numbers)),
                *summary_stats,
                len(numbers),
                value_mode,
                positive_count,
                positive_share,
                label_mode,
            )
        )
    return expected


@pytest.mark.parametrize(
    ("max_group_rows", "max_listed"), [(10_000, 500), (60, 500), (15, 2)]
)
def test_aggregates_are_exact_for_any_number_of_hot_keys(
    spark, skewed_rows, configure, many_slices, monkeypatch, max_group_rows, max_listed
):
    configure(skew.MAX_GROUP_ROWS_SETTING, max_group_rows)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    df = table(spark, "key string, value double, label string", skewed_rows)
    result_df = aggregate_by_spec(
        df, "key", {"value": STATISTICS, "label": "mode"}, distinct=True
    )

    assert result_df.columns == [
        "key",
        *(f"value__{name}" for name in STATISTICS),
        "label__mode",
    ]
    assert_same_rows(result_df, _reference_aggregates(set(skewed_rows)))


@pytest.mark.parametrize("max_listed", [500, 1])
def test_split_hot_keys_separates_all_keys_over_the_row_limit(
    spark, skewed_rows, configure, monkeypatch, max_listed
):
    configure(skew.MAX_GROUP_ROWS_SETTING, 60)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    regular_df, hot_df = skew.split_hot_keys(
        table(spark, "key string, value double, label string", skewed_rows), "key"
    )
    assert_same_rows(
        hot_df, [row for row in skewed_rows if row[0] in ("hot", "warm", "void")]
    )
    assert_same_rows(
        regular_df,
        [row for row in skewed_rows if row[0] not in ("hot", "warm", "void", None)],
    )


def test_lookup_join_matches_left_join(spark, skewed_rows, configure):
    configure(skew.MAX_GROUP_ROWS_SETTING, 60)
    df = table(spark, "key string, value double, label string", skewed_rows)
    lookup_df = table(
        spark,
        "key string, found int",
        [("hot", 1), ("k3", 2), ("absent", 3), (None, 4)],
    )
    assert_same_rows(
        skew.lookup_join(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )


def test_lookup_join_distributes_any_number_of_hot_keys_across_partitions(
    spark, configure, many_slices
):
    configure(skew.MAX_GROUP_ROWS_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_keys = skew.MAX_LISTED_KEYS + 100
    df = spark.range(num_keys * 40).selectExpr(f"id % {num_keys} AS key", "id")
    lookup_df = spark.range(num_keys).toDF("key")
    joined_df = skew.lookup_join(df, lookup_df, "key", "inner").withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = collect_rows(
        joined_df.groupBy("key")
        .agg(F.count("*"), F.count_distinct("task") > 1)
        .drop("key")
    )
    assert key_stats == [(40, True)] * num_keys


@pytest.mark.parametrize("max_listed", [1, 500])
def test_find_hot_keys_computes_max_over_all_rows(
    spark, configure, monkeypatch, max_listed
):
    configure(skew.MAX_GROUP_ROWS_SETTING, 1)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    df = table(
        spark,
        "key string, value int",
        [("a", 1)] * 4 + [("b", None)] * 3 + [("c", 5), (None, 9)],
    )
    hot_key_stats = skew.find_hot_keys(df, "key", F.col("value"))
    assert (hot_key_stats.listed, hot_key_stats.largest) == (["a", "b"][:max_listed], 9)


def test_counts_shares_and_approx_medians_avoid_collect_aggregates(spark, capsys):
    accounts_df = table(spark, schemas.ACCOUNTS_SCHEMA, [account_row()])
    enquiries_df = table(spark, schemas.ENQUIRIES_SCHEMA, [enquiry_row()])
    rollups.count_by_category(accounts_df, "credit_type").explain()
    rollups.count_by_category(enquiries_df, "enquiry_type").explain()
    rollups.compute_late_month_share(accounts_df).explain()
    sketches.approx_applicant_medians(accounts_df).explain()
    plans = capsys.readouterr().out
    assert "collect_" not in plans and "partial_percentile_approx" in plans


def test_sums_booleans_and_names_custom_aggregates_after_their_function(spark):
    def span(value):
        return F.max(value) - F.min(value)

    df = table(
        spark,
        "key int, flag boolean, `odd-name` int",
        [(1, True, 3), (1, True, 9), (1, False, None)],
    )
    result_df = aggregate_by_spec(df, "key", {"flag": "sum", "odd-name": span})
    assert result_df.first().asDict() == {"key": 1, "flag__sum": 2, "odd-name__span": 6}


@pytest.mark.parametrize("max_group_rows", [100, 1])
def test_distinct_deduplicates_rows_for_custom_aggregates(
    spark, configure, max_group_rows
):
    def squares(value):
        return F.sum(value * value)

    configure(skew.MAX_GROUP_ROWS_SETTING, max_group_rows)
    df = table(
        spark,
        "key int, value int, note string",
        [(1, 3, "a"), (1, 3, "a"), (1, 3, None), (1, 1, "a")],
    )
    spec = {"value": [squares, "sum"]}
    assert collect_rows(aggregate_by_spec(df, "key", spec, distinct=True)) == [
        (1, 19, 7)
    ]
    assert collect_rows(
        aggregate_by_spec(df, "key", {"value": [squares, "median"]})
    ) == [(1, 28, 3.0)]


@pytest.mark.parametrize("max_group_rows", [100, 1])
def test_aggregates_decimals_dates_and_categories_with_special_characters(
    spark, configure, max_group_rows
):
    configure(skew.MAX_GROUP_ROWS_SETTING, max_group_rows)
    special_category = "it's \\ {x} ${y} é"
    rows = [
        (1, Decimal("99.99"), date(2020, 1, day), special_category if day > 1 else "")
        for day in (1, 2, 2)
    ]
    measures = [
        *build_measures({"price": ["sum", "max"], "day": ["min", "mode"]}),
        *(
            Measure("kind", count_category(category), f"kind_{i}")
            for i, category in enumerate([special_category, "", "absent"])
        ),
    ]
    result_df = aggregate(
        table(spark, "key int, price decimal(4, 2), day date, kind string", rows),
        "key",
        measures,
    )
    assert collect_rows(result_df) == [
        (
            1,
            Decimal("299.97"),
            Decimal("99.99"),
            date(2020, 1, 1),
            date(2020, 1, 2),
            2,
            1,
            0,
        )
    ]


def test_summarise_by_key_matches_direct_aggregation_with_hot_keys(
    spark, skewed_rows, configure
):
    def summarise(input_df):
        return input_df.distinct().groupBy("key", "label").sum("value")

    configure(skew.MAX_GROUP_ROWS_SETTING, 60)
    df = table(spark, "key string, value double, label string", skewed_rows)
    assert_same_rows(
        skew.summarise_by_key(df, "key", summarise),
        summarise(df.filter("key IS NOT NULL")),
    )


def test_error_messages_name_invalid_arguments(spark):
    df = table(spark, "key int, value int", [])
    with pytest.raises(ValueError, match="borrower"):
        aggregate_by_spec(df, "borrower", {"value": "sum"})
    with pytest.raises(ValueError, match="amount, rate"):
        aggregate_by_spec(df, "key", {"amount": "median", "rate": "sum"})
    with pytest.raises(ValueError, match="average"):
        aggregate_by_spec(df, "key", {"value": "average"})
    with pytest.raises(TypeError, match="list"):
        aggregate_by_spec([], "key", {"value": "sum"})


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    weights = [i * 7 % 11 for i in range(300)]
    df = table(spark, "place int, weight long", enumerate(weights))
    reversed_weights = weights[::-1]
    assert_same_rows(
        running_totals(df, [F.desc("place")], ["weight"]).select(
            "place", "weight_before", "weight_total"
        ),
        zip(
            range(299, -1, -1),
            accumulate(reversed_weights, initial=0),
            [sum(weights)] * 300,
        ),
    )


def test_running_totals_balance_skewed_groups_across_partitions(spark, many_slices):
    df = spark.range(8000).selectExpr(
        "id", "IF(id < 7000, 0, id div 10) AS team", "1 AS weight"
    )
    totals_df = running_totals(df, ["id"], ["weight"], by=["team"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_rows(
        totals_df.select("id", "weight_before", "weight_total", "task")
    )

    expected = [(n, n, 7000) if n < 7000 else (n, n % 10, 10) for n in range(8000)]
    assert sorted(row[:3] for row in actual) == expected
    partition_sizes = Counter(row[3] for row in actual)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1500


def test_quantiles_match_numpy(spark, skewed_rows, many_slices):
    quantiles = {"least": 0, "q1": 0.25, "median": 0.5, "p93": 0.93, "most": 1}
    groups = defaultdict(list)
    for key, value, _ in skewed_rows:
        if key is not None and value is not None:
            groups[key].append(value)

    df = table(spark, "key string, x double, label string", skewed_rows).filter(
        "key IS NOT NULL"
    )
    assert_same_rows(
        compute_exact_quantiles(df, F.col("x"), quantiles, by=["key"]),
        [
            (key, *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in groups.items()
        ],
    )
    assert collect_rows(
        compute_exact_quantiles(df.filter("x IS NULL"), F.col("x"), {"median": 0.5})
    ) == [(None,)]
