import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from creditloom import schemas
from creditloom.operators import cleaning, profiling, sketches
from creditloom.operators.dedup import count_duplicates
from creditloom.operators.skew import MAX_GROUP_ROWS_SETTING
from creditloom.plans.features import queries as feature_queries
from creditloom.plans.quality import queries
from creditloom.plans.statements import load_statement
from tests.support import (
    AS_OF,
    account_row,
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    collect_rows,
    table,
)


def test_duplicates_are_counted_after_nulling_non_finite_amounts(spark):
    rows = [
        ("a", math.nan),
        ("a", math.inf),
        ("a", None),
        ("a", 0.0),
        ("a", -0.0),
        ("a ", 0.0),
        ("", 0.0),
        (None, 0.0),
    ]
    assert_same_rows(
        count_duplicates(table(spark, "uid string, amount double", rows)),
        [("a", None, 3), ("a", 0.0, 2), ("a ", 0.0, 1), ("", 0.0, 1), (None, 0.0, 1)],
    )


def test_iqr_filter_is_applied_to_columns_sequentially(spark):
    rows = [(1.0, 1), (2.0, 1), (3.0, 1), (4.0, 9), (None, 1), (100.0, 50)]
    df = table(spark, "a double, b int", rows)
    assert_same_rows(
        cleaning.filter_iqr_outliers(df, ["a", "b"]),
        [(1.0, 1), (2.0, 1), (3.0, 1), (None, 1)],
    )
    assert_same_rows(
        cleaning.filter_iqr_outliers(df.where("a IS NULL"), ["a"]), [(None, 1)]
    )


def test_only_closed_overdue_loans_without_late_payments_are_contradictory(spark):
    contradictory = [
        account_row(overdue=1.0, closed="unknown", history=""),
        account_row(overdue=1.0, closed="2020-05-05"),
    ]
    plausible = [
        account_row(overdue=1.0, closed=" "),
        account_row(overdue=math.nan, closed="2020-05-05"),
        account_row(overdue=1.0, closed="2020-05-05", history=None),
        account_row(overdue=1.0, closed="2020-05-05", history="-00"),
    ]
    accounts = table(spark, schemas.ACCOUNTS_SCHEMA, contradictory + plausible)
    assert_same_rows(cleaning.find_contradictory_closed_loans(accounts), contradictory)
    assert cleaning.clean_training_accounts(accounts).count() == len(plausible)
    with pytest.raises(ValueError, match="closed_date"):
        cleaning.clean_training_accounts(accounts.drop("closed_date"))


def test_empty_tables_still_produce_report_rows(spark):
    empty_tables = {"Loans": table(spark, "UID string, amount double", [])}
    assert_same_rows(
        profiling.profile_columns(empty_tables),
        [
            ("loans", "uid", 0, 0, 2, 0, 0, "categorical"),
            ("loans", "amount", 0, 0, 2, 0, 0, "discrete"),
        ],
    )
    assert_same_rows(
        sketches.approx_cardinality(empty_tables),
        [("loans", "uid", 0, 0), ("loans", "amount", 0, 0)],
    )
    assert_same_rows(
        cleaning.build_cleaning_funnel(
            table(spark, schemas.ACCOUNTS_SCHEMA, []), AS_OF
        ),
        [
            (stage_number, stage, 0, 0, 0.0)
            for stage_number, stage in enumerate(cleaning.FUNNEL_STAGES, start=1)
        ],
    )


def test_null_report_omits_columns_with_a_single_null(spark):
    df = table(
        spark,
        "id int, one string, two int",
        [(1, None, None), (2, "", None), (3, " ", 1), (4, "x", 1)] * 2,
    )
    assert collect_rows(
        profiling.build_null_report(profiling.count_nulls({"t": df}))
    ) == [("t", "two", 2, 0.5)]


def test_histogram_bins_include_their_lower_edge(spark):
    values = [0.1 + step * 0.7 / 25 for step in range(26)]
    df = table(
        spark,
        "x double, flat double, void double",
        [(value, -3.0, None) for value in values],
    )
    bins = profiling.compute_amount_histograms(
        profiling.count_amounts([(df, ["x", "flat", "void"])])
    ).collect()

    assert {row.measure for row in bins} == {"x", "x_log", "flat"} and len(bins) == 75
    for row in bins:
        if row.measure == "x":
            assert row.value_count == sum(
                row.bin_low <= x and (x < row.bin_high or row.bin == 25) for x in values
            )
        if row.measure == "flat":
            assert (row.value_count, row.bin_low) == (
                26 * (row.bin == 13),
                pytest.approx(-3.5 + (row.bin - 1) / 25),
            )


def test_boxplot_stats(spark):
    df = table(spark, "x double", [(x,) for x in (1.0, 2.0, 3.0, 4.0, 100.0, None)])
    counts = profiling.count_amounts([(df, ["x"])])
    assert collect_rows(profiling.compute_boxplot_stats(counts)) == [
        ("x", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1)
    ]


def _assert_near_quantile(
    estimate: float, values: list[float], level: float, rank_tolerance: float
) -> None:
    values = sorted(values)
    assert bisect_left(values, estimate) <= level * len(values) + rank_tolerance
    assert (
        len(values) - bisect_right(values, estimate)
        <= (1 - level) * len(values) + rank_tolerance
    )


@pytest.fixture(scope="module")
def odd_accounts(spark):
    """One borrower with 9,001 distinct amounts, duplicates that must not affect estimates, and edge-case rows."""
    rows = [account_row("firm", amount=float(i * 7 % 9001)) for i in range(9001)]
    rows += [account_row("firm", amount=0.0)] * 5000
    rows += [
        account_row("blank", "", amount, None) for amount in (math.nan, math.inf, None)
    ]
    rows += [
        account_row("pair", None, -5.0),
        account_row("pair", None, 1e15),
        (None,) * 7,
    ]
    return table(spark, schemas.ACCOUNTS_SCHEMA, rows)


def test_approx_medians_handle_hot_keys_and_edge_cases(
    odd_accounts, configure, many_slices
):
    configure(MAX_GROUP_ROWS_SETTING, 100)
    assert sorted(collect_rows(sketches.approx_applicant_medians(odd_accounts))) == [
        ("blank", 1, None, None),
        ("firm", 9001, pytest.approx(4500, abs=10), 0.0),
        ("pair", 2, -5.0, 0.0),
    ]


def test_approx_stats_handle_duplicates_and_edge_case_amounts(
    odd_accounts, many_slices
):
    quartiles = [pytest.approx(value, abs=10) for value in (2250, 4500, 6750)]
    assert collect_rows(
        sketches.approx_boxplot_stats(odd_accounts, "credit_type", ["loan_amount"])
    ) == [("loan_amount", "Car loan", 9001, 0.0, *quartiles, 9000.0)]

    flagged_df = sketches.approx_iqr_outliers(odd_accounts, "loan_amount").where(
        "uid IS DISTINCT FROM 'firm'"
    )
    assert (
        collect_rows(flagged_df.selectExpr("expm1(q1)", "expm1(q3)"))
        == [(quartiles[0], quartiles[2])] * 4
    )
    assert collect_rows(flagged_df.where("is_outlier").select("loan_amount")) == [
        (1e15,)
    ]

    counts = collect_by_key(
        sketches.approx_cardinality({"accounts": odd_accounts}), "column_name"
    )
    assert (counts["uid"].approx_distinct, counts["credit_type"].approx_distinct) == (
        4,
        3,
    )
    assert tuple(counts["loan_amount"])[2:] == (14_003, pytest.approx(9004, rel=0.05))


@pytest.fixture(scope="module")
def stored(data_dir):
    """Return the sf0.01 data directory and a DuckDB query function, with deduplicated accounts in ``loans``."""
    data_path = data_dir("sf0.01")
    connection = connect_duckdb(data_path)
    connection.sql(f"CREATE TABLE loans AS {load_statement('distinct_accounts')}")
    return data_path, lambda sql: connection.sql(sql).fetchall()


def test_approx_quartiles_are_within_rank_error_tolerance(spark, stored):
    data_path, run_sql = stored
    exact = dict(
        run_sql(
            "SELECT credit_type, list(loan_amount) FROM loans WHERE loan_amount IS NOT NULL GROUP BY 1"
        )
    )
    estimates = collect_by_key(
        queries.approx_boxplot_stats(spark, data_path).where("measure = 'loan_amount'"),
        "category",
    )

    assert set(estimates) == set(exact) - {None}
    for category, row in estimates.items():
        values = exact[category]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, level in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            _assert_near_quantile(estimate, values, level, 0.001 * len(values) + 1)


def test_approx_outlier_flags_match_returned_quartiles(spark, stored):
    data_path, run_sql = stored
    flagged_pdf = queries.approx_iqr_outliers(spark, data_path).toArrow().to_pandas()
    ((q1, q3),) = flagged_pdf[["q1", "q3"]].drop_duplicates().to_numpy()
    log_amounts = np.log(
        flagged_pdf.loan_amount.where(flagged_pdf.loan_amount > -1) + 1
    )

    assert [(len(flagged_pdf),)] == run_sql("SELECT count(*) FROM loans")
    for estimate, level in ((q1, 0.25), (q3, 0.75)):
        _assert_near_quantile(
            round(estimate, 12),
            list(log_amounts.dropna().round(12)),
            level,
            0.001 * log_amounts.count() + 1,
        )
    assert flagged_pdf.is_outlier.equals(
        (log_amounts < q1 - 1.5 * (q3 - q1)) | (log_amounts > q3 + 1.5 * (q3 - q1))
    )


def test_approx_applicant_medians_are_within_rank_error_tolerance(spark, stored):
    data_path, run_sql = stored
    estimates = collect_by_key(
        feature_queries.approx_applicant_medians(spark, data_path)
    )
    exact = run_sql(
        "SELECT uid, list(loan_amount), list(amount_overdue) FROM loans WHERE uid IS NOT NULL GROUP BY 1"
    )

    assert len(estimates) == len(exact)
    for uid, *columns in exact:
        assert estimates[uid].account_count == len(columns[0])
        for estimate, column in zip(estimates[uid][2:], columns):
            values = [value for value in column if value is not None]
            assert (estimate is None) == (not values)
            if values:
                _assert_near_quantile(estimate, values, 0.5, 0.01 * len(values))


def test_approx_cardinalities_are_within_five_percent(spark, stored):
    data_path, run_sql = stored
    exact = {row[:2]: row[6] for row in run_sql(load_statement("profiling_job"))}
    estimates = queries.approx_cardinality(spark, data_path).collect()

    assert len(estimates) == len(exact) == 14
    for table_name, column_name, non_null_rows, estimate in estimates:
        finite_predicate = f"typeof({column_name}) <> 'DOUBLE' OR isfinite(TRY_CAST({column_name} AS DOUBLE))"
        assert [(non_null_rows,)] == run_sql(
            f"SELECT count({column_name}) FROM {table_name} WHERE {finite_predicate}"
        )
        assert estimate == pytest.approx(
            exact[table_name, column_name], rel=0.05, abs=1
        )
