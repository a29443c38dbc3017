"""Test the built-in reports against hand-computed results on small loan portfolios. All rows are synthetic."""

import math
from datetime import date

import pytest

from creditloom import schemas
from creditloom.plans.evaluation import queries as evaluation
from creditloom.plans.features import queries as features
from creditloom.plans.portfolio import queries as portfolio
from creditloom.plans.quality import queries as quality
from tests.support import (
    account_row,
    assert_same_rows,
    collect_by_key,
    enquiry_row,
    write_stored_table,
)

# Each cleaning rule drops one account. Enough accounts have an amount of 100 that both quartiles equal 100.
DIRTY_ACCOUNTS = [
    *[account_row("kept")] * 2,
    account_row(None),
    account_row("kept", amount=9000.0),
    account_row("contradictory", overdue=5.0, closed="2020-04-01"),
    account_row("unreadable", history="n/a"),
    account_row("undated", opened="2021-02-01"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Unspecified tables are empty."""

    def run_query(query, **tables):
        for name in schemas.TABLE_SCHEMAS:
            write_stored_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return query(spark, str(tmp_path))

    return run_query


def test_delinquency_roll_rates(run):
    accounts = [account_row(history="000030031091")] * 2 + [
        account_row(None, history="-01000090"),
        account_row(history=""),
    ]
    accounts += [
        account_row(kind=None, history="000000"),
        account_row(history="00x000"),
    ]
    transitions = [
        (0, 0, 1, 1 / 3),
        (0, 1, 1, 1 / 3),
        (0, 3, 1, 1 / 3),
        (1, 2, 1, 1.0),
        (2, 4, 1, 1.0),
    ]
    assert_same_rows(
        run(portfolio.delinquency_roll_rates, accounts=accounts),
        [("Car loan", *row) for row in transitions],
    )


def test_vintage_delinquency(run):
    accounts = [account_row(history="000015000")] * 2 + [
        account_row(None, history="-01000"),
        account_row(opened=None),
    ]
    accounts += [
        account_row(opened="2019-12-31", history="5"),
        account_row(history=None),
    ]
    expected = [
        (2020, 1, 2, 0, 0, 0.0),
        (2020, 2, 2, 1, 1, 0.5),
        (2020, 3, 1, 0, 1, 1.0),
        (2019, 1, 1, 1, 1, 1.0),
    ]
    assert_same_rows(run(portfolio.vintage_delinquency, accounts=accounts), expected)


def test_enquiries_before_opening(run):
    accounts = [
        account_row(opened="2020-03-31", amount=amount) for amount in (1.0, 1.0, 2.0)
    ]
    accounts += [
        account_row(opened="2019-01-01"),
        account_row(opened="2020-12-31"),
        account_row(None),
        account_row(opened="soon"),
    ]
    enquiries = [
        enquiry_row(day=day)
        for day in (
            "2019-12-31",
            "2020-01-01",
            "2020-01-01",
            "2020-03-31",
            "2020-04-01",
            "",
        )
    ]
    assert_same_rows(
        run(portfolio.enquiries_before_opening, accounts=accounts, enquiries=enquiries),
        [
            ("A", date(2020, 3, 31), 2, 2, 0),
            ("A", date(2019, 1, 1), 1, 0, None),
            ("A", date(2020, 12, 31), 1, 0, 274),
        ],
    )


def test_flag_conflicts(run):
    flags = [("same", "x", 1)] * 2 + [
        ("both", "x", 0),
        ("both", "x", 1),
        ("both", "y", 1),
    ]
    flags += [("open", None, None), ("open", None, 1), (None, "x", 0), (None, "x", 1)]
    assert_same_rows(
        run(quality.flag_conflicts, flags=flags),
        [("both", 3, 2, True), ("open", 2, 0, False)],
    )


def test_history_coverage(run):
    flags = [
        ("A", None, 0),
        ("A", None, 1),
        ("B", None, 0),
        ("C", None, 1),
        (None, None, 1),
    ]
    coverage = run(
        quality.history_coverage,
        flags=flags,
        accounts=[account_row("A"), account_row("a")],
        enquiries=[enquiry_row()],
    )
    assert_same_rows(
        coverage,
        [
            (True, True, True, 1, 1),
            (True, False, False, 2, 1),
            (False, True, False, 1, 0),
        ],
    )


def test_cleaning_funnel(run):
    stage_metrics = [
        (7, 4, 9600.0),
        (6, 4, 9500.0),
        (5, 4, 500.0),
        (4, 3, 400.0),
        (3, 2, 300.0),
        (2, 1, 200.0),
    ]
    funnel = run(quality.cleaning_funnel, accounts=DIRTY_ACCOUNTS).drop("stage")
    assert_same_rows(
        funnel,
        [
            (stage_number, *metrics)
            for stage_number, metrics in enumerate(stage_metrics, start=1)
        ],
    )


def test_training_serving_skew(run):
    flags = [
        (uid, "Cash loans", 0)
        for uid in ("kept", "contradictory", "undated", "stranger")
    ]
    enquiries = [enquiry_row(uid) for uid, _, _ in flags[:3]]
    skew = collect_by_key(
        run(
            evaluation.cleaning_skew,
            flags=flags,
            accounts=DIRTY_ACCOUNTS,
            enquiries=enquiries,
        ),
        "feature",
    )
    assert skew["loan_amount__sum"][1:] == pytest.approx((3, 2, 9300 / 3, 200 / 3))
    assert skew["enquiry_amt__sum"][1:] == (3, 0, 100, 100)
    assert skew["name_contract_type_cash_loans"][1:] == (4, 0, 1, 1) and len(skew) == 96


def test_account_profile_feature_group_is_null_without_eligible_accounts(run):
    accounts = [
        account_row("whole"),
        account_row("unpaid", history="?"),
        account_row("undated", opened=""),
    ]
    profile = run(
        features.account_profile, accounts=[*accounts, account_row("untyped", None)]
    )
    assert_same_rows(
        profile.select(
            "uid",
            "loan_amount__sum",
            "total_payments__sum",
            "late_payments__sum",
            "is_active__sum",
        ),
        [
            ("whole", 100.0, 1, 0, 1),
            ("unpaid", 100.0, None, None, 1),
            ("undated", 100.0, 1, 0, None),
        ],
    )


def test_profiling_job(run):
    accounts = [
        account_row(amount=float(n), overdue=float(min(n, 22))) for n in range(24)
    ]
    accounts += [
        account_row("", amount=math.nan, overdue=None),
        account_row("", amount=None, overdue=math.inf),
    ]
    profile = collect_by_key(
        run(quality.profiling_job, accounts=accounts).filter("table_name = 'accounts'"),
        "column_name",
    )
    assert profile["loan_amount"][2:] == (26, 25, 7, 1, 25, "continuous")
    assert profile["amount_overdue"][2:] == (26, 25, 7, 1, 24, "discrete")
    assert profile["uid"][5:] == (0, 2, "categorical") and profile["closed_date"][
        5:
    ] == (25, 1, "categorical")
