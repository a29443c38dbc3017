import math
from datetime import date

import pytest

from creditloom import schemas
from creditloom.categories import Vocabulary
from creditloom.operators import (
    calendar,
    encoding,
    features,
    payments,
    rollups,
    skew,
    vocabulary,
)
from creditloom.operators.features import FEATURE_NAMES, FeatureSet
from creditloom.sources.tables import CreditRecords, read_records
from creditloom.validation import RejectedInputError
from tests.support import (
    AS_OF,
    account_row,
    assert_same_rows,
    collect_by_key,
    enquiry_row,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def records(spark) -> CreditRecords:
    """A and B have accounts and enquiries, C only accounts, D only enquiries, and E neither."""
    accounts = [
        account_row(
            "A", "Consumer credit", 1000.0, 0.0, "2020-07-03", "2020-11-26", "000030060"
        ),
        account_row(
            "A", "Consumer credit", 1000.0, 0.0, "2020-07-03", "2020-11-26", "000030060"
        ),
        account_row("A", "Credit card", 3000.0, 50.0, "2020-07-04", None, "030000000"),
        account_row("A", "Credit card", math.nan, 0.0, "2020-03-02", "2020-03-01", ""),
        account_row(
            "B", "Mortgage", 5000.0, 10.0, "2020-03-02", "2020-07-03", "000000000"
        ),
        account_row("B", "Car loan", 7000.0, 0.0, "2020-12-25", None, "000"),
        account_row("C", "Mobile operator loan", 200.0, 0.0, "2020-03-02", None, "030"),
        account_row("faulty", opened="unknown", history="N/A"),
        account_row("untyped", kind=None),
        account_row(None),
    ]
    enquiries = [
        enquiry_row("A", "Cash loans", 100.0, "2020-12-26"),
        enquiry_row("A", "Microloan", 300.0, "2020-07-03"),
        enquiry_row("B", "Cash loans", 50.0, "2021-01-01 23:59"),
        enquiry_row("D", "Revolving loans", 70.0, "2020-07-04"),
        enquiry_row("faulty", day="2021-01-02"),
        enquiry_row("untyped"),
        enquiry_row(None),
    ]
    applications = [
        (uid, "Cash loans", int(uid == "B")) for uid in [*"AABCDE", "faulty", None]
    ]
    return CreditRecords(
        table(
            spark, schemas.APPLICATIONS_SCHEMA, [*applications, ("untyped", None, 9)]
        ),
        table(spark, schemas.ACCOUNTS_SCHEMA, accounts),
        table(spark, schemas.ENQUIRIES_SCHEMA, enquiries),
    )


@pytest.fixture(scope="module")
def standard(records) -> dict:
    return collect_by_key(features.feature_table(records, AS_OF))


def test_feature_table_has_96_features_in_fixed_order(standard):
    assert list(standard["A"].asDict()) == [
        *schemas.APPLICATION_COLUMNS,
        *FEATURE_NAMES,
    ]
    assert len(set(FEATURE_NAMES)) == 96
    assert {
        position: FEATURE_NAMES[position]
        for position in (0, 4, 19, 25, 31, 45, 55, 57, 84, 92, 95)
    } == {
        0: "name_contract_type_cash_loans",
        4: "enquiry_type_count_cash_loan_non_earmarked",
        19: "enquiry_amt__sum_x",
        25: "enquiry_amt__sum",
        31: "credit_type_count_another_type_of_loan",
        45: "loan_amount__sum",
        55: "amount_overdue___0",
        57: "recent_delinquency__mean",
        84: "is_active__sum",
        92: "open_month__",
        95: "opened_on_weekend__sum",
    }


@pytest.mark.parametrize(
    ("feature", "expected"),
    {
        "enquiry_type_count_cash_loans": [1, 1, None, 0, None],
        "enquiry_amt__sum": [400, 50, None, 70, None],
        "enquiry_amt__sum_x": [400, 50, None, 70, None],
        "credit_type_count_credit_card": [2, 0, None, 0, None],
        "loan_amount__median": [2000, 6000, None, 0, None],
        "loan_amount__count": [2, 2, None, 0, None],
        "amount_overdue___0": [1, 1, None, 0, None],
        "amount_overdue___1": [1 / 3, 0.5, None, 0, None],
        "recent_delinquency__mean": [20, 0, None, 0, None],
        "total_payments__sum": [7, 4, None, 0, None],
        "is_active__sum": [1, 1, None, 0, None],
        "opened_on_holiday__sum": [1, 0, None, 0, None],
        "closed_on_holiday__sum": [1, 1, None, 0, None],
        "loan_duration__sum": [327, 130, None, 0, None],
        "time_since_opened__max": [182, 305, None, 0, None],
        "open_month__": [7, 3, None, 0, None],
        "opened_on_weekend__sum": [1, 0, None, 0, None],
    }.items(),
)
def test_features_match_hand_computed_values(standard, feature, expected):
    assert [standard[uid][feature] for uid in "ABCDE"] == expected


def test_features_handle_invalid_values_and_nulls(standard):
    faulty = standard["faulty"]
    untyped = standard["untyped"]
    null_uid = standard[None]
    assert (
        faulty.loan_amount__sum,
        faulty.total_payments__sum,
        faulty.is_active__sum,
    ) == (100, 0, 0)
    assert (
        untyped.name_contract_type_cash_loans,
        untyped.loan_amount__sum,
        untyped.enquiry_amt__sum,
    ) == (0, 0, 100)
    assert (null_uid.name_contract_type_cash_loans, null_uid.enquiry_amt__sum) == (
        1,
        None,
    )


def test_skew_handling_does_not_change_features(records, standard, configure):
    configure(skew.MAX_GROUP_ROWS_SETTING, 1)
    assert_same_rows(features.feature_table(records, AS_OF), standard.values())


def test_history_with_skewed_keys_supports_self_union(
    spark, data_dir, configure, many_slices
):
    stored_records = read_records(spark, data_dir("sf0.001"))
    expected = collect_rows(
        features.build_applicant_history(
            stored_records.accounts, stored_records.enquiries, AS_OF
        )
    )

    # At this threshold some keys are skewed in only one table, and the union's second branch reuses the first's shuffles.
    configure(skew.MAX_GROUP_ROWS_SETTING, 8)
    history = features.build_applicant_history(
        stored_records.accounts, stored_records.enquiries, AS_OF
    )
    assert_same_rows(history.unionByName(history), expected * 2)


def test_feature_options(records):
    feature_set = FeatureSet(
        Vocabulary(credit_type=("Mobile operator loan",)),
        enquiry_dates=True,
        require_enquiry=False,
        full_calendar=True,
    )
    rows = collect_by_key(features.feature_table(records, AS_OF, feature_set))
    assert list(rows["A"].asDict())[3:] == list(feature_set.names())
    assert (
        rows["C"].credit_type_count_mobile_operator_loan,
        rows["C"].enquiry_amt__count,
    ) == (1, 0)
    assert rows["B"].opened_on_holiday__sum == 1
    row_a = rows["A"]
    assert (
        row_a.days_since_enquiry__max,
        row_a.enquiry_month__,
        row_a.enquiry_on_weekend__sum,
    ) == (182, 7, 1)
    assert (rows["faulty"].enquiry_amt__count, rows["faulty"].enquiry_year__) == (1, 0)


def test_model_matrix_keeps_valid_labelled_rows_and_fills_nulls_with_zero(records):
    matrix = collect_by_key(
        encoding.build_model_matrix(
            features.training_feature_table(records, AS_OF), FEATURE_NAMES
        )
    )
    assert set(matrix) == {*"ABCDE", "faulty"}
    assert matrix["E"].features == [1.0] + [0.0] * 95
    assert matrix["B"].features[FEATURE_NAMES.index("loan_amount__sum")] == 7000


def test_feature_table_shuffles_each_input_once_and_avoids_python_udfs(spark, data_dir):
    features_df = features.feature_table(
        read_records(spark, data_dir("sf0.001")), AS_OF
    )
    plan = features_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(uid") <= 4
    assert not any(
        node in plan for node in ("Python", "Arrow", "Broadcast", "Cartesian")
    )


def test_holiday_calendar_covers_account_date_range(spark):
    def get_holidays(*accounts):
        return sorted(
            collect_rows(
                calendar.build_holiday_calendar(
                    table(spark, schemas.ACCOUNTS_SCHEMA, accounts), AS_OF
                )
            )
        )

    invalid_account = account_row(opened="1999-01-01", closed="unknown")
    assert get_holidays(
        account_row(opened="2020-07-03", closed="2020-09-07"), invalid_account
    ) == [
        (date(2020, 7, 3), True),
        (date(2020, 9, 7), False),
    ]
    assert get_holidays(account_row(opened="2020-12-26")) == [(AS_OF, False)]
    assert (
        get_holidays(account_row(opened="2020-12-31", closed="2020-01-01"))
        == get_holidays(account_row(opened=None))
        == []
    )


@pytest.mark.parametrize(
    ("run", "reason"),
    [
        (
            lambda records: payments.filter_valid_histories(
                records.accounts, strict=True
            ),
            "1 bad_history",
        ),
        (
            lambda records: rollups.aggregate_payments(records.accounts, strict=True),
            "1 bad_history",
        ),
        (
            lambda records: rollups.aggregate_account_dates(
                records.accounts, AS_OF, strict=True
            ),
            "1 bad_open_date",
        ),
        (
            lambda records: rollups.aggregate_enquiry_dates(
                records.enquiries, AS_OF, strict=True
            ),
            "1 future_date",
        ),
    ],
)
def test_strict_mode_raises_on_invalid_rows(records, run, reason):
    with pytest.raises(RejectedInputError, match=reason):
        run(records)


def test_learned_vocabulary_orders_categories_and_flags_collisions(spark, records):
    credit_types = ["car loan", "Car loan", "Car loan", "", "Éco (x)", "Éco (x)", None]
    accounts = table(
        spark,
        schemas.ACCOUNTS_SCHEMA,
        [account_row(kind=credit_type) for credit_type in credit_types],
    )
    edge_case_records = CreditRecords(records.applications, accounts, records.enquiries)
    assert_same_rows(
        vocabulary.build_category_vocabulary(edge_case_records)
        .filter("column_name = 'credit_type'")
        .drop("column_name"),
        [
            ("", 1, "credit_type_count_", False),
            ("Car loan", 2, "credit_type_count_Car_loan", True),
            ("car loan", 3, "credit_type_count_car_loan", True),
            ("Éco (x)", 4, "credit_type_count_Éco_x", False),
        ],
    )
    frequent_df = vocabulary.build_category_vocabulary(edge_case_records, min_rows=2)
    assert vocabulary.to_vocabulary(frequent_df) == Vocabulary(
        ("Cash loans",), ("Car loan", "Éco (x)"), ("Cash loans",)
    )
    with pytest.raises(ValueError, match="min_rows"):
        vocabulary.to_vocabulary(frequent_df, max_categories=3)


def test_select_features_selects_by_name_and_rejects_missing_columns(spark):
    wide_df = table(
        spark,
        "uid string, credit_type_count_car_loan long, credit_type_count_mortgage long",
        [("a", 2, 0)],
    )
    vocab = Vocabulary(credit_type=("Mortgage", "Car loan"))
    assert collect_rows(
        encoding.select_features(wide_df, list(vocab.features("credit_type")))
    ) == [("a", 0, 2)]
    with pytest.raises(ValueError, match="loan_amount__sum"):
        encoding.select_features(wide_df, ["loan_amount__sum"])
