import json

import pytest

from creditloom.cli import main
from creditloom.ml.risk_model import RiskModel
from creditloom.operators.features import FeatureSet
from creditloom.sources.tables import read_records
from tests.applicants import (
    ACCOUNTS,
    APPLICATIONS,
    FILE_BODIES,
    ENQUIRIES,
    IS_LATE,
    write_tables,
)
from tests.support import AS_OF, assert_same_rows


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("book"))


@pytest.mark.parametrize(
    ("command", "row_counts"),
    [
        (
            "profile",
            {
                "v000001/columns": 14,
                "v000001/nulls": 1,
                "v000001/histograms": 150,
                "v000001/boxplots": 3,
            },
        ),
        ("features --as-of 2021-01-01", {"v000001/features": len(APPLICATIONS)}),
        ("backfill --dates 2020-01-01 2020-07-01", {"v000001/features": len(IS_LATE)}),
        (
            "merge enquiries --compact",
            {"v000002/changes": 0, "v000003/snapshot": len(ENQUIRIES)},
        ),
        (
            "refresh",
            {
                "features/v000001/snapshot": len(IS_LATE),
                "features/v000002/changes": len(IS_LATE),
            },
        ),
        ("stream-accounts", {"table": len(ACCOUNTS)}),
    ],
)
def test_commands_write_expected_row_counts(spark, book, tmp_path, command, row_counts):
    main([*command.split(), "--data", book, "--output", str(tmp_path)])
    assert {
        path: spark.read.parquet(str(tmp_path / path)).count() for path in row_counts
    } == row_counts


def test_train_uses_learned_categories(spark, book, tmp_path):
    categories_path = str(tmp_path / "categories")
    model_path = str(tmp_path / "model")
    grid_path = tmp_path / "grid.json"
    grid_path.write_text(json.dumps({"boosted_trees": {"trees": [1], "depth": [1]}}))
    main(
        ["categories", "--data", book, "--output", categories_path, "--min-rows", "10"]
    )
    main(
        [
            "train",
            "--data",
            book,
            "--model",
            model_path,
            "--categories",
            categories_path,
            "--grid",
            str(grid_path),
        ]
    )

    assert [
        name for name in RiskModel.load(spark, model_path).features if "type" in name
    ] == [
        "name_contract_type_cash_loans",
        "enquiry_type_count_cash_loans",
        "credit_type_count_car_loan",
    ]


def test_end_to_end_scoring_with_categories_learned_from_dirty_data(
    spark, data_dir, tmp_path
):
    (tmp_path / "grid.json").write_text(json.dumps({"boosted_trees": {"trees": [2]}}))

    def run_cli(command: str) -> None:
        main(
            [
                *(arg.replace("~", str(tmp_path)) for arg in command.split()),
                "--data",
                data_dir("sf0.01"),
            ]
        )

    options = f"--categories ~/categories --enquiry-dates --as-of {AS_OF}"
    run_cli("categories --output ~/categories")
    run_cli(f"select --output ~/selection {options}")
    run_cli(
        f"train --model ~/model --features ~/selection/v000001/features.txt --grid ~/grid.json {options}"
    )
    run_cli(f"select-and-train --model ~/model --grid ~/grid.json {options}")
    two_step_model, one_step_model = (
        RiskModel.load(spark, str(tmp_path / "model" / version))
        for version in ("v000001", "v000002")
    )
    assert (two_step_model.features, two_step_model.feature_set) == (
        one_step_model.features,
        one_step_model.feature_set,
    )
    assert (
        sum(
            name.startswith("enquiry_type_count_car_loan")
            for name in two_step_model.feature_set.names()
        )
        > 1
    )

    run_cli(f"recalibrate --model ~/model --output ~/calibration --as-of {AS_OF}")
    run_cli(
        f"score --model ~/model --calibration ~/calibration --output ~/scores --as-of {AS_OF}"
    )
    scores_pdf = (
        spark.read.parquet(str(tmp_path / "scores" / "v000001" / "scores"))
        .toArrow()
        .to_pandas()
    )
    assert (
        0.05
        < scores_pdf.calibrated_probability.mean()
        < 0.2
        < scores_pdf.probability_1.mean()
    )


def test_ingest_compare_and_train_best_model_from_raw_files(spark, tmp_path):
    file_contents = {
        **dict(
            zip(("applications.csv", "accounts.json", "enquiries.json"), FILE_BODIES)
        ),
        "features.txt": "late_payments__sum\nNAME_CONTRACT_TYPE_Cash_loans\n",
        "grid.json": json.dumps(
            {
                "random_forest": {
                    "trees": [1],
                    "depth": [0, 1],
                    "split_features": ["all"],
                }
            }
        ),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)

    def run_cli(command: str) -> None:
        main(
            [
                *(arg.replace("~", str(tmp_path)) for arg in command.split()),
                "--as-of",
                str(AS_OF),
            ]
        )

    file_args = "--files ~/applications.csv ~/accounts.json ~/enquiries.json"
    run_cli(f"ingest {file_args} --output ~/stored")
    ingested = read_records(spark, str(tmp_path / "stored" / "v000001"))
    for df, expected_rows in zip(
        ingested.by_table_name().values(), (APPLICATIONS, ACCOUNTS, ENQUIRIES)
    ):
        assert_same_rows(df, expected_rows)
    assert (
        spark.read.parquet(
            str(tmp_path / "stored" / "v000001" / "rejected_accounts")
        ).count()
        == 1
    )

    run_cli(
        "compare --data ~/stored/v000001 --output ~/trials --grid ~/grid.json --features ~/features.txt"
    )
    run_cli(
        f"train {file_args} --model ~/model --grid ~/trials/v000001/best.json --features ~/features.txt --accounts-suffice"
    )
    model = RiskModel.load(spark, str(tmp_path / "model"))
    assert model.features == ("late_payments__sum", "name_contract_type_cash_loans")
    assert (model.classifier.getMaxDepth(), model.feature_set) == (
        1,
        FeatureSet(require_enquiry=False),
    )


def test_score_requires_data_or_files_argument(capsys):
    with pytest.raises(SystemExit):
        main(["score", "--model", "m", "--output", "o"])
    assert "--data --files" in capsys.readouterr().err
