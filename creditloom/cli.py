"""Command-line interface. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from creditloom.categories import DEFAULT_VOCABULARY
from creditloom.functions.names import column_name
from creditloom.jobs import profiling, selection, training
from creditloom.jobs.backfill import backfill
from creditloom.jobs.history import HistoryStore
from creditloom.jobs.intake import publish_records, take_in
from creditloom.jobs.plain_import import import_plain_files
from creditloom.jobs.promotion import DEFAULT_Z_THRESHOLD, challenge
from creditloom.jobs.recalibration import recalibrate
from creditloom.jobs.rescoring import rescore_portfolio
from creditloom.jobs.scoring import score_delivery
from creditloom.jobs.stores import AccountStore, EnquiryStore
from creditloom.ml.families import (
    COMPARISON_GRID,
    MODEL_FAMILIES,
    FULL_GRID,
    PRUNING_GRID,
    TRAINING_GRID,
    ModelConfig,
    build_param_grid,
)
from creditloom.ml.risk_model import RiskModel
from creditloom.operators.features import (
    FeatureSet,
    feature_table,
    training_feature_table,
)
from creditloom.operators.screening import DEFAULT_LEVEL, SELECTION_RULES
from creditloom.operators.vocabulary import DEFAULT_MAX_CATEGORIES, to_vocabulary
from creditloom.session import session_builder
from creditloom.sources.deliveries import Delivery, read_file_table
from creditloom.sources.filesystem import read_text
from creditloom.sources.tables import read_records, read_table, read_table_stream
from creditloom.sources.versions import new_version
from creditloom.streaming import ingest, rollups, scoring

NAMED_GRIDS = {
    "training": TRAINING_GRID,
    "comparison": COMPARISON_GRID,
    "pruning": PRUNING_GRID,
    "full": FULL_GRID,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    options.run(session_builder(f"creditloom {options.command}").getOrCreate(), options)


def _run_ingest(spark: SparkSession, options: Options) -> None:
    """Ingest input files into tables and report rejected input."""
    publish_records(
        _load_input_batch(spark, options, options.data_set),
        options.output,
        options.as_of,
        options.strict,
    )


def _run_import(spark: SparkSession, options: Options) -> None:
    """Import a full CSV and JSON export into tables, failing if any file cannot be read completely."""
    import_plain_files(
        spark, options.applications, options.accounts, options.enquiries, options.output
    )


def _run_profile(spark: SparkSession, options: Options) -> None:
    """Report the shapes, nulls, histograms and box plots of the stored records."""
    profiling.profile_inputs(read_records(spark, options.data), options.output)


def _run_categories(spark: SparkSession, options: Options) -> None:
    """Build the category vocabulary from the stored records."""
    profiling.publish_categories(
        read_records(spark, options.data), options.output, options.min_rows
    )


def _run_features(spark: SparkSession, options: Options) -> None:
    """Build the feature table for the stored applications."""
    build_features = training_feature_table if options.clean else feature_table
    features_df = build_features(
        read_records(spark, options.data),
        options.as_of,
        _build_feature_set(spark, options),
    )
    with new_version(spark, options.output) as version_dir:
        features_df.write.parquet(f"{version_dir}/features")


def _run_select(spark: SparkSession, options: Options) -> None:
    """Select features by chi-square score."""
    records = read_records(spark, options.data)
    feature_set = _build_feature_set(spark, options)
    selection.select_by_chi_square(
        records,
        options.output,
        options.as_of,
        options.rule,
        options.level,
        options.strict,
        feature_set,
    )


def _run_eliminate(spark: SparkSession, options: Options) -> None:
    """Select features by cross-validated recursive feature elimination."""
    selection.select_by_elimination(
        read_records(spark, options.data),
        options.output,
        options.as_of,
        step=options.step,
        max_fit_rows=options.max_fit_rows or None,
        feature_set=_build_feature_set(spark, options),
        max_ranking_rows=options.max_ranking_rows or None,
    )


def _run_compare(spark: SparkSession, options: Options) -> None:
    """Compare model configurations by cross-validated ROC AUC."""
    records = read_records(spark, options.data)
    feature_set = _build_feature_set(spark, options)
    grid = _load_param_grid(spark, options.grid)
    features = _read_feature_list(spark, options, feature_set)
    training.compare_settings(
        records,
        options.output,
        options.as_of,
        grid,
        features,
        feature_set,
        options.max_fit_rows or None,
    )


def _run_train(spark: SparkSession, options: Options) -> None:
    """Tune and save a model from labelled files."""
    grid = _load_param_grid(spark, options.grid)
    feature_set = _build_feature_set(spark, options)
    features = _read_feature_list(spark, options, feature_set)
    batch = _load_input_batch(spark, options, "train")
    training.train(
        batch, options.model, options.as_of, grid, feature_set, features, options.strict
    )


def _run_select_and_train(spark: SparkSession, options: Options) -> None:
    """Select features by chi-square score, then tune and save a model on them."""
    records = read_records(spark, options.data)
    model_paths = {options.rule: options.model}
    grid = _load_param_grid(spark, options.grid)
    feature_set = _build_feature_set(spark, options)
    if not training.select_tune_refit(
        records, model_paths, options.as_of, options.level, grid, feature_set
    ):
        raise ValueError(f"No feature is {options.rule} at the level {options.level}")


def _fit(spark: SparkSession, options: Options) -> None:
    """Fit and save one model setting on all stored labelled applications."""
    records = read_records(spark, options.data)
    model_config = MODEL_FAMILIES[options.family](**options.parameters)
    training.fit_on_all(
        records,
        options.model,
        options.as_of,
        model_config,
        _build_feature_set(spark, options),
    )


def _run_challenge(spark: SparkSession, options: Options) -> None:
    """Retrain with newly labelled files and publish the winner of a champion/challenger comparison."""
    validated_batch = take_in(
        Delivery.from_tables(spark, options.data, "train"),
        options.as_of,
        options.strict,
    )
    records = read_records(spark, options.data)
    model_config = MODEL_FAMILIES[options.family](**options.parameters)
    challenge(
        records,
        validated_batch,
        options.model,
        options.output,
        options.as_of,
        model_config,
        options.z,
    )


def _run_score(spark: SparkSession, options: Options) -> None:
    """Score input files with a saved model."""
    batch = _load_input_batch(spark, options, "test")
    score_delivery(
        batch,
        options.model,
        options.output,
        options.as_of,
        options.strict,
        options.calibration,
        options.reasons,
    )


def _run_rescore(spark: SparkSession, options: Options) -> None:
    """Score the stored applications before and after a refresh, and count migrations between risk bands."""
    applications_path = f"{options.data}/flags.parquet"
    rescore_portfolio(
        spark,
        applications_path,
        options.history,
        options.model,
        options.output,
        options.since,
    )


def _run_recalibrate(spark: SparkSession, options: Options) -> None:
    """Evaluate a saved model on labelled files and calibrate its scores to observed default rates."""
    model = RiskModel.load(spark, options.model)
    validated_batch = take_in(
        _load_input_batch(spark, options, "train"), options.as_of, options.strict
    )
    recalibrate(validated_batch, model, options.output, options.as_of)


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Backfill account features for past reporting dates."""
    backfill(read_table(spark, options.data, "accounts"), options.output, options.dates)


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Merge input files into a store initialized from the stored table."""
    stores = {
        "accounts": (AccountStore, "account_files"),
        "enquiries": (EnquiryStore, "enquiry_files"),
    }
    store_cls, file_table = stores[options.records]
    store = store_cls(spark, options.output)
    store.start(read_table(spark, options.data, options.records))
    store.merge(read_file_table(spark, options.data, file_table))
    if options.compact:
        store.table.compact()


def _run_refresh(spark: SparkSession, options: Options) -> None:
    """Incrementally update applicants' bureau features from input files, starting from the stored tables."""
    store = HistoryStore(
        spark, options.output, options.as_of, _build_feature_set(spark, options)
    )
    store.start(
        *(read_table(spark, options.data, name) for name in ("accounts", "enquiries"))
    )
    store.merge(
        *(
            read_file_table(spark, options.data, name)
            for name in ("account_files", "enquiry_files")
        )
    )
    if options.compact:
        store.compact()


def _run_stream_accounts(spark: SparkSession, options: Options) -> None:
    """Stream incoming JSON files into a validated account table."""
    files_stream = read_table_stream(spark, options.data, "account_files")
    ingest.ingest_accounts(
        files_stream, options.output, options.every
    ).awaitTermination()


def _run_stream_payments(spark: SparkSession, options: Options) -> None:
    """Maintain a delinquency summary per borrower."""
    accounts = read_table_stream(spark, options.data, "accounts")
    rollups.track_payments(accounts, options.output, options.every).awaitTermination()


def _run_stream_demand(spark: SparkSession, options: Options) -> None:
    """Maintain credit demand aggregates by month and enquiry type."""
    enquiries = read_table_stream(spark, options.data, "enquiries")
    rollups.track_monthly_demand(
        enquiries, options.output, options.as_of, options.every
    ).awaitTermination()


def _run_stream_scores(spark: SparkSession, options: Options) -> None:
    """Score applications as they arrive."""
    applications = read_table_stream(spark, options.data, "flags")
    accounts, enquiries = (
        read_table(spark, options.data, name) for name in ("accounts", "enquiries")
    )
    scoring.score_applications(
        applications,
        accounts,
        enquiries,
        options.model,
        options.output,
        options.as_of,
        options.every,
    ).awaitTermination()


def _load_input_batch(
    spark: SparkSession, options: Options, data_set: str | None
) -> Delivery:
    if options.files:
        return Delivery.from_files(spark, *options.files)
    return Delivery.from_tables(spark, options.data, data_set)


def _build_feature_set(spark: SparkSession, options: Options) -> FeatureSet:
    vocabulary = DEFAULT_VOCABULARY
    if options.categories:
        vocabulary = to_vocabulary(
            profiling.read_categories(spark, options.categories), options.max_categories
        )
    return FeatureSet(
        vocabulary=vocabulary,
        enquiry_dates=options.enquiry_dates,
        require_enquiry=not options.accounts_suffice,
        full_calendar=options.full_calendar,
        juneteenth=options.juneteenth,
    )


def _read_feature_list(
    spark: SparkSession, options: Options, feature_set: FeatureSet
) -> list[str] | None:
    if not options.features:
        return None
    known_features = set(feature_set.names())
    return [
        name if name in known_features else column_name(name)
        for name in read_text(spark, options.features).split()
    ]


def _load_param_grid(spark: SparkSession, name_or_path: str) -> Sequence[ModelConfig]:
    if name_or_path in NAMED_GRIDS:
        return NAMED_GRIDS[name_or_path]
    grid_spec = json.loads(read_text(spark, name_or_path))
    if isinstance(grid_spec, list):
        return [
            MODEL_FAMILIES[entry["family"]](**entry["parameters"])
            for entry in grid_spec
        ]
    return [
        config
        for family, param_values in grid_spec.items()
        for config in build_param_grid(MODEL_FAMILIES[family], **param_values)
    ]


_ARGUMENTS = {
    "records": {"choices": ("accounts", "enquiries")},
    "applications": {"help": "a CSV file, or a folder or pattern of such"},
    "accounts": {"help": "a JSON file, or a folder or pattern of such"},
    "enquiries": {"help": "a JSON file, or a folder or pattern of such"},
    "--data": {
        "required": True,
        "metavar": "DIR",
        "help": "the folder of the stored Parquet tables",
    },
    "--output": {
        "required": True,
        "metavar": "DIR",
        "help": "where to publish the result",
    },
    "--model": {
        "required": True,
        "metavar": "DIR",
        "help": "the folder of the saved model",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the reporting date (default: today)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on unusable input instead of setting it aside",
    },
    "--data-set": {
        "choices": ("train", "test"),
        "help": "with --data, take only the files delivered there",
    },
    "--grid": {
        "help": f"{', '.join(NAMED_GRIDS)}, a best.json, or a JSON file of {{family: {{parameter: [values]}}}}"
    },
    "--features": {
        "metavar": "FILE",
        "help": "use only these features, one name per line",
    },
    "--categories": {
        "metavar": "DIR",
        "help": "use learned category lists instead of the standard ones",
    },
    "--max-categories": {
        "type": int,
        "default": DEFAULT_MAX_CATEGORIES,
        "help": "fail if the lists hold more",
    },
    "--max-fit-rows": {
        "type": int,
        "help": "fit each model on a stratified sample of this size (0: on all rows)",
    },
    "--max-ranking-rows": {
        "type": int,
        "help": "the same for the forests that put the features in order",
    },
    "--calibration": {
        "metavar": "DIR",
        "help": "add calibrated probabilities, by the result of recalibrate",
    },
    "--reasons": {
        "type": int,
        "metavar": "N",
        "help": "explain each score, and name N main reasons against it",
    },
    "--family": {
        "choices": MODEL_FAMILIES,
        "default": "boosted_trees",
        "help": "the kind of model",
    },
    "--parameters": {
        "type": json.loads,
        "default": {},
        "metavar": "JSON",
        "help": 'such as {"trees": 200}',
    },
    "--z": {
        "type": float,
        "default": DEFAULT_Z_THRESHOLD,
        "help": "the standard errors by which the new model must lead",
    },
    "--history": {"required": True, "metavar": "DIR", "help": "the output of refresh"},
    "--since": {
        "metavar": "VERSION",
        "help": "the earlier version of the history (default: the last but one)",
    },
    "--enquiry-dates": {
        "action": "store_true",
        "help": "add six features on when credit was sought",
    },
    "--accounts-suffice": {
        "action": "store_true",
        "help": "use the accounts of applicants who have no enquiries",
    },
    "--full-calendar": {
        "action": "store_true",
        "help": "count holidays after the latest closing too",
    },
    "--juneteenth": {
        "action": "store_true",
        "help": "count June 19 as a holiday from 2021 on",
    },
    "--min-rows": {"type": int, "default": 1, "help": "leave out rarer categories"},
    "--clean": {"action": "store_true", "help": "clean the accounts as training does"},
    "--rule": {
        "choices": SELECTION_RULES,
        "default": "significant",
        "help": "which side of the level to keep",
    },
    "--level": {
        "type": float,
        "default": DEFAULT_LEVEL,
        "help": "the significance level",
    },
    "--step": {
        "type": int,
        "default": 5,
        "help": "how many features to drop at a time",
    },
    "--dates": {
        "required": True,
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "DATE",
    },
    "--compact": {
        "action": "store_true",
        "help": "fold all changes into a new snapshot afterwards",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute' (default: catch up and stop)",
    },
}

_FEATURE_SET_FLAGS = "--categories --max-categories --enquiry-dates --accounts-suffice --full-calendar --juneteenth"

# DELIVERY is a placeholder for the mutually exclusive --data and --files options.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str]] = {
    "ingest": (_run_ingest, "DELIVERY --output --as-of --data-set --strict"),
    "import": (_run_import, "applications accounts enquiries --output"),
    "profile": (_run_profile, "--data --output"),
    "categories": (_run_categories, "--data --output --min-rows"),
    "features": (
        _run_features,
        f"--data --output --as-of --clean {_FEATURE_SET_FLAGS}",
    ),
    "select": (
        _run_select,
        f"--data --output --as-of --rule --level --strict {_FEATURE_SET_FLAGS}",
    ),
    "eliminate": (
        _run_eliminate,
        f"--data --output --as-of --step --max-fit-rows --max-ranking-rows {_FEATURE_SET_FLAGS}",
    ),
    "compare": (
        _run_compare,
        f"--data --output --as-of --grid --features --max-fit-rows {_FEATURE_SET_FLAGS}",
    ),
    "train": (
        _run_train,
        f"DELIVERY --model --as-of --grid --features --strict {_FEATURE_SET_FLAGS}",
    ),
    "select-and-train": (
        _run_select_and_train,
        f"--data --model --as-of --rule --level --grid {_FEATURE_SET_FLAGS}",
    ),
    "fit": (_fit, f"--data --model --as-of --family --parameters {_FEATURE_SET_FLAGS}"),
    "challenge": (
        _run_challenge,
        "--data --model --output --as-of --family --parameters --z --strict",
    ),
    "score": (
        _run_score,
        "DELIVERY --model --output --as-of --strict --calibration --reasons",
    ),
    "rescore": (_run_rescore, "--data --history --model --output --since"),
    "recalibrate": (_run_recalibrate, "DELIVERY --model --output --as-of --strict"),
    "backfill": (_run_backfill, "--data --output --dates"),
    "merge": (_run_merge, "records --data --output --compact"),
    "refresh": (
        _run_refresh,
        f"--data --output --as-of --compact {_FEATURE_SET_FLAGS}",
    ),
    "stream-accounts": (_run_stream_accounts, "--data --output --every"),
    "stream-payments": (_run_stream_payments, "--data --output --every"),
    "stream-demand": (_run_stream_demand, "--data --output --as-of --every"),
    "stream-scores": (_run_stream_scores, "--data --model --output --as-of --every"),
}

_COMMAND_DEFAULTS = {
    "compare": {"grid": "comparison"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit-risk features, models and scoring."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_spec) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if arg_spec.startswith("DELIVERY"):
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--data", metavar="DIR", help="the folder of the stored tables of files"
            )
            metavars = ("APPLICATIONS", "ACCOUNTS", "ENQUIRIES")
            source_group.add_argument(
                "--files",
                nargs=3,
                metavar=metavars,
                help="a file, folder or pattern for each input",
            )
        for arg_name in arg_spec.removeprefix("DELIVERY").split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler, as_of=date.today(), grid="training")
        subparser.set_defaults(**_COMMAND_DEFAULTS.get(name, {}))
    return parser
