"""Command-line interface with one subcommand per job. Options are generated from each function's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskweave.functions.outcomes import DECISION_THRESHOLD
from riskweave.models.base import Model
from riskweave.models.store import ModelStore
from riskweave.models.trees import TreeModel, registered_model
from riskweave.operators.cleaning import DEFAULT_MISSING_THRESHOLD
from riskweave.operators.sampling import with_split
from riskweave.plans import (
    advice,
    explanation,
    ingestion,
    monitoring,
    preprocessing,
    saved_runs,
    scoring,
    selection,
    training,
)
from riskweave.plans.preprocessing import PreprocessingState, read_features
from riskweave.plans.study import run_study
from riskweave.session import get_session
from riskweave.sources.feature_csv import write_feature_csv
from riskweave.sources.schemas import HISTORY_TABLES, SCORING_TABLE, TRAINING_TABLE
from riskweave.sources.tables import (
    read_table,
    read_tables,
    create_small_dataframe,
    write_table,
)
from riskweave.streaming import decisions, features, monitors
from riskweave.streaming.micro_batches import read_table_stream

_OPTION_HELP = {
    "data": "folder with the input tables, as NAME.parquet or NAME.csv",
    "output": "folder for the results",
    "state": "folder of the preprocessing state",
    "table": "output folder of 'preprocess' or 'prepare', or a cleaned table as a .csv file or folder",
    "baseline": "output folder of 'preprocess', or a cleaned table as a .csv file or folder",
    "archive": "output folder of 'archive'",
    "request": "one request as APPLICANT:FEATURE=VALUE; by default all of the data folder's table 'requests'",
    "multi_line": "allow line breaks in quoted CSV fields; each file is then read by one task",
    "searched": "output folder of 'select'",
    "entry_table": "name of the table of applications",
    "clean": "drop sparse features and fill the gaps in the others",
    "missing_limit": "drop features that are missing in more than this share of rows",
    "reach": "share of the radius that is searched for oversampling neighbours; 1 is exact, 0.5 far cheaper",
    "model": "name of the model",
    "store": "folder of saved runs that holds the model; by default it is in the data folder's model_nodes",
    "threshold": "refuse credit above this default probability",
    "delivery": "name of this delivery; one that was applied before is skipped",
    "column": "the column that holds the default probability",
    "every": "keep running at this interval, such as '1 minute'; by default stop when all input is worked off",
}


def extract(
    spark: SparkSession,
    data: str,
    output: str,
    entry_table: str = SCORING_TABLE,
    multi_line: bool = False,
) -> None:
    """Extract a batch of applications and their history records to a data directory."""
    ingestion.extract_batch(spark, data, output, entry_table, multi_line).show(
        truncate=False
    )


def preprocess(
    spark: SparkSession,
    data: str,
    state: str,
    output: str,
    entry_table: str = TRAINING_TABLE,
    clean: bool = True,
    missing_limit: float = DEFAULT_MISSING_THRESHOLD,
) -> None:
    """Build the training feature table and save the preprocessing state for later batches."""
    preprocessing.preprocess_training_data(
        spark, data, state, output, entry_table, clean, missing_limit
    )


def prepare(
    spark: SparkSession,
    data: str,
    state: str,
    output: str,
    entry_table: str = SCORING_TABLE,
) -> None:
    """Build the feature table for a new batch using the saved preprocessing state."""
    preprocessing.preprocess_batch(spark, data, state, output, entry_table)


def train(spark: SparkSession, data: str, output: str, reach: float = 1.0) -> None:
    """Train, evaluate and explain the production model, starting from the raw tables."""
    training.train_production_model(spark, data, output, reach=reach)
    ModelStore(spark, f"{output}/models").load_table(
        training.PRODUCTION_RUN, "metrics"
    ).show(vertical=True)


def select(spark: SparkSession, table: str, output: str) -> None:
    """Compare a baseline and five hyperparameter searches on a quarter of the training table."""
    selection.select_model(read_features(spark, table), ModelStore(spark, output)).show(
        truncate=False
    )


def refit(spark: SparkSession, table: str, searched: str, output: str) -> None:
    """Refit the two best boosted models from 'select' on the full training set."""
    split_table = read_features(spark, table).apply(with_split).checkpoint()
    selection.refit_winners(
        split_table, ModelStore(spark, searched), ModelStore(spark, output)
    )


def study(spark: SparkSession, table: str, output: str) -> None:
    """Search hyperparameters, refit, stack, tune the threshold and explain the selected model."""
    run_study(read_features(spark, table), output).select(
        "stage", "run_name", "cost", "roc_auc"
    ).show(truncate=False)


def tune_threshold(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    data: str = "",
    store: str = "",
) -> None:
    """Compute a model's recall, precision and business cost at each decision threshold."""
    scorer = _load_model(spark, model, data, store)
    scoring.tune_threshold(
        read_features(spark, table, scorer.features), scorer, output
    ).sort("threshold_pct").show(100)


def explain(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    data: str = "",
    store: str = "",
) -> None:
    """Write feature importances, per-applicant attributions and an example explanation for each outcome."""
    tree_model = _load_tree_model(spark, model, data, store)
    importances = explanation.explain_model(
        read_features(spark, table, tree_model.features), tree_model, output
    )
    importances.sort("shap_rank").show(10, truncate=False)


def score(
    spark: SparkSession,
    data: str,
    state: str,
    model: str,
    output: str,
    store: str = "",
    entry_table: str = SCORING_TABLE,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Score a table of applications and write the credit decisions."""
    scorer = _load_model(spark, model, data, store)
    scoring.score_applications(
        spark, data, state, scorer, output, entry_table, threshold
    )


def train_runs(spark: SparkSession, data: str, output: str) -> None:
    """Fit a baseline, four untuned candidates and a stacking ensemble, and save each with its preprocessing state."""
    saved_runs.train_runs(spark, data, ModelStore(spark, output))


def score_run(
    spark: SparkSession,
    data: str,
    store: str,
    model: str,
    output: str,
    entry_table: str = SCORING_TABLE,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Score a table of applications using a saved run of any model type and its preprocessing state."""
    saved_runs.score_runs(
        spark, data, ModelStore(spark, store), [model], output, entry_table, threshold
    )


def archive(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    data: str = "",
    store: str = "",
) -> None:
    """Save the labelled applicants' scores and feature profile as reference data for applicant reports."""
    tree_model = _load_tree_model(spark, model, data, store)
    advice.archive_applicants(
        read_features(spark, table, tree_model.features), tree_model, output
    )


def report(
    spark: SparkSession,
    data: str,
    state: str,
    archive: str,
    model: str,
    output: str,
    store: str = "",
    entry_table: str = SCORING_TABLE,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Write each applicant's decision, feature contributions and comparison with historical loans."""
    tree_model = _load_tree_model(spark, model, data, store)
    advice.report_applicants(
        spark, data, state, archive, tree_model, output, entry_table, threshold
    )


def what_if(
    spark: SparkSession,
    data: str,
    state: str,
    model: str,
    output: str,
    request: str = "",
    store: str = "",
    entry_table: str = SCORING_TABLE,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Show how overriding a single feature value would change an applicant's decision."""
    if request:
        applicant_id, _, override = request.partition(":")
        feature, _, value = override.rpartition("=")
        requests = create_small_dataframe(
            spark, [(int(applicant_id), feature, float(value))], advice.REQUEST_SCHEMA
        )
    else:
        requests = read_table(
            spark, data, "requests", StructType.fromDDL(advice.REQUEST_SCHEMA)
        )
    scorer = _load_model(spark, model, data, store)
    advice.answer_requests(
        spark, data, state, scorer, requests, output, entry_table, threshold
    ).show(truncate=False)


def export_csv(spark: SparkSession, table: str, output: str) -> None:
    """Export a feature table as CSV files, preserving the exact feature names in the headers."""
    write_feature_csv(read_features(spark, table), output, preprocessing.FEATURE_TABLE)


def score_files(
    spark: SparkSession,
    data: str,
    state: str,
    model: str,
    output: str,
    store: str = "",
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Score every valid record in the branches' entry files."""
    scoring.score_entry_files(
        spark, data, state, _load_model(spark, model, data, store), output, threshold
    )


def drift(spark: SparkSession, baseline: str, table: str, output: str) -> None:
    """Check a preprocessed batch's key features for drift from the training table."""
    monitoring.report_feature_drift(spark, baseline, table, output).show(truncate=False)


def merge_files(spark: SparkSession, data: str, delivery: str, output: str) -> None:
    """Upsert new and corrected applications from the entry files into the stored scoring batch."""
    application_store = ingestion.ApplicationStore(spark, output)
    application_store.start_from(read_table(spark, data, SCORING_TABLE))
    application_store.merge(read_table(spark, data, "entry_files"), delivery)


def fold_in_cards(spark: SparkSession, data: str, delivery: str, output: str) -> None:
    """Incrementally update the stored per-applicant card features with a batch of credit card balances."""
    card_store = ingestion.CardFeatureStore(spark, output)
    card_store.fold_in(read_table(spark, data, "credit_card_balance"), delivery)
    write_table(card_store.read().wide(), output, "card_features")


def stream_decisions(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    store: str = "",
    threshold: float = DECISION_THRESHOLD,
    every: str = "",
) -> None:
    """Score a stream of entry files and maintain the latest decision for each applicant."""
    file_stream = read_table_stream(spark, data, "entry_files")
    scorer = _load_model(spark, model, data, store)
    decisions.score_entry_file_stream(
        file_stream, scorer, output, threshold, every
    ).awaitTermination()


def stream_features(
    spark: SparkSession, data: str, state: str, output: str, every: str = ""
) -> None:
    """Build model features from a stream of applications."""
    applications = read_table_stream(spark, data, SCORING_TABLE)
    history = read_tables(spark, data, HISTORY_TABLES)
    preprocessing_state = PreprocessingState.load(spark, state)
    features.start_feature_stream(
        applications, history, preprocessing_state, output, every
    ).awaitTermination()


def stream_repayments(
    spark: SparkSession, data: str, output: str, every: str = ""
) -> None:
    """Update each applicant's repayment features from a stream of payments."""
    features.track_repayments(
        read_table_stream(spark, data, "installments_payments"), output, every
    ).awaitTermination()


def stream_cost(
    spark: SparkSession, data: str, column: str, output: str, every: str = ""
) -> None:
    """Monitor a score's business cost per threshold over a stream of labelled applications."""
    monitors.monitor_cost(
        read_table_stream(spark, data, TRAINING_TABLE), column, output, every
    ).awaitTermination()


def stream_drift(spark: SparkSession, data: str, output: str, every: str = "") -> None:
    """Monitor a stream of entry files for daily drift from the training applications."""
    file_stream = read_table_stream(spark, data, "entry_files")
    baseline = read_table(spark, data, TRAINING_TABLE)
    monitors.monitor_daily_drift(
        file_stream, baseline, output, every
    ).awaitTermination()


COMMANDS = (
    extract,
    preprocess,
    prepare,
    train,
    select,
    refit,
    study,
    tune_threshold,
    explain,
    score,
    train_runs,
    score_run,
    archive,
    report,
    what_if,
    export_csv,
    score_files,
    drift,
    merge_files,
    fold_in_cards,
    stream_decisions,
    stream_features,
    stream_repayments,
    stream_cost,
    stream_drift,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="riskweave", description="Credit-default scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    if "model" in options and not (options["data"] or options["store"]):
        parser.error("say where the model is, with --data or --store")
    options.pop("command")(get_session(), **options)


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    for param in list(inspect.signature(command).parameters.values())[1:]:
        is_bool = param.annotation is bool
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if is_bool
            else {"type": param.annotation}
        )
        required = param.default is param.empty
        help_text = _OPTION_HELP[param.name] + (
            " (default: %(default)s)" if param.default and not required else ""
        )
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag,
            required=required,
            default=param.default,
            help=help_text,
            **type_kwargs,
        )


def _load_model(spark: SparkSession, name: str, data: str, store: str) -> Model:
    return (
        ModelStore(spark, store).load(name).scorer
        if store
        else registered_model(spark, data, name)
    )


def _load_tree_model(
    spark: SparkSession, name: str, data: str, store: str
) -> TreeModel:
    model = _load_model(spark, name, data, store)
    if not isinstance(model, TreeModel):
        raise ValueError(
            f"Only tree models can be explained, and the run {name!r} is not one"
        )
    return model
