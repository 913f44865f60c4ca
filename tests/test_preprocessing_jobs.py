from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskweave.features.related import RelatedTables
from riskweave.operators.reshape import unpivot_by_type
from riskweave.plans.ingestion import ApplicationStore, extract_batch
from riskweave.plans.preprocessing import (
    PreprocessingState,
    fit_preprocessing,
    find_missing_columns,
)
from riskweave.queries.ingestion_sql import MERGED_APPLICATIONS
from riskweave.sources.csv_files import write_csv
from riskweave.sources.tables import MissingColumnsError, read_table
from tests.helpers import (
    assert_same_rows,
    get_scanned_columns,
    get_physical_plan,
    run_sql,
)


@pytest.fixture(scope="module")
def state(spark, tiny_dir):
    return fit_preprocessing(
        RelatedTables.load(spark, tiny_dir, "application_train"), missing_limit=0.3
    )[0]


@pytest.fixture(scope="module")
def batch(spark, tiny_dir):
    return RelatedTables.load(spark, tiny_dir, "application_test")


@pytest.fixture(scope="module")
def prepared(state, batch):
    return state.prepare(batch).checkpoint().long()


def test_save_overwrites_existing_state(spark, state, tmp_path):
    for saved_state in (state, replace(state, cleaning=None, decimals=2)):
        saved_state.save(spark, str(tmp_path))
        assert PreprocessingState.load(spark, str(tmp_path)) == saved_state


def test_single_row_batch_matches_full_batch(state, batch, prepared):
    is_first = F.col("sk_id_curr") == batch.applications.first().sk_id_curr
    single_row_features = state.prepare(
        RelatedTables.of(batch.applications.where(is_first), batch.history)
    )
    assert list(single_row_features.names) == state.final_columns
    assert_same_rows(single_row_features.long(), prepared.where(is_first))


def test_results_match_with_broadcast_disabled(state, batch, prepared):
    non_broadcast_batch = RelatedTables.of(
        batch.applications, batch.history, max_broadcast=0
    )
    assert_same_rows(state.prepare(non_broadcast_batch).long(), prepared)
    assert_same_rows(
        find_missing_columns(state.encodings, non_broadcast_batch),
        find_missing_columns(state.encodings, batch),
    )


def test_csv_input_matches_parquet_input(spark, state, batch, prepared, tmp_path):
    for name, df in {"batch": batch.applications, **batch.history}.items():
        write_csv(df.toDF(*map(str.upper, df.columns)), str(tmp_path), name)
    assert_same_rows(
        state.prepare(RelatedTables.load(spark, str(tmp_path), "batch")).long(),
        prepared,
    )


def test_missing_required_numeric_column_raises(state, batch):
    without_credit = replace(batch, applications=batch.applications.drop("amt_credit"))
    with pytest.raises(
        MissingColumnsError, match="amt_credit, income_credit_perc, payment_rate"
    ):
        state.prepare(without_credit)


def test_categorical_and_dropped_numeric_columns_are_optional(state, batch):
    reduced_batch = replace(
        batch, applications=batch.applications.drop("ext_source_1", "occupation_type")
    )
    long_df = state.prepare(
        reduced_batch,
        [name for name in state.final_columns if name.startswith("occupation_type")],
    ).long()
    assert long_df.select("value").distinct().collect() == [(0,)]
    report = dict(find_missing_columns(state.encodings, reduced_batch).collect())
    assert [name for name, fillable in report.items() if not fillable] == [
        "ext_source_1"
    ]
    assert {row.feature for row in long_df.collect()} <= set(report)


def test_prepare_avoids_python_udfs_cross_joins_and_windows(state, batch):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window",
        get_physical_plan(state.prepare(batch).rows),
    )


def test_prepare_scans_only_inputs_of_requested_features(state, batch):
    scanned_columns = get_scanned_columns(
        state.prepare(batch, ["payment_rate", "pos_sk_dpd_mean"]).rows
    )
    assert scanned_columns == {
        "sk_id_curr",
        "code_gender",
        "amt_annuity",
        "amt_credit",
        "sk_dpd",
    }


def test_extract_batch_refuses_to_overwrite_source(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        extract_batch(spark, str(tmp_path), f"{tmp_path}/")


def test_entry_file_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "entry_files")
    store = ApplicationStore(spark, str(tmp_path))
    store.merge(files.where("day(sent_at) > 15"), "late")
    store.start_from(read_table(spark, odd_dir, "application_test"))
    store.merge(files.where("day(sent_at) <= 20"), "early")
    long_df = unpivot_by_type(store.read(), ["sk_id_curr", "file_id", "line_no"])
    assert_same_rows(long_df, run_sql(MERGED_APPLICATIONS, odd_dir))
