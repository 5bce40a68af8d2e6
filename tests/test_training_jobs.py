"""Tests for the training jobs, using the exact SVM as a reference."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from marginfold.ml.classifier import fit_raw
from marginfold.operators.validation import filter_valid_rows
from marginfold.passengers import (
    LABELLED,
    COLUMN_ROLES,
    SAVED_MODELS,
    SCORING,
    SEARCH_TRIALS,
    SUPPORT_VECTORS,
)
from marginfold.plans import features, feed, feed_sql, promotion, splits, studies_sql
from marginfold.sources.outputs import Outputs
from tests import exact
from tests.helpers import assert_same_rows, run_sql, write_table

pytestmark = pytest.mark.slow


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toPandas().set_index("passenger_id", verify_integrity=True)


@pytest.fixture(scope="module")
def raw(medium_dir):
    return exact.read_labeled_rows(medium_dir, "labelled_passengers")


@pytest.fixture(scope="module")
def cleaned(spark, medium_dir, raw):
    return exact.clean_features(raw, raw).join(
        to_indexed_pandas(splits.stratified_split(spark, medium_dir)).split_name
    )


@pytest.fixture(scope="module")
def sides(cleaned):
    return (
        cleaned[cleaned.split_name == "train"],
        cleaned[cleaned.split_name == "holdout"],
    )


@pytest.fixture(scope="module")
def scoring(medium_dir, raw):
    return exact.clean_features(
        exact.read_labeled_rows(medium_dir, "scoring_passengers"), raw
    )


@pytest.fixture(scope="module")
def machine(cleaned):
    return exact.fit_exact_svm(exact.encode(cleaned, cleaned), cleaned.label)


@pytest.fixture(scope="module")
def recorded_best(medium_dir):
    query = f"SELECT c, gamma FROM ({studies_sql.BEST_TRIALS}) ORDER BY cv_accuracy DESC NULLS LAST, study_id"
    return run_sql(query, medium_dir).to_pylist()[0]


def test_narrow_kernel_with_high_penalty_approximates_exact_svm(
    spark, medium_dir, cleaned, scoring
):
    fit = fit_raw(
        filter_valid_rows(LABELLED.read(spark, medium_dir), COLUMN_ROLES),
        COLUMN_ROLES,
        c=100.0,
        gamma=1.0,
    )
    predicted = to_indexed_pandas(
        fit.model.transform(
            filter_valid_rows(SCORING.read(spark, medium_dir), COLUMN_ROLES)
        )
    ).predicted
    assert (
        exact.agreement_rate(predicted, exact.margins(cleaned, scoring, 100.0, 1.0))
        >= 0.9
    )
    assert fit.record(spark).select("n_vectors", "at_ceiling").first() == (2000, True)


def test_promotion_saves_better_model_once_and_skips_equal_model(
    spark, small_dir, tmp_path
):
    for table in (LABELLED, SCORING, SEARCH_TRIALS, SAVED_MODELS):
        shutil.copyfile(table.path(small_dir), table.path(tmp_path))
    vectors = pd.read_parquet(SUPPORT_VECTORS.path(small_dir))
    vectors.assign(weight=-vectors.weight).to_parquet(SUPPORT_VECTORS.path(tmp_path))
    for _ in range(2):
        first_result = to_indexed_pandas(
            promotion.promote_model(spark, str(tmp_path), tmp_path / "out")
        )
    outputs = Outputs(spark, tmp_path / "out")
    saved_tables = {
        table: outputs[table.name].read().toPandas()
        for table in (SAVED_MODELS, SUPPORT_VECTORS)
    }
    assert (
        first_result.promoted.all()
        and (first_result.predicted == first_result.new_predicted).all()
    )
    assert sorted(saved_tables[SAVED_MODELS].model_id) == [
        *sorted(set(vectors.model_id)),
        vectors.model_id.max() + 1,
    ]
    assert saved_tables[SUPPORT_VECTORS].vector_id.is_unique
    assert (
        outputs["predictions"].read().count()
        == (first_result.dataset == "scoring").sum()
        == first_result.label.isna().sum()
    )

    for table, pdf in saved_tables.items():
        pdf.to_parquet(table.path(tmp_path))
    second_result = to_indexed_pandas(
        promotion.promote_model(spark, str(tmp_path), tmp_path / "next")
    ).loc[first_result.index]
    assert (
        not second_result.promoted.any()
        and (second_result.old_predicted == first_result.new_predicted).all()
    )
    assert Outputs(spark, tmp_path / "next")["saved_models"].read().count() == len(
        saved_tables[SAVED_MODELS]
    )


def test_feature_map_inner_products_approximate_kernel(
    spark, medium_dir, cleaned, scoring, machine, tmp_path
):
    result = to_indexed_pandas(
        features.kernel_feature_map(spark, medium_dir, tmp_path)
    ).loc[cleaned.index]
    mapped = np.stack(result.mapped)
    points = exact.encode(cleaned, cleaned)

    assert (
        np.abs(
            mapped[::10] @ mapped.T - exact.kernel(points[::10], points, machine.gamma)
        ).mean()
        < 0.01
    )
    assert len(np.unique(mapped, axis=0)) <= len(np.unique(points, axis=0))

    saved_model = PipelineModel.load(
        Outputs(spark, tmp_path)["kernel_map"].current_path()
    )
    scoring_result = to_indexed_pandas(
        saved_model.transform(
            filter_valid_rows(SCORING.read(spark, medium_dir), COLUMN_ROLES)
        )
    ).loc[scoring.index]
    expected = exact.kernel(points[::10], exact.encode(scoring, cleaned), machine.gamma)
    assert (
        np.abs(mapped[::10] @ np.stack(scoring_result.mapped).T - expected).mean()
        < 0.01
    )


def test_saved_encoder_reproduces_written_feature_vectors(spark, awkward_dir, tmp_path):
    features.feature_matrix(spark, awkward_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)
    encoder = PipelineModel.load(outputs["encoding"].current_path())
    encoded_df = encoder.transform(
        filter_valid_rows(SCORING.read(spark, awkward_dir), COLUMN_ROLES)
    )
    assert_same_rows(
        encoded_df.select("passenger_id", "features"), outputs["scoring"].read()
    )


def test_retraining_learns_from_reported_outcomes(spark, small_dir, tmp_path):
    result = feed.retrain_with_outcomes(spark, small_dir, tmp_path)
    assert_same_rows(result.drop("predicted"), run_sql(feed_sql.FEED_LABELS, small_dir))

    result = to_indexed_pandas(result)
    events = pd.read_parquet(f"{small_dir}/passenger_feed.parquet").drop_duplicates(
        "event_id"
    )
    events = events.merge(result[["event_id", "label"]]).set_index("passenger_id")
    train = pd.concat(
        [
            events.dropna(subset="label"),
            exact.read_labeled_rows(small_dir, "labelled_passengers"),
        ]
    )
    train = train[~train.index.duplicated()]
    expected_margins = exact.margins(
        exact.clean_features(train, train), exact.clean_features(events, train)
    )
    assert exact.agreement_rate(result.predicted, expected_margins) > 0.97


def test_retraining_prefers_event_labels_and_retains_previous_models(
    spark, awkward_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    result = feed.retrain_with_outcomes(spark, awkward_dir, tmp_path)
    assert_same_rows(
        result.drop("predicted"), run_sql(feed_sql.FEED_LABELS, awkward_dir)
    )
    reported_labels = to_indexed_pandas(result).label.dropna()
    assert (
        to_indexed_pandas(outputs["training_rows"].read()).label[reported_labels.index]
        == reported_labels
    ).all()

    first_model_path = outputs["model"].current_path()
    feed.retrain_with_outcomes(spark, awkward_dir, tmp_path)
    assert outputs["model"].current_path() != first_model_path
    assert len(PipelineModel.load(first_model_path).stages) == 3
