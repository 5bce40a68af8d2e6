"""Deterministic train/holdout splits and cross-validation folds for the valid labelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginfold.operators.profiling import class_shares
from marginfold.operators.reshape import union_all
from marginfold.operators.sampling import (
    HOLDOUT_FRACTION,
    N_FOLDS,
    SEED,
    assign_stratified_folds,
    assign_stratified_split,
    assign_hash_split,
)
from marginfold.passengers import KEY, COLUMN_ROLES
from marginfold.plans.inputs import read_valid_labelled
from marginfold.sources.outputs import Outputs


def stratified_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly hold out exactly ``holdout_share`` of the rows, stratified by label. Writes ``train`` and ``holdout``."""
    split_df = assign_stratified_split(
        read_valid_labelled(spark, input_dir), COLUMN_ROLES.keys, holdout_share, seed
    )
    splits = {
        split_name: split_df.filter(split_df.split_name == split_name)
        for split_name in ("train", "holdout")
    }
    written_splits = Outputs(spark, output_dir).replace(**splits)
    return union_all(written_splits.values()).select(KEY, "label", "split_name")


def stratified_folds(
    spark: SparkSession,
    input_dir: str,
    n_folds: int = N_FOLDS,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign the train split to ``n_folds`` stratified folds of equal size. Holdout rows have a null fold."""
    folds_df = assign_stratified_folds(
        read_valid_labelled(spark, input_dir),
        COLUMN_ROLES.keys,
        n_folds,
        holdout_share,
        seed,
    )
    return folds_df.select(KEY, "label", "fold")


def class_distribution(
    spark: SparkSession, input_dir: str, holdout_share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Compute the class distribution overall and within the train and holdout splits."""
    return class_shares(
        assign_stratified_split(
            read_valid_labelled(spark, input_dir), COLUMN_ROLES.keys, holdout_share
        )
    )


def approx_stable_split(
    spark: SparkSession,
    input_dir: str,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out about ``holdout_share`` of the rows by hashing the id, so assignments stay stable as the table grows."""
    split_df = assign_hash_split(
        read_valid_labelled(spark, input_dir), COLUMN_ROLES.keys, holdout_share, seed
    )
    return split_df.select(KEY, "label", "split_name")
