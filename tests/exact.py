"""Brute-force, in-memory reference implementations of cleaning, encoding and the support vector machine."""

from typing import NamedTuple

import numpy as np
import pandas as pd

AMOUNT_COLUMNS = ["room_service", "food_court", "shopping_mall", "spa", "vr_deck"]
CATEGORICAL_COLUMNS = ["home_planet", "cryo_sleep", "destination", "vip"]
NUMERIC_COLUMNS = [*AMOUNT_COLUMNS, "age_group"]


def get_labeled_rows(df: pd.DataFrame) -> pd.DataFrame:
    df = df[
        ~(df.age <= -1)
        & ~((df[AMOUNT_COLUMNS] <= -1) | np.isinf(df[AMOUNT_COLUMNS])).any(axis=1)
    ]
    if "transported" not in df:
        return df
    return df.dropna(subset="transported").assign(
        label=lambda rows: rows.transported.astype(int)
    )


def read_labeled_rows(directory: str, table_name: str) -> pd.DataFrame:
    return get_labeled_rows(
        pd.read_parquet(f"{directory}/{table_name}.parquet")
    ).set_index("passenger_id")


def clean_features(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(
        **{name: np.log1p(df[name].fillna(0)) for name in AMOUNT_COLUMNS},
        **{
            name: np.where(df[name].isna(), train_df[name].mode()[0], df[name])
            for name in CATEGORICAL_COLUMNS
        },
        age_group=np.searchsorted([12, 25, 60], df.age.fillna(train_df.age.median())),
    )


def encode(
    df: pd.DataFrame,
    train_df: pd.DataFrame,
    numeric_columns=NUMERIC_COLUMNS,
    categorical_columns=CATEGORICAL_COLUMNS,
) -> np.ndarray:
    stddevs = (
        train_df[numeric_columns]
        .std(ddof=0)
        .where(train_df[numeric_columns].nunique() > 1, 1)
    )
    indicators = [
        df[name] == value
        for name in categorical_columns
        for value in sorted(train_df[name].unique())
    ]
    return np.column_stack(
        [
            (df[numeric_columns] - train_df[numeric_columns].mean()) / stddevs,
            *indicators,
        ]
    ).astype(float)


def kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    exponents = left @ (2 * gamma * right.T)
    exponents -= gamma * (left**2).sum(axis=1)[:, None]
    exponents -= gamma * (right**2).sum(axis=1)
    return np.exp(exponents, out=exponents)


class ExactSvm(NamedTuple):
    vectors: np.ndarray
    weights: np.ndarray
    intercept: float
    gamma: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (
            kernel(features, self.vectors, self.gamma) @ self.weights + self.intercept
        )

    def objective(
        self, features: np.ndarray, labels: np.ndarray, c: float = 1.0
    ) -> float:
        squared_norm = (
            self.weights @ kernel(self.vectors, self.vectors, self.gamma) @ self.weights
        )
        return squared_norm / 2 + c * hinge_loss(self.margins(features), labels).sum()


def hinge_loss(margins, labels) -> np.ndarray:
    return np.maximum(0, 1 - (2 * np.asarray(labels) - 1) * np.asarray(margins))


def fit_exact_svm(
    features: np.ndarray, labels, c: float = 1.0, gamma: float | None = None
) -> ExactSvm:
    """Solve the dual problem on the full kernel matrix by sequential minimal optimisation."""
    gamma = gamma or 1 / (features.shape[1] * features.var())
    unique_rows, counts = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    features = unique_rows[:, :-1]
    signs = 2 * unique_rows[:, -1] - 1
    kernel_matrix = kernel(features, features, gamma)
    lower_bounds = np.minimum(0, signs * c * counts)
    upper_bounds = np.maximum(0, signs * c * counts)
    weights = np.zeros(len(signs))
    residuals = signs.copy()
    while True:
        up_residuals = np.where(weights < upper_bounds - 1e-12, residuals, -np.inf)
        down_residuals = np.where(weights > lower_bounds + 1e-12, residuals, np.inf)
        up_idx = up_residuals.argmax()
        if up_residuals[up_idx] - down_residuals.min() < 1e-4:
            is_support = weights != 0
            return ExactSvm(
                features[is_support],
                weights[is_support],
                (up_residuals[up_idx] + down_residuals.min()) / 2,
                gamma,
            )
        curvature = np.maximum(2 - 2 * kernel_matrix[up_idx], 1e-12)
        down_idx = (
            np.maximum(up_residuals[up_idx] - down_residuals, 0) ** 2 / curvature
        ).argmax()
        unclipped_step = (residuals[up_idx] - residuals[down_idx]) / curvature[down_idx]
        step = min(
            unclipped_step,
            upper_bounds[up_idx] - weights[up_idx],
            weights[down_idx] - lower_bounds[down_idx],
        )
        weights[[up_idx, down_idx]] += step, -step
        residuals -= step * (kernel_matrix[up_idx] - kernel_matrix[down_idx])


def margins(
    train_df: pd.DataFrame,
    scoring_df: pd.DataFrame,
    c: float = 1.0,
    gamma: float | None = None,
) -> pd.Series:
    """Return the exact SVM's margins for cleaned rows, with the encoding and model fitted on ``train_df``."""
    model = fit_exact_svm(encode(train_df, train_df), train_df.label, c, gamma)
    return pd.Series(model.margins(encode(scoring_df, train_df)), scoring_df.index)


def accuracy(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    c: float = 1.0,
    gamma: float | None = None,
) -> float:
    return agreement_rate(test_df.label, margins(train_df, test_df, c, gamma))


def cv_accuracy(
    folds_df: pd.DataFrame, c: float = 1.0, gamma: float | None = None
) -> float:
    train_df = folds_df.dropna(subset="fold")
    return np.mean(
        [
            accuracy(
                train_df[train_df.fold != k], train_df[train_df.fold == k], c, gamma
            )
            for k in range(5)
        ]
    )


def agreement_rate(predicted: pd.Series, exact_margins: pd.Series) -> float:
    """Return the fraction of predictions that match the sign of the margin. Both series must cover the same rows."""
    assert sorted(predicted.index) == sorted(exact_margins.index)
    return (predicted.astype(bool) == (exact_margins.loc[predicted.index] > 0)).mean()
