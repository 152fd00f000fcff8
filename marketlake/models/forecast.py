"""One-step-ahead forecasts from lagged rolling means (the HAR model: Corsi, J. Fin. Econometrics, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.domain import TimeLike, to_utc
from marketlake.functions.numbers import is_finite
from marketlake.operators.series import in_sequence, with_rolling_columns
from marketlake.session import stage, new_scratch_path

# Strength of the ridge prior, in equivalent training rows. It shrinks the coefficients towards equal weights.
_PRIOR_ROWS = 10

# Tasks sum the normal equations in nondeterministic order; rounding masks the resulting floating-point noise.
_DECIMALS = 10

_MODEL_SCHEMA = (
    "lookbacks array<int>, weights array<double>, intercept double, n_rows bigint"
)


@dataclass(frozen=True)
class Forecaster:
    """A linear model pooled across all series, with one lagged rolling mean feature per entry in ``lookbacks``."""

    keys: Sequence[str]
    lookbacks: Sequence[int]
    min_history: int
    lowest: float | None = None

    def features(self, series: DataFrame) -> DataFrame:
        """Build lagged features for each ``actual`` value, dropping the first row of each series."""

        def lagged_means(window: WindowSpec) -> dict[str, Column]:
            return {
                "means": F.array(
                    *(
                        F.avg("actual").over(window.rowsBetween(-n, -1))
                        for n in self.lookbacks
                    )
                )
            }

        sequenced = in_sequence(
            series.select(*self.keys, "timestamp", "actual"), self.keys, "actual"
        )
        with_means = with_rolling_columns(
            sequenced, self.keys, max(self.lookbacks) + 1, lagged_means
        )
        return with_means.where("position > 0").withColumnRenamed(
            "previous_actual", "naive"
        )

    def train(self, features: DataFrame, model_dir: str) -> None:
        """Fit a ridge regression and save it to ``model_dir``, which must not exist. No minimum row count applies."""
        n_inputs = len(self.lookbacks)
        inputs = [F.col("means")[i] for i in range(n_inputs)]
        terms = [*inputs, F.col("actual") - sum(inputs) / n_inputs]
        n_rows, means, moments = features.agg(
            F.count("*"),
            F.array(*map(F.avg, terms)),
            F.array(*(F.covar_pop(*pair) for pair in product(inputs, terms))),
        ).first()
        means, moments = (
            np.nan_to_num(np.array(stats, float), posinf=0, neginf=0)
            for stats in (means, moments)
        )
        covariance, residual_cov = np.split(
            moments.reshape(n_inputs, -1), [n_inputs], axis=1
        )
        ridge = _PRIOR_ROWS * np.trace(covariance) / n_inputs * np.eye(n_inputs)
        weight_delta = (
            np.linalg.pinv(n_rows * covariance + ridge) @ (n_rows * residual_cov)
        ).ravel()
        intercept = (
            means[-1] * n_rows / (n_rows + _PRIOR_ROWS) - weight_delta @ means[:-1]
        )
        model = (
            list(self.lookbacks),
            (1 / n_inputs + weight_delta).tolist(),
            float(intercept),
            n_rows,
        )
        row = F.struct(*map(F.lit, model)).cast(f"struct<{_MODEL_SCHEMA}>")
        features.sparkSession.range(1, numPartitions=1).select(
            F.inline(F.array(row))
        ).write.parquet(model_dir)

    def predict(self, features: DataFrame, model_dir: str) -> DataFrame:
        """Add the saved model's ``forecast``, falling back to the previous value if extreme inputs overflow it."""
        model = (
            features.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_dir).first()
        )
        if model.lookbacks != list(self.lookbacks):
            raise ValueError(
                f"the model in {model_dir} looks back {model.lookbacks}, not {list(self.lookbacks)}"
            )
        linear = (
            sum(weight * F.col("means")[i] for i, weight in enumerate(model.weights))
            + model.intercept
        )
        fitted = F.when(
            is_finite("forecast"), F.round("forecast", _DECIMALS)
        ).otherwise(F.col("naive"))
        return features.withColumn("forecast", linear).withColumn(
            "forecast", F.greatest(fitted, F.lit(self.lowest))
        )

    def backtest(
        self, series: DataFrame, split: TimeLike, model_dir: str | None = None
    ) -> DataFrame:
        """Train on rows before ``split`` and forecast the rest, with the previous value as the ``naive`` baseline."""
        model_dir = model_dir or new_scratch_path(series.sparkSession, "model")
        features = stage(self.features(series))
        is_train = F.col("timestamp") < F.lit(to_utc(split))
        test_df = features.where(~is_train & (F.col("position") >= self.min_history))
        self.train(features.where(is_train), model_dir)
        return self.predict(test_df, model_dir).select(
            *self.keys, "timestamp", "actual", "naive", "forecast"
        )
