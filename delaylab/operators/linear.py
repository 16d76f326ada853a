"""Linear delay models: a fitted feature pipeline, a ridge (or least-squares) line, a target transform.

Training reads the rows once to fit the features, once for the per-fold Gram
matrices, and selects the penalty from those matrices. Prediction is one
JVM expression on top of the feature columns.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.columns import clip_at_zero
from delaylab.operators import encoders, features, metrics, ridge, transforms
from delaylab.operators.persist import load_params, save_params
from delaylab.operators.prepare import fold_of

TARGET_COLUMN = "_target"


def target_column(kind: str, label: str, yj: transforms.YeoJohnsonModel | None) -> Column:
    if kind == "raw":
        return F.col(label).cast("double")
    if kind == "clip":
        return clip_at_zero(F.col(label).cast("double"))
    if kind == "yj":
        return yj.forward(F.col(label).cast("double"))
    raise ValueError(kind)


def _blocks(onehot: encoders.OneHotModel | None) -> list[tuple[str, int]]:
    """Index column and size of each one-hot block."""
    return [] if onehot is None else [(f"{c}__index", size) for c, size in zip(onehot.vocab, onehot.block_sizes())]


@dataclass
class LinearModel:
    pipeline: features.FittedPipeline
    design: ridge.Design
    fit: ridge.RidgeFit
    target: str = "raw"
    yj: transforms.YeoJohnsonModel | None = None
    onehot: encoders.OneHotModel | None = None
    cv_table: pd.DataFrame | None = None

    @property
    def alpha(self) -> float | None:
        """The ridge penalty, or None for least squares."""
        return self.fit.alpha or None

    def featurise(self, df: DataFrame) -> DataFrame:
        out = self.pipeline.transform(df)
        if self.onehot is not None:
            out = self.onehot.with_indexes(out)
        return out

    def prediction(self) -> Column:
        """Prediction in the target's space."""
        return ridge.prediction_column(self.design, self.fit)

    def predict(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns plus ``prediction`` (target space) and ``predicted_delay`` (minutes)."""
        feats = self.featurise(df)
        p = self.prediction()
        back = self.yj.inverse(F.col("prediction")) if self.target == "yj" else F.col("prediction")
        cols = keep if keep is not None else df.columns
        return feats.select(*cols, p.alias("prediction")).withColumn("predicted_delay", back)

    def scores(self, df: DataFrame, label: str = "arr_delay") -> dict:
        """R2 scores in minutes, and ``r2_target`` in the space that the line was fitted in, of rows with a prediction."""
        found = self.predict(df, [label]).where(F.col("predicted_delay").isNotNull()).withColumn(TARGET_COLUMN, target_column(self.target, label, self.yj))
        return metrics.r2_scores(found, label, "predicted_delay", {"r2_target": (TARGET_COLUMN, "prediction")}).first().asDict()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its feature steps."""
        self.pipeline.save(spark, f"{path}/pipeline")
        if self.onehot is not None:
            self.onehot.save(spark, f"{path}/onehot")
        params = {
            "dense": self.design.dense,
            "onehot": self.onehot is not None,
            "intercept": self.fit.intercept,
            "weights": self.fit.weights.tolist(),
            "scale": self.fit.scale.tolist(),
            "alpha": self.fit.alpha,
            "target": self.target,
            "yj": None if self.yj is None else asdict(self.yj),
        }
        save_params(spark, params, f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str, *, events: DataFrame | None = None, daily: DataFrame | None = None) -> LinearModel:
        """A saved model, which predicts as it did before. Weather tables are given as to ``FittedPipeline.load``."""
        p = load_params(spark, f"{path}/params")
        onehot = encoders.OneHotModel.load(spark, f"{path}/onehot") if p["onehot"] else None
        return cls(
            features.FittedPipeline.load(spark, f"{path}/pipeline", events=events, daily=daily),
            ridge.Design(p["dense"], _blocks(onehot)),
            ridge.RidgeFit(p["intercept"], np.array(p["weights"]), p["alpha"], np.array(p["scale"])),
            p["target"],
            p["yj"] and transforms.YeoJohnsonModel(**p["yj"]),
            onehot,
        )

    def coefficients(self) -> pd.DataFrame:
        """Feature name, raw-scale weight and weight on the standardised feature."""
        names = list(self.design.dense)
        if self.onehot is not None:
            names += self.onehot.column_names()
        return pd.DataFrame(
            {
                "feature": names,
                "weight": self.fit.weights,
                "coefficient": self.fit.weights * self.fit.scale,
            }
        )


def train_linear(
    train: DataFrame,
    pipeline: features.FeaturePipeline,
    dense: list[str],
    target: str = "raw",
    alphas: list[float] | None = ridge.ALPHAS_WIDE,
    onehot_cols: list[str] | None = None,
    onehot_top_k: dict | None = None,
    label: str = "arr_delay",
    fit_filter: Column | None = None,
    fold: Column | None = None,
) -> LinearModel:
    """Fit features on ``train``, then ridge with the penalty picked by 5-fold CV.

    ``alphas=None`` fits ordinary least squares with no search. ``fit_filter``
    restricts the rows the line is fitted on (features still see all of ``train``).
    """
    yj = transforms.fit_yeo_johnson(train, label) if target == "yj" else None
    fitted, feats = pipeline.fit_transform(train)
    held = feats
    onehot = None
    if onehot_cols:
        onehot = encoders.OneHotEncoder(onehot_cols, onehot_top_k or {}).fit(feats)
        feats = onehot.with_indexes(feats)
    feats = feats.withColumn(TARGET_COLUMN, target_column(target, label, yj))
    design = ridge.Design(list(dense), _blocks(onehot))
    # Dense features are standardised over all training rows, also those the line is not fitted on.
    scaler = transforms.fit_scaler(feats, list(dense))
    if fit_filter is not None:
        feats = feats.filter(fit_filter)
    fold_col = fold if fold is not None else fold_of("id")
    feats = feats.cache()
    if onehot is None:
        grams = ridge.fold_grams(feats, design, TARGET_COLUMN, fold_col)
        base = ridge.feature_scale(grams.sum(axis=0))
    else:
        entries = ridge.gram_entries(feats, design, TARGET_COLUMN, fold_col).persist()
        base = ridge.listed_feature_scale(entries, design)
    scale = base.copy()
    for k, c in enumerate(dense):
        s = scaler.stats[c][1]
        scale[k] = 0.0 if (s is None or base[k] == 0) else s
    feats.unpersist()
    if pipeline.steps:
        held.unpersist()
    if onehot is not None:
        res = ridge.cross_validate_in_tasks(entries, design, [0.0] if alphas is None else list(alphas), scale)
        entries.unpersist()
        fit, table = res.fit, None if alphas is None else res.table
    elif alphas is None:
        fit, table = ridge.solve_ridge(grams.sum(axis=0), 0.0, scale), None
    else:
        res = ridge.cross_validate(grams, list(alphas), scale)
        fit, table = res.fit, res.table
    return LinearModel(fitted, design, fit, target, yj, onehot, table)
