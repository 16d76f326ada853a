"""Numeric transforms fitted on training rows: z-scores, powers, Yeo-Johnson, PCA.

Fitting reduces the data to a few numbers with one aggregate; applying is
plain column arithmetic, so a row's result never depends on its batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.columns import decimal_hours
from delaylab.operators.persist import load_params, save_params


@dataclass
class ScalerModel:
    """Per column mean and population standard deviation."""

    stats: dict  # column -> (mean, std)

    def column(self, c: str) -> Column:
        mean, std = self.stats[c]
        if std is None or mean is None:
            return F.lit(None).cast("double")
        if std == 0:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return ((F.col(c) - F.lit(mean)) / F.lit(std)).cast("double")

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """z = (x - mean) / std; a constant column gives 0; NULL stays NULL."""
        return df.withColumns({f"{c}{suffix}": self.column(c) for c in self.stats})


def fit_scaler(train: DataFrame, cols: list[str]) -> ScalerModel:
    """Mean and population std (divide by n) of each column, in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = train.agg(*aggs).first()
    return ScalerModel({c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols})


def power_columns(z: Column, name: str, degree: int) -> list[Column]:
    """``{name}_1`` to ``{name}_{degree}``: powers of an already standardised column."""
    return [F.pow(z, F.lit(float(k))).alias(f"{name}_{k}") for k in range(1, degree + 1)]


TIME_COLUMNS = ["crs_dep_time", "crs_arr_time"]


def with_decimal_hours(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_hours": decimal_hours(c) for c in TIME_COLUMNS})


@dataclass
class TimePolynomialModel:
    scaler: ScalerModel
    degree: int = 6
    decode_first: bool = True

    def save(self, spark: SparkSession, path: str) -> None:
        save_params(spark, {"stats": self.scaler.stats, "degree": self.degree, "decode_first": self.decode_first}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TimePolynomialModel":
        p = load_params(spark, path)
        return cls(ScalerModel({c: tuple(v) for c, v in p["stats"].items()}), p["degree"], p["decode_first"])

    def source_columns(self) -> list[str]:
        return [f"{c}_hours" for c in TIME_COLUMNS] if self.decode_first else list(TIME_COLUMNS)

    def column_names(self) -> list[str]:
        return [f"{c}_{k}" for c in self.source_columns() for k in range(1, self.degree + 1)]

    def columns(self) -> list[Column]:
        out = []
        for c in self.source_columns():
            out += power_columns(self.scaler.column(c), c, self.degree)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        if self.decode_first:
            df = with_decimal_hours(df)
        return df.select("*", *self.columns())


def fit_time_polynomials(train: DataFrame, degree: int = 6, decode_first: bool = True) -> TimePolynomialModel:
    """Powers of z-scored scheduled times; ``decode_first`` turns ``hhmm`` into decimal hours first."""
    src = with_decimal_hours(train) if decode_first else train
    cols = [f"{c}_hours" for c in TIME_COLUMNS] if decode_first else list(TIME_COLUMNS)
    return TimePolynomialModel(fit_scaler(src, cols), degree, decode_first)


# ---------------------------------------------------------------- Yeo-Johnson


def yj_psi(y: Column, lam: float) -> Column:
    """Yeo-Johnson transform of ``y`` for a fixed lambda."""
    if abs(lam) < 1e-12:
        pos = F.log1p(y)
    else:
        pos = (F.pow(y + 1.0, F.lit(lam)) - 1.0) / lam
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-y)
    else:
        neg = -(F.pow(1.0 - y, F.lit(2.0 - lam)) - 1.0) / (2.0 - lam)
    return F.when(y >= 0, pos).otherwise(neg)


def yj_inverse(psi: Column, lam: float) -> Column:
    """Inverse Yeo-Johnson; NULL where it is undefined (lambda outside [0, 2])."""
    if abs(lam) < 1e-12:
        pos = F.expm1(psi)
    else:
        base = lam * psi + 1.0
        pos = F.when(base > 0, F.pow(base, F.lit(1.0 / lam)) - 1.0)
    if abs(lam - 2.0) < 1e-12:
        neg = -F.expm1(-psi)
    else:
        base2 = 1.0 - (2.0 - lam) * psi
        neg = F.when(base2 > 0, 1.0 - F.pow(base2, F.lit(1.0 / (2.0 - lam))))
    return F.when(psi >= 0, pos).otherwise(neg)


@dataclass
class YeoJohnsonModel:
    lam: float
    psi_mean: float
    psi_std: float
    n: int

    def forward(self, y: Column) -> Column:
        return (yj_psi(y, self.lam) - self.psi_mean) / self.psi_std

    def inverse(self, z: Column) -> Column:
        return yj_inverse(z * self.psi_std + self.psi_mean, self.lam)


def yj_psi_by(y: Column, lam: Column) -> Column:
    """Yeo-Johnson transform with lambda given as a column (one expression for many lambdas)."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(y)).otherwise((F.pow(y + 1.0, lam) - 1.0) / lam)
    neg = F.when(F.abs(lam - 2.0) < 1e-12, -F.log1p(-y)).otherwise(
        -(F.pow(1.0 - y, 2.0 - lam) - 1.0) / (2.0 - lam)
    )
    return F.when(y >= 0, pos).otherwise(neg)


def _yj_loglik(values: DataFrame, y: str, w: str, lams: list[float]) -> list[tuple[float, float]]:
    """Log-likelihood at each lambda in one aggregate over (value, count) rows.

    The lambda grid is exploded next to each distinct value, so one small
    expression serves every lambda.
    """
    grid = F.explode(F.array(*[F.lit(float(v)) for v in lams])).alias("_lam")
    rows = values.select(F.col(y).cast("double").alias("_y"), F.col(w).alias("_w"), grid)
    psi = yj_psi_by(F.col("_y"), F.col("_lam"))
    g = rows.groupBy("_lam").agg(
        F.sum("_w").alias("n"),
        F.sum(F.col("_w") * F.signum("_y") * F.log1p(F.abs("_y"))).alias("t"),
        F.sum(F.col("_w") * psi).alias("s"),
        F.sum(F.col("_w") * psi * psi).alias("q"),
    ).collect()
    by = {r["_lam"]: r for r in g}
    out = []
    for lam in lams:
        r = by[float(lam)]
        n, t = float(r["n"]), float(r["t"])
        mean = r["s"] / n
        var = max(r["q"] / n - mean * mean, 0.0)
        ll = -n / 2 * math.log(var) + (lam - 1) * t if var > 0 else -math.inf
        out.append((float(lam), ll))
    return out


def _yj_moments(values: DataFrame, y: str, w: str, lam: float) -> tuple[float, float]:
    """Mean and population std of psi, centred in a second pass for accuracy."""
    psi = yj_psi(F.col(y), lam)
    r = values.agg((F.sum(F.col(w) * psi) / F.sum(w)).alias("m")).first()
    m = r["m"]
    r2 = values.agg((F.sum(F.col(w) * F.pow(psi - m, 2)) / F.sum(w)).alias("v")).first()
    return m, math.sqrt(r2["v"])


def fit_yeo_johnson(
    df: DataFrame, y: str = "arr_delay", lo: float = -4.0, hi: float = 6.0, grid: int = 41, rounds: int = 7
) -> YeoJohnsonModel:
    """Maximum-likelihood lambda by zooming grids; each round is one aggregate.

    The rows are first reduced to (value, count), which is small when values
    repeat (whole minutes). Each round keeps the neighbourhood of the best
    lambda, so the bracket shrinks twentyfold per round.
    """
    values = df.filter(F.col(y).isNotNull()).groupBy(y).agg(F.count(F.lit(1)).cast("double").alias("_w")).cache()
    best = None
    for _ in range(rounds):
        lams = list(np.linspace(lo, hi, grid))
        scores = _yj_loglik(values, y, "_w", lams)
        i = max(range(len(scores)), key=lambda k: scores[k][1])
        best = scores[i][0]
        step = (hi - lo) / (grid - 1)
        if i == 0 or i == grid - 1:
            # Maximum at the edge: move the bracket outward.
            lo, hi = best - (hi - lo), best + (hi - lo)
            continue
        lo, hi = best - step, best + step
    n = int(values.agg(F.sum("_w")).first()[0])
    m, s = _yj_moments(values, y, "_w", best)
    values.unpersist()
    return YeoJohnsonModel(float(best), m, s, n)


def yj_log_likelihood(df: DataFrame, lam: float, y: str = "arr_delay") -> float:
    values = df.filter(F.col(y).isNotNull()).groupBy(y).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    return _yj_loglik(values, y, "_w", [lam])[0][1]


# ------------------------------------------------------------------------ PCA


@dataclass
class PCAModel:
    cols: list[str]
    mean: np.ndarray
    components: np.ndarray  # rows are components, by decreasing eigenvalue
    eigenvalues: np.ndarray

    def ratios(self) -> np.ndarray:
        return self.eigenvalues / self.eigenvalues.sum()

    def projection_columns(self, k: int, prefix: str = "pc") -> list[Column]:
        """Dot product of the centred row with components 1..k, as JVM arithmetic."""
        out = []
        for i in range(k):
            expr = None
            for j, c in enumerate(self.cols):
                term = (F.col(c) - float(self.mean[j])) * float(self.components[i, j])
                expr = term if expr is None else expr + term
            out.append(expr.alias(f"{prefix}{i + 1}"))
        return out


def fit_pca(df: DataFrame, cols: list[str]) -> PCAModel:
    """Eigen-decomposition of the sample covariance matrix of complete rows.

    The cross-product matrix comes from one pass (per-task partial sums added
    up by Spark); only the p x p matrix reaches the driver. Signs are fixed so
    that each component's largest absolute loading is positive.
    """
    from delaylab.operators.ridge import Design, fold_grams

    p = len(cols)
    g = fold_grams(df.select(*cols).dropna(), Design(list(cols)), cols[0], F.lit(0), n_folds=1)[0]
    n = g[0, 0]
    s = g[0, 1 : p + 1]
    xx = g[1 : p + 1, 1 : p + 1]
    mean = s / n
    cov = (xx - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for i in range(p):
        if vecs[i, np.argmax(np.abs(vecs[i]))] < 0:
            vecs[i] = -vecs[i]
    return PCAModel(list(cols), mean, vecs, np.clip(vals, 0, None))
