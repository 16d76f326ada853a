"""Ridge regression and its cross-validated penalty search from per-fold Gram matrices.

One pass over the rows builds, for every fold, the cross-product matrix of
``[1, features, label]``. Every fit (each penalty, each set of training
folds, the final refit) and every held-out R2 then follows from these small
matrices, so 13 penalties times 5 folds cost one scan instead of 66.

Without one-hot blocks the matrices are small and solved on the driver
(``cross_validate``). Codes grow in number with the data, so a design that has
them is solved in tasks, one for each fold (``cross_validate_in_tasks``), and
only scores and weights reach the driver.

Features are dense numeric columns plus one-hot blocks given as category
indices. Each task reduces its rows to sparse (fold, i, j, value) entries;
Spark sums them with a partial aggregate, so what moves is bounded by the
number of features squared, not by the rows. The ridge objective is
``SSE + alpha * |w|^2`` on features standardised with the training mean and
population deviation (a constant feature gets weight 0); the intercept is
not penalised. Standardising does not change the fit's predictions beyond
the penalty's scale, so it is applied to the matrices, not to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALPHAS_WIDE = [10.0**k for k in range(-6, 7)]


@dataclass
class Design:
    """Feature layout: dense columns, then one-hot blocks of given sizes."""

    dense: list[str]
    blocks: list[tuple[str, int]] = field(default_factory=list)  # (index column, size)

    @property
    def n_features(self) -> int:
        return len(self.dense) + sum(s for _, s in self.blocks)

    @property
    def size(self) -> int:
        """Length of the augmented vector [1, features, label]."""
        return self.n_features + 2

    def offsets(self) -> list[int]:
        off, out = 1 + len(self.dense), []
        for _, s in self.blocks:
            out.append(off)
            off += s
        return out


_GRAM_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("v", T.DoubleType()),
    ]
)


# Rows of a matrix whose entries leave a task together.
_STRIP = 256


def _partial_grams(design: Design, label: str):
    """mapInPandas body: per task, upper-triangle Gram entries per fold, without the zeros.

    Rows come sorted by fold, so a task holds one matrix at a time: features squared numbers, whatever the rows.
    The closure captures only plain values, so executors need not import this package.
    """
    dense_cols = list(design.dense)
    block_cols = [str(c) for c, _ in design.blocks]
    sizes = [int(s) for _, s in design.blocks]
    offsets = design.offsets()
    size, d = design.size, len(design.dense)
    plain = np.array([*range(d + 1), size - 1])

    def entries(fold, g):
        for top in range(0, size, _STRIP):
            i, j = np.nonzero(np.triu(g[top : top + _STRIP], top))
            yield pd.DataFrame({"fold": np.int32(fold), "i": (i + top).astype(np.int32), "j": j.astype(np.int32), "v": g[i + top, j]})

    def run(batches):
        current, g = None, np.zeros((size, size))
        for pdf in batches:
            for fold, part in pdf.groupby("fold"):
                if fold != current:
                    if current is not None:
                        yield from entries(current, g)
                        g[:] = 0
                    current = fold
                a = np.ones((len(part), d + 2))
                if d:
                    a[:, 1 : d + 1] = part[dense_cols].to_numpy(dtype=float)
                a[:, d + 1] = part[label].to_numpy(dtype=float)
                g[np.ix_(plain, plain)] += a.T @ a
                index = [part[c].to_numpy(dtype=np.int64) for c in block_cols]
                for b, (one, at) in enumerate(zip(index, offsets)):
                    known = one >= 0
                    for k, position in enumerate(plain):
                        sums = np.bincount(one[known], weights=a[known, k], minlength=sizes[b])
                        if position < at:
                            g[position, at : at + sizes[b]] += sums
                        else:
                            g[at : at + sizes[b], position] += sums
                    for other, at2 in zip(index[b:], offsets[b:]):
                        both = known & (other >= 0)
                        np.add.at(g, (at + one[both], at2 + other[both]), 1.0)
        if current is not None:
            yield from entries(current, g)

    return run


def gram_entries(df: DataFrame, design: Design, label: str, fold: Column) -> DataFrame:
    """Upper-triangle entries (fold, i, j, v) of the Gram matrices of ``[1, features, label]`` per fold, without the zeros.

    Rows with a NULL label or dense feature are left out; a NULL or unseen
    category contributes nothing to its block.
    """
    cols = design.dense + [c for c, _ in design.blocks]
    rows = df.select(fold.alias("fold"), *[F.col(c).cast("double") for c in design.dense],
                     *[F.coalesce(F.col(c), F.lit(-1)).cast("long").alias(c) for c, _ in design.blocks],
                     F.col(label).cast("double").alias("_y"))
    rows = rows.dropna(subset=design.dense + ["_y"])
    partial = rows.select("fold", *cols, "_y").sortWithinPartitions("fold").mapInPandas(_partial_grams(design, "_y"), _GRAM_SCHEMA)
    return partial.groupBy("fold", "i", "j").agg(F.sum("v").alias("v"))


def fold_grams(df: DataFrame, design: Design, label: str, fold: Column, n_folds: int = 5) -> np.ndarray:
    """Array ``[n_folds, P, P]`` of the Gram matrices that ``gram_entries`` lists."""
    summed = gram_entries(df, design, label, fold).toPandas()
    p = design.size
    g = np.zeros((n_folds, p, p))
    if len(summed):
        f = summed["fold"].to_numpy()
        i = summed["i"].to_numpy()
        j = summed["j"].to_numpy()
        v = summed["v"].to_numpy()
        g[f, i, j] = v
        g[f, j, i] = v
    return g


@dataclass
class RidgeFit:
    intercept: float
    weights: np.ndarray  # raw-scale weights, one per feature
    alpha: float
    scale: np.ndarray  # standard deviation used per feature (0 means dropped)


def _moments(g: np.ndarray):
    n = g[0, 0]
    sx = g[0, 1:-1]
    sy = g[0, -1]
    xx = g[1:-1, 1:-1]
    xy = g[1:-1, -1]
    return n, sx, sy, xx, xy


def _deviation(n: float, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Population deviation from row count, sums and sums of squares; 0 for constant features."""
    mean = sums / n
    var = np.clip(squares / n - mean * mean, 0, None)
    sd = np.sqrt(var)
    sd[var <= 1e-12 * (mean * mean + 1.0)] = 0.0
    return sd


def feature_scale(g: np.ndarray, override: dict[int, float] | None = None) -> np.ndarray:
    """Population deviation of each feature from a Gram matrix, with optional fixed values."""
    n, sx, _, xx, _ = _moments(g)
    sd = _deviation(n, sx, np.diag(xx))
    if override:
        for k, v in override.items():
            sd[k] = v or 0.0
    return sd


def listed_feature_scale(entries: DataFrame, design: Design) -> np.ndarray:
    """``feature_scale`` over all folds from ``gram_entries``; only the sums and sums of squares are collected."""
    needed = entries.where("i = 0 or i = j").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    sums, squares = np.zeros(design.size), np.zeros(design.size)
    top, diagonal = needed[needed["i"] == 0], needed[needed["i"] == needed["j"]]
    sums[top["j"]] = top["v"]
    squares[diagonal["j"]] = diagonal["v"]
    return _deviation(sums[0], sums[1:-1], squares[1:-1])


class RidgeSolver:
    """Minimises SSE + alpha * |w_z|^2 with z = x / scale for any alpha; features with scale 0 get weight 0.

    The matrix is decomposed once, so each further penalty costs two products.
    """

    def __init__(self, g: np.ndarray, scale: np.ndarray):
        n, sx, sy, xx, xy = _moments(g)
        self.scale, self.mean, self.label_mean = scale, sx / n, sy / n
        self.keep = scale > 0
        s, mean = scale[self.keep], self.mean[self.keep]
        # In place: with many one-hot codes each copy counts.
        self.a = xx[np.ix_(self.keep, self.keep)]
        other = np.outer(mean, mean)
        other *= n
        self.a -= other
        self.a /= np.outer(s, s, out=other)
        self.b = (xy - n * self.mean * self.label_mean)[self.keep] / s
        self.values = None

    def solve(self, alpha: float) -> RidgeFit:
        w = np.zeros(len(self.scale))
        if self.keep.any() and np.isfinite(self.a).all():
            if alpha > 0:
                if self.values is None:
                    self.values, self.vectors = np.linalg.eigh(self.a)
                wz = self.vectors @ ((self.vectors.T @ self.b) / (np.maximum(self.values, 0) + alpha))
            else:
                wz = np.linalg.lstsq(self.a, self.b, rcond=None)[0]
            w[self.keep] = wz / self.scale[self.keep]
        return RidgeFit(float(self.label_mean - self.mean @ w), w, alpha, self.scale)


def solve_ridge(g: np.ndarray, alpha: float, scale: np.ndarray) -> RidgeFit:
    return RidgeSolver(g, scale).solve(alpha)


def score_r2(g: np.ndarray, fit: RidgeFit) -> float | None:
    """Held-out R2 of a fit from the held-out rows' Gram matrix."""
    n = g[0, 0]
    if n < 2:
        return None
    v = np.concatenate([[-fit.intercept], -fit.weights, [1.0]])
    sse = float(v @ g @ v)
    sst = g[-1, -1] - g[0, -1] ** 2 / n
    if sst <= 1e-12 * max(g[-1, -1], 1.0):
        return 1.0 if abs(sse) <= 1e-9 * max(g[-1, -1], 1.0) else 0.0
    return 1.0 - sse / sst


@dataclass
class SearchResult:
    fit: RidgeFit
    table: pd.DataFrame  # alpha, mean_r2, min_r2, max_r2, best


def cross_validate(
    grams: np.ndarray, alphas: list[float], scale: np.ndarray | None = None
) -> SearchResult:
    """Mean held-out R2 per alpha over the folds; refit the best on all folds.

    Ties go to the smaller alpha. The feature scale comes from all training
    rows, as a scaler fitted once before folding would.
    """
    total = grams.sum(axis=0)
    sc = feature_scale(total) if scale is None else scale
    scores = [_held_out_scores(total - g, g, alphas, sc) for g in grams]
    table = _score_table(alphas, np.array(scores))
    return SearchResult(solve_ridge(total, alphas[int(table["best"].argmax())], sc), table)


def _held_out_scores(rest: np.ndarray, held_out: np.ndarray, alphas: list[float], scale: np.ndarray) -> list[float]:
    """R2 on the held-out rows for each penalty, NaN where there are too few of them."""
    solver = RidgeSolver(rest, scale)
    scores = [score_r2(held_out, solver.solve(a)) for a in alphas]
    return [np.nan if s is None else s for s in scores]


def _score_table(alphas: list[float], scores: np.ndarray) -> pd.DataFrame:
    """Mean, smallest and largest of the folds' scores ``[fold, alpha]`` for each penalty, the best one marked."""
    rows = [(a, float(np.nanmean(vals)), float(np.nanmin(vals)), float(np.nanmax(vals))) for a, vals in zip(alphas, scores.T)]
    table = pd.DataFrame(rows, columns=["alpha", "mean_r2", "min_r2", "max_r2"])
    best_i = int(np.argmax(table["mean_r2"].to_numpy()))  # first maximum: smallest alpha
    table["best"] = [i == best_i for i in range(len(table))]
    return table


def _solve_part(size: int, n_folds: int, alphas: list[float], scale: np.ndarray):
    """mapInPandas body: a task gets the matrix entries of one part and fits every penalty to them.

    Part k below ``n_folds`` leaves out fold k and gives the scores on it; part ``n_folds`` has all rows and gives the fits.
    """

    def run(batches):
        part, rest, held_out = None, np.zeros((size, size)), None
        for pdf in batches:
            if part is None:
                part = int(pdf["part"].iloc[0])
                held_out = np.zeros((size, size)) if part < n_folds else None
            i, j = pdf["i"].to_numpy(), pdf["j"].to_numpy()
            rest[i, j] = rest[j, i] = pdf["rest"].to_numpy()
            if held_out is not None:
                held_out[i, j] = held_out[j, i] = pdf["held_out"].to_numpy()
        if part is None:
            return
        if held_out is not None:
            scores = _held_out_scores(rest, held_out, alphas, scale)
            yield pd.DataFrame({"part": part, "alpha": alphas, "score": scores, "intercept": np.nan, "weights": [[]] * len(alphas)})
        else:
            solver = RidgeSolver(rest, scale)
            for fit in map(solver.solve, alphas):
                yield pd.DataFrame({"part": [part], "alpha": [fit.alpha], "score": [np.nan], "intercept": [fit.intercept], "weights": [fit.weights]})

    return run


def cross_validate_in_tasks(entries: DataFrame, design: Design, alphas: list[float], scale: np.ndarray, n_folds: int = 5) -> SearchResult:
    """``cross_validate`` from ``gram_entries``, with a task for each fold and one for all rows. No matrix reaches the driver."""
    by_fold = entries.groupBy("i", "j").agg(*[F.sum(F.when(F.col("fold") == k, F.col("v")).otherwise(0.0)).alias(f"v{k}") for k in range(n_folds)])
    parts = by_fold.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_folds))))
    held_out = sum((F.when(F.col("part") == k, F.col(f"v{k}")).otherwise(0.0) for k in range(n_folds)), F.lit(0.0))
    rest = sum((F.when(F.col("part") != k, F.col(f"v{k}")).otherwise(0.0) for k in range(n_folds)), F.lit(0.0))
    solved = (
        parts.select("part", "i", "j", rest.alias("rest"), held_out.alias("held_out"))
        .repartitionById(n_folds + 1, F.col("part"))
        .mapInPandas(_solve_part(design.size, n_folds, list(alphas), scale), "part int, alpha double, score double, intercept double, weights array<double>")
        .toPandas()
    )
    scores = np.full((n_folds, len(alphas)), np.nan)
    for k, found in solved[solved["part"] < n_folds].groupby("part"):
        scores[k] = found.set_index("alpha")["score"].reindex(alphas)
    table = _score_table(alphas, scores)
    alpha = alphas[int(table["best"].argmax())]
    found = solved[(solved["part"] == n_folds) & (solved["alpha"] == alpha)]
    # Without a single row there is nothing to predict from.
    intercept, weights = (found["intercept"].iloc[0], found["weights"].iloc[0]) if len(found) else (np.nan, np.zeros(design.n_features))
    return SearchResult(RidgeFit(float(intercept), np.array(weights, dtype=float), alpha, scale), table)


def prediction_column(design: Design, fit: RidgeFit) -> Column:
    """The fitted line as a JVM expression over dense columns and category index columns."""
    expr = F.lit(fit.intercept)
    for k, c in enumerate(design.dense):
        if fit.weights[k] != 0:
            expr = expr + F.col(c).cast("double") * F.lit(float(fit.weights[k]))
    off = len(design.dense)
    for c, size in design.blocks:
        if size:
            weights = F.lit([float(w) for w in fit.weights[off : off + size]])
            expr = expr + F.when(F.col(c) >= 0, F.element_at(weights, F.col(c) + 1)).otherwise(F.lit(0.0))
        off += size
    return expr
