"""Regression scores computed as one conditional aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.functions.columns import clip_at_zero


def _r2(y: Column, p: Column, where: Column | None = None) -> Column:
    """1 - SSE/SST over rows where both are present (and ``where`` holds).

    Constant truth gives 1 when every prediction equals it, else 0; fewer than
    two rows give NULL.
    """
    ok = y.isNotNull() & p.isNotNull()
    if where is not None:
        ok = ok & where
    yy = F.when(ok, y)
    pp = F.when(ok, p)
    n = F.count(yy)
    sse = F.sum(F.pow(yy - pp, 2))
    sst = F.var_pop(yy) * n
    return (
        F.when(n < 2, F.lit(None))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - sse / sst)
    )


def r2_scores(df: DataFrame, truth: str, pred: str, more: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One row: n, raw R2, R2 with both sides clipped at 0, and R2 on truly late rows.

    ``more`` names further R2 scores by their columns of truth and prediction.
    """
    y, p = F.col(truth), F.col(pred)
    return df.agg(
        F.count(F.when(y.isNotNull() & p.isNotNull(), 1)).alias("n"),
        _r2(y, p).alias("r2_raw"),
        _r2(clip_at_zero(y), clip_at_zero(p)).alias("r2_clipped"),
        _r2(y, p, y > 0).alias("r2_late_only"),
        *[_r2(F.col(t), F.col(q)).alias(name) for name, (t, q) in (more or {}).items()],
    )


def r2(df: DataFrame, truth: str, pred: str) -> float | None:
    return df.agg(_r2(F.col(truth), F.col(pred)).alias("r2")).first()["r2"]
