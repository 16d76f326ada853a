"""Row selection and splitting: cleaning, late-only rows, outlier trim, sampling, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.functions.columns import md5_bucket
from delaylab.sources.schemas import LABEL, OPERATIONAL_COLUMNS, SPARSE_COLUMNS

SPLIT_SEED = 729
FOLD_SALT = "fold:"
N_FOLDS = 5
# Columns that are filled in at or after departure; a plane's tail number may still change until then.
AFTER_DEPARTURE = {*OPERATIONAL_COLUMNS, *SPARSE_COLUMNS, "cancelled", "diverted"} - {"tail_num"}


def require_known_before_departure(features: list[str]) -> None:
    """Raise when a feature column is known only after departure."""
    late = [c for c in features if c in AFTER_DEPARTURE]
    if late:
        raise ValueError(f"features unknown before departure: {', '.join(late)}")


def clean_training(flights: DataFrame) -> DataFrame:
    """Rows whose eleven operational columns are all present, without the ten sparse columns.

    Removes no outliers. Input must already have NaN turned into NULL.
    """
    present = [c for c in OPERATIONAL_COLUMNS if c in flights.columns]
    cond = None
    for c in present:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    kept = flights.filter(cond) if cond is not None else flights
    return kept.drop(*[c for c in SPARSE_COLUMNS if c in flights.columns])


def late_only(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows that arrived late: label strictly above 0."""
    return df.filter(F.col(label) > 0)


def trim_upper_outliers(df: DataFrame, col: str = LABEL, k: float = 3.0) -> DataFrame:
    """Rows with ``col < k * stddev_samp(col)``: one-sided, not centred on the mean.

    The deviation is one global aggregate, attached as a one-row broadcast.
    """
    s = df.agg(F.stddev_samp(col).alias("_s"))
    return df.crossJoin(F.broadcast(s)).filter(F.col(col) < k * F.col("_s")).drop("_s")


def sample_exact(df: DataFrame, n: int, seed: int = 0, key: str = "id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, repeatable per seed.

    Every row gets a seeded hash of its key; the ``n`` smallest win (ties by key).
    Independent of partitioning and row order. Spark plans this as a top-k
    (``TakeOrderedAndProject``), so only ``n`` rows per task reach the final merge.
    """
    score = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", score).orderBy("_h", key).limit(n).drop("_h")


def split_label(key: str = "id", seed: int = SPLIT_SEED, test_percent: int = 20):
    """Column: 'test' when the md5 bucket of ``'<seed>:' + key`` is below ``test_percent``."""
    return F.when(md5_bucket(f"{seed}:", key, 100) < test_percent, F.lit("test")).otherwise(
        F.lit("train")
    )


def with_split(df: DataFrame, key: str = "id", seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn("split", split_label(key, seed))


def train_rows(df: DataFrame, key: str = "id") -> DataFrame:
    return df.filter(split_label(key) == "train")


def test_rows(df: DataFrame, key: str = "id") -> DataFrame:
    return df.filter(split_label(key) == "test")


def fold_of(key: str = "id", salt: str = FOLD_SALT, folds: int = N_FOLDS):
    """Cross-validation fold from the md5 bucket of ``salt + key``."""
    return md5_bucket(salt, key, folds)


def audit_split(source: DataFrame, train: DataFrame, test: DataFrame, key: str = "id") -> DataFrame:
    """One row of counts: the splits are right when overlap, missing, extra and changed are 0.

    ``changed_rows`` compares the SHA-256 of all columns with that of the source row with
    the same key, so no row is shuffled whole. All counts come from one full outer join on the key.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    whole = F.to_json(F.struct(*[c for c in source.columns if c != key]), {"timestampFormat": micros, "timestampNTZFormat": micros})
    digest = F.unhex(F.sha2(whole, 256))
    tagged = train.select(key, digest.alias("_h"), F.lit(1).alias("_tr"), F.lit(0).alias("_te")).unionByName(
        test.select(key, digest.alias("_h"), F.lit(0).alias("_tr"), F.lit(1).alias("_te"))
    )
    per_key = tagged.groupBy(key).agg(
        F.sum("_tr").alias("_ntr"),
        F.sum("_te").alias("_nte"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_h").alias("_hmin"),
        F.max("_h").alias("_hmax"),
    )
    j = per_key.join(source.select(key, digest.alias("_src"), F.lit(1).alias("_in_src")), key, "full")
    same = (F.col("_hmin") == F.col("_src")) & (F.col("_hmax") == F.col("_src"))
    in_split = F.col("_n").isNotNull()
    in_src = F.col("_in_src").isNotNull()
    changed_rows = F.when(in_split & in_src, F.when(same, 0).otherwise(F.col("_n"))).otherwise(0)
    return j.agg(
        F.count_if(in_src).cast("long").alias("source_rows"),
        F.coalesce(F.sum("_ntr"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("_nte"), F.lit(0)).cast("long").alias("test_rows"),
        F.count_if((F.col("_ntr") > 0) & (F.col("_nte") > 0)).cast("long").alias("overlap_rows"),
        F.count_if(in_src & ~in_split).cast("long").alias("missing_rows"),
        F.count_if(in_split & ~in_src).cast("long").alias("extra_rows"),
        F.coalesce(F.sum(changed_rows), F.lit(0)).cast("long").alias("changed_rows"),
    )


def require_sound_split(audit: DataFrame) -> None:
    """Raise unless the row of ``audit_split`` shows disjoint, complete and unchanged splits."""
    counts = audit.first().asDict()
    wrong = {c: counts[c] for c in ("overlap_rows", "missing_rows", "extra_rows", "changed_rows") if counts[c]}
    if wrong:
        raise ValueError(f"the written splits differ from their source: {wrong}")
