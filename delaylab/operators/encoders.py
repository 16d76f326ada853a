"""Encoders learned on training rows and applied unchanged to any rows.

* ``GroupStatsEncoder``: per-key mean, median, sample std, min and max of the
  label with fixed fallbacks (target encoding), for many keys in one pass.
* ``in_sample_group_stats``: the same statistics on the rows themselves.
* ``RouteMeanEncoder``: mean label of the busiest composite keys, with a flag.
* ``TrafficEncoder``: training row counts per key (frequency encoding).
* ``OneHotEncoder``: one 0/1 column per sorted training value; ``top_k`` adds Other.
* ``missing_categories``: training values absent from another table.

Fitted lookup tables are small (one row per key value) and are broadcast
only after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators.persist import load_params, load_table, save_params, save_table
from delaylab.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

STATS = ["mean", "median", "std", "min", "max"]


def _stat_aggs(label: str) -> list:
    return [
        F.avg(label).alias("mean"),
        F.median(label).alias("median"),
        F.stddev_samp(label).alias("std"),
        F.min(label).alias("min"),
        F.max(label).alias("max"),
    ]


def _value_counts(df: DataFrame, keys: list[str], label: str, *by: Column) -> DataFrame:
    """How often each label ``y`` occurs with each value of each key: (key_name, key_value, by, y, n).

    Counts are combined before the shuffle, and all statistics of a key follow from them,
    so a row is never copied for each key beyond the task that reads it.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("key_value")) for k in keys])
    rows = df.select(F.explode(pairs).alias("_k"), F.col(label).cast("double").alias("y"), *by).where(F.col("_k.key_value").isNotNull() & F.col("y").isNotNull())
    return rows.groupBy("_k.key_name", "_k.key_value", *rows.columns[1:]).agg(F.count(F.lit(1)).alias("n"))


def _counted_stats(center: float) -> list[Column]:
    """Statistics of values ``y`` that occur ``n`` times. Squares are taken around ``center``, to lose no digits."""
    n, away = F.sum("n"), F.col("y") - center
    spread = F.sum(F.col("n") * away * away) - F.pow(F.sum(F.col("n") * away), 2) / n
    return [
        (F.sum(F.col("n") * F.col("y")) / n).alias("mean"),
        F.percentile("y", F.lit(0.5), F.col("n")).alias("median"),
        F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1))).alias("std"),
        F.min("y").alias("min"),
        F.max("y").alias("max"),
    ]


@dataclass
class GroupStatsModel:
    keys: list[str]
    label: str
    lookup: DataFrame  # key_name, key_value, mean, median, std, min, max
    fallbacks: dict  # key -> {stat: value}
    fold: Column | None = None
    held_out: DataFrame | None = None  # the lookup for each fold, from the rows of the others

    def column_names(self) -> list[str]:
        return [f"{k}_delay_{s}" for k in self.keys for s in STATS]

    def _attach(self, df: DataFrame, lookup: DataFrame, held: Column | None = None) -> DataFrame:
        """One join per key, each adding one struct; the columns are taken out of these in one projection."""
        sizes = {r["key_name"]: r["count"] for r in lookup.groupBy("key_name").count().collect()}
        out = df
        for k in self.keys:
            lk = lookup.filter(F.col("key_name") == k).select(
                F.col("key_value").alias(f"_value_{k}"), F.struct(*STATS).alias(f"_stats_{k}"), *([] if held is None else [F.col("_held").alias(f"_held_{k}")])
            )
            same = F.col(k).cast("string") == F.col(f"_value_{k}")
            if held is not None:
                same = same & (held == F.col(f"_held_{k}"))
            out = out.join(F.broadcast(lk) if sizes.get(k, 0) <= DEFAULT_BROADCAST_ROWS else lk, same, "left")
        return out.select(*df.columns, *[
            F.coalesce(F.col(f"_stats_{k}")[s], F.lit(self.fallbacks[k][s])).cast("double").alias(f"{k}_delay_{s}") for k in self.keys for s in STATS
        ])

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``{key}_delay_{stat}`` for every key; no value is NULL."""
        return self._attach(df, self.lookup)

    def transform_training(self, df: DataFrame) -> DataFrame:
        """The same columns for training rows, from the rows of other folds only, so that no row sees its own label."""
        if self.held_out is None:
            return self.transform(df)
        return self._attach(df, self.held_out, self.fold)

    def save(self, spark: SparkSession, path: str) -> None:
        save_table(self.lookup, f"{path}/lookup")
        save_params(spark, {"keys": self.keys, "label": self.label, "fallbacks": self.fallbacks}, f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GroupStatsModel":
        p = load_params(spark, f"{path}/params")
        return cls(p["keys"], p["label"], load_table(spark, f"{path}/lookup"), p["fallbacks"])


@dataclass
class GroupStatsEncoder:
    """Target encoding over many keys, fitted in one aggregate pass.

    Fallbacks when a key is NULL or unseen, or a statistic is NULL: the row
    mean and median over all training rows, the largest group std, the
    smallest group min and the largest group max.
    """

    keys: list[str]
    label: str = "arr_delay"
    fold: Column | None = None  # fold number, from 0; also fits statistics that leave out a training row's own fold
    n_folds: int = 5

    def fit(self, train: DataFrame) -> GroupStatsModel:
        overall = train.agg(F.avg(self.label).alias("mean"), F.median(self.label).alias("median")).first()
        stats = _counted_stats(overall["median"] or 0.0)
        by = [] if self.fold is None else [self.fold.alias("_fold")]
        counts = _value_counts(train, self.keys, self.label, *by)
        held_out = None
        if self.fold is not None:
            counts = counts.cache()
            others = counts.withColumn("_held", F.explode(F.sequence(F.lit(0), F.lit(self.n_folds - 1)))).where("_held != _fold")
            held_out = others.groupBy("key_name", "key_value", "_held").agg(*stats).cache()
        lookup = counts.groupBy("key_name", "key_value").agg(*stats).cache()
        per_key = lookup.groupBy("key_name").agg(
            F.max("std").alias("std"), F.min("min").alias("min"), F.max("max").alias("max")
        ).collect()
        fallbacks = {}
        for k in self.keys:
            r = next((x for x in per_key if x["key_name"] == k), None)
            fallbacks[k] = {
                "mean": overall["mean"],
                "median": overall["median"],
                "std": None if r is None else r["std"],
                "min": None if r is None else r["min"],
                "max": None if r is None else r["max"],
            }
        return GroupStatsModel(list(self.keys), self.label, lookup, fallbacks, self.fold, held_out)


def in_sample_group_stats(df: DataFrame, key: str, label: str = "arr_delay", id_col: str = "id") -> DataFrame:
    """``id`` and the five statistics of the row's own key group, own label included.

    No fallback: NULL keys give NULLs, one-row groups a NULL std. The statistics
    are a ``groupBy`` joined back; with a window over raw rows, a hot key would
    land in one task.
    """
    stats = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*_stat_aggs(label))
    stats = stats.select(key, *[F.col(s).alias(f"{key}_delay_{s}") for s in STATS])
    return df.select(id_col, key).join(broadcast_if_small(stats), key, "left").drop(key)


@dataclass
class RouteMeanModel:
    cols: list[str]
    lookup: DataFrame  # cols..., mean
    global_mean: float

    @property
    def name(self) -> str:
        return "__".join(self.cols) + "_mean"

    @property
    def flag(self) -> str:
        return "has_" + self.name

    def transform(self, df: DataFrame) -> DataFrame:
        lk = F.broadcast(self.lookup.select(*self.cols, F.col("mean").alias("_rm"), F.lit(1).alias("_hit")))
        out = df.join(lk, self.cols, "left")
        return out.withColumns(
            {
                self.name: F.coalesce(F.col("_rm"), F.lit(self.global_mean)).cast("double"),
                self.flag: F.coalesce(F.col("_hit"), F.lit(0)).cast("int"),
            }
        ).drop("_rm", "_hit")

    def save(self, spark: SparkSession, path: str) -> None:
        save_table(self.lookup, f"{path}/lookup")
        save_params(spark, {"cols": self.cols, "global_mean": self.global_mean}, f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RouteMeanModel":
        p = load_params(spark, f"{path}/params")
        return cls(p["cols"], load_table(spark, f"{path}/lookup"), p["global_mean"])


@dataclass
class RouteMeanEncoder:
    """Training mean label of the ``max_groups`` keys with most labelled rows.

    Ties at the cut go to the smaller key values. Other keys get the training
    mean over all rows and flag 0. The kept table holds at most ``max_groups``
    rows, so it is always broadcast.
    """

    cols: list[str] = field(default_factory=lambda: ["origin", "dest"])
    max_groups: int | None = 100
    label: str = "arr_delay"

    def fit(self, train: DataFrame) -> RouteMeanModel:
        g = train.groupBy(*self.cols).agg(F.count(self.label).alias("n"), F.avg(self.label).alias("mean"))
        g = g.filter(F.col("n") > 0)
        if self.max_groups is not None:
            g = g.orderBy(F.desc("n"), *[F.asc(c) for c in self.cols]).limit(self.max_groups)
        lookup = g.select(*self.cols, "mean").cache()
        lookup.count()
        gm = train.agg(F.avg(self.label)).first()[0]
        return RouteMeanModel(list(self.cols), lookup, gm)


@dataclass
class TrafficModel:
    lookups: dict  # output column -> (key column, DataFrame key, n)

    def save(self, spark: SparkSession, path: str) -> None:
        save_params(spark, {name: key for name, (key, _) in self.lookups.items()}, f"{path}/params")
        for name, (_, lookup) in self.lookups.items():
            save_table(lookup, f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrafficModel":
        keys = load_params(spark, f"{path}/params")
        return cls({name: (key, load_table(spark, f"{path}/{name}")) for name, key in keys.items()})

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for name, (key, lk) in self.lookups.items():
            t = broadcast_if_small(lk.select(F.col("key").alias(f"_t_{name}"), F.col("n").alias(name)))
            out = out.join(t, F.col(key) == F.col(f"_t_{name}"), "left").drop(f"_t_{name}")
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
        return out


@dataclass
class TrafficEncoder:
    """Training rows per key: ``outbound_flights`` by origin, ``inbound_flights`` by dest."""

    spec: dict = field(default_factory=lambda: {"outbound_flights": "origin", "inbound_flights": "dest"})

    def fit(self, train: DataFrame) -> TrafficModel:
        lookups = {}
        for name, key in self.spec.items():
            lk = train.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("key").isNotNull())
            lookups[name] = (key, lk.cache())
        return TrafficModel(lookups)


def _value_name(v) -> str:
    return str(v)


@dataclass
class OneHotModel:
    vocab: dict  # column -> list of values (sorted); values as Python scalars
    other: dict  # column -> bool: add an Other column set for values outside the vocabulary

    def column_names(self) -> list[str]:
        names = []
        for c, vals in self.vocab.items():
            names += [f"{c}_{_value_name(v)}" for v in vals]
            if self.other.get(c):
                names.append(f"{c}_Other")
        return names

    def columns(self) -> list:
        """One 0/1 column expression per vocabulary value, in one ``select``."""
        exprs = []
        for c, vals in self.vocab.items():
            for v in vals:
                exprs.append(F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{_value_name(v)}"))
            if self.other.get(c):
                known = F.col(c).isin(*vals) if vals else F.lit(False)
                exprs.append(F.coalesce((~known).cast("int"), F.lit(1)).alias(f"{c}_Other"))
        return exprs

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``df``, or only its columns ``keep``, with the 0/1 columns appended.

        Each value is looked up once, and its 0/1 columns compare positions instead of texts.
        """
        codes = []
        for c, size in zip(self.vocab, self.block_sizes()):
            codes += [(F.col(f"{c}__index") == i).cast("int") for i in range(size)]
        kept = df.columns if keep is None else keep
        return self.with_indexes(df).select(*[F.col(f"`{c}`") for c in kept], *[code.alias(name) for code, name in zip(codes, self.column_names())])

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Append ``{column}__index``: the position of each column's value in the vocabulary, -1 when unseen.

        A compact form of the same encoding for models: one int per column.
        With ``other``, unseen values take the last position. Positions are joined, so
        the time for a row does not grow with the vocabulary.
        """
        out, indexes = df, {}
        for c, vals in self.vocab.items():
            fallback = F.lit(len(vals) if self.other.get(c) else -1)
            if vals:
                known = df.sparkSession.range(0, 1, 1, 1).select(F.posexplode(F.lit(vals)).alias(f"_position_{c}", f"_value_{c}"))
                out = out.join(F.broadcast(known), F.col(c) == F.col(f"_value_{c}"), "left")
                indexes[f"{c}__index"] = F.coalesce(f"_position_{c}", fallback)
            else:
                indexes[f"{c}__index"] = fallback
        return out.withColumns(indexes).drop(*[f"_{kind}_{c}" for kind in ("position", "value") for c in self.vocab])

    def block_sizes(self) -> list[int]:
        return [len(v) + (1 if self.other.get(c) else 0) for c, v in self.vocab.items()]

    def save(self, spark: SparkSession, path: str) -> None:
        save_params(spark, {"vocab": self.vocab, "other": self.other}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotModel":
        p = load_params(spark, path)
        return cls(p["vocab"], p["other"])


@dataclass
class OneHotEncoder:
    """One column per sorted training value of each column; unseen values give zeros.

    ``top_k`` limits a column to its commonest training values (count
    descending, value ascending) and adds an ``{col}_Other`` column that is 1
    for every other value. The vocabulary is collected: its size is bounded by
    the number of categories, never by rows.
    """

    cols: list[str]
    top_k: dict = field(default_factory=dict)

    def fit(self, train: DataFrame) -> OneHotModel:
        long = train.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in self.cols])
            ).alias("_p")
        ).select("_p.*").filter(F.col("v").isNotNull())
        counts = long.groupBy("c", "v").count().collect()
        types = dict(train.select(*self.cols).dtypes)
        vocab, other = {}, {}
        for c in self.cols:
            rows = [(r["v"], r["count"]) for r in counts if r["c"] == c]
            cast = (lambda s: int(s)) if types[c] in ("int", "bigint", "smallint", "tinyint") else (lambda s: s)
            if c in self.top_k:
                rows.sort(key=lambda t: (-t[1], cast(t[0])))
                rows = rows[: self.top_k[c]]
                other[c] = True
            vocab[c] = sorted(cast(v) for v, _ in rows)
        return OneHotModel(vocab, other)


def missing_categories(train: DataFrame, scoring: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) for training values that never occur in the same column of ``scoring``."""

    def pairs(df: DataFrame) -> DataFrame:
        return (
            df.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
                ).alias("_p")
            )
            .select("_p.*")
            .filter(F.col("value").isNotNull())
            .distinct()
        )

    return pairs(train).join(pairs(scoring), ["column_name", "value"], "left_anti")
