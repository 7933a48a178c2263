"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Training: every point is tagged with a deterministic pseudo-random key per tree
(``xxhash64`` of the row key, the tree number and the seed); each tree takes the
``sample_size`` points with the smallest keys, i.e. a uniform sample without
replacement.  Trees are grown in parallel with ``groupBy(tree).applyInPandas``, one
group per tree holding at most ``sample_size`` points.

Scoring: the forest is small and bounded (``n_trees`` trees of at most
``2 * sample_size - 1`` nodes), so it is collected once, broadcast, and every
partition of points is scored with ``mapInPandas``.  The score is
``-2^(-E[h(x)] / c(sample_size))``: lower means more anomalous.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.semantics import with_totals
from roadlens.session import ship_package

_EULER = 0.5772156649015329


def average_path_length(n: int) -> float:
    """c(n): mean path length of an unsuccessful binary-search-tree lookup among n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + _EULER) - 2.0 * (n - 1) / n


_TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.LongType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("size", T.ArrayType(T.IntegerType())),
])


def _grow(points: np.ndarray, rng: np.random.Generator, height_limit: int):
    """Grow one isolation tree; nodes as parallel lists (feature -1 marks a leaf)."""
    feature, threshold, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(int(len(idx)))
        if depth >= height_limit or len(idx) <= 1:
            return me
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            return me
        q = int(rng.choice(candidates))
        p = float(rng.uniform(lo[q], hi[q]))
        goes_left = sub[:, q] < p
        feature[me] = q
        threshold[me] = p
        left[me] = node(idx[goes_left], depth + 1)
        right[me] = node(idx[~goes_left], depth + 1)
        return me

    node(np.arange(len(points)), 0)
    return feature, threshold, left, right, size


def _tree_builder(feature_cols: list[str], sample_size: int, seed: int):
    height_limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("_key", kind="mergesort")
        points = pdf[feature_cols].to_numpy(dtype=float)
        rng = np.random.default_rng(seed * 1_000_003 + tree)
        f, t, lft, rgt, sz = _grow(points, rng, height_limit)
        return pd.DataFrame({"tree": [tree], "feature": [f], "threshold": [t], "left": [lft],
                             "right": [rgt], "size": [sz]})

    return build


def _flat_forest(trees: list[dict]) -> dict[str, np.ndarray]:
    """The nodes of all trees in common arrays; a leaf leads to itself and tells what its points add to the path."""
    sizes = [len(tree["feature"]) for tree in trees]
    shift = np.repeat(np.cumsum(sizes) - sizes, sizes)
    nodes = {name: np.concatenate([np.asarray(tree[name]) for tree in trees]) for name in trees[0] if name != "tree"}
    leaf, own = nodes["feature"] < 0, np.arange(len(shift))
    return {"roots": np.cumsum(sizes) - sizes, "leaf": leaf, "threshold": nodes["threshold"], "feature": np.where(leaf, 0, nodes["feature"]),
            "left": np.where(leaf, own, nodes["left"] + shift), "right": np.where(leaf, own, nodes["right"] + shift),
            "rest": np.array([average_path_length(n) for n in nodes["size"].tolist()])}


def _path_lengths(points: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """Mean path length of each point: all points walk down all trees together, one level at a time."""
    node = np.tile(forest["roots"], (len(points), 1))
    depth, row = np.zeros(node.shape), np.arange(len(points))[:, None]
    while not (at_leaf := forest["leaf"][node]).all():
        depth += ~at_leaf
        goes_left = points[row, forest["feature"][node]] < forest["threshold"][node]
        node = np.where(goes_left, forest["left"][node], forest["right"][node])
    return (depth + forest["rest"][node]).mean(axis=1)


def standardize(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each column centred and divided by its population sd (a constant column becomes 0)."""
    stats = {f"_m_{c}": F.avg(c) for c in cols} | {f"_s_{c}": F.stddev_pop(c) for c in cols}
    scaled = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
              .otherwise(F.lit(0.0)).alias(c) for c in cols]
    return with_totals(df, **stats).select(key, *scaled)


def isolation_forest(df: DataFrame, key: str, feature_cols: list[str], n_trees: int = 100,
                     sample_size: int = 256, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """Score every row of ``df`` (one row per ``key``) and flag the ``contamination`` share.

    Returns key, anomaly_score, is_anomaly (score below the contamination quantile).
    """
    spark = df.sparkSession
    ship_package(spark)
    points = df.select(key, *[F.col(c).cast("double").alias(c) for c in feature_cols])
    n_rows = points.count()
    psi = max(1, min(sample_size, n_rows))
    tagged = (points.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
              .withColumn("_key", F.xxhash64(F.col(key).cast("string"), F.col("tree"), F.lit(seed))))
    sample = (tagged.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_key", key)))
              .where(F.col("_r") <= psi).drop("_r")
              .withColumn("tree", F.col("tree").cast("long")))
    forest = (sample.groupBy("tree")
              .applyInPandas(_tree_builder(feature_cols, psi, seed), schema=_TREE_SCHEMA))
    trees = [r.asDict() for r in forest.orderBy("tree").collect()]
    if not trees:
        return points.select(key, F.lit(None).cast("double").alias("anomaly_score"), F.lit(None).cast("boolean").alias("is_anomaly"))
    shared = spark.sparkContext.broadcast(_flat_forest(trees))
    c_psi = average_path_length(psi)

    def score(batches):
        model = shared.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            e = _path_lengths(x, model)
            s = np.power(2.0, -e / c_psi) if c_psi > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": -s})

    out_schema = T.StructType([points.schema[key], T.StructField("anomaly_score", T.DoubleType())])
    scored = points.mapInPandas(score, schema=out_schema)
    # One row per point (location): the cut is a window aggregate so scoring runs once.
    return (with_totals(scored, _cut=F.percentile(F.col("anomaly_score"), F.lit(contamination)))
            .select(key, "anomaly_score", (F.col("anomaly_score") < F.col("_cut")).alias("is_anomaly")))
