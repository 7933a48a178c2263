"""Gradient-boosted trees for several classes, fitted without a Spark job for every tree level.

Trees only see in which of at most ``maxBins`` ranges a value lies.  So Spark first counts the
training rows by ranges and class, in one distributed pass; the size of that summary follows
from the ranges, not from the rows.  Each class then gets its own group and task
(one class against the rest), which boosts all rounds on the counts.

Loss, leaf values and splits are those of ``pyspark.ml``'s ``GBTClassifier`` in ``OneVsRest``: logistic
loss, squared-error trees, a first tree of weight 1 and later ones of weight ``stepSize``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols, HasLabelCol, HasMaxIter, HasPredictionCol, HasRawPredictionCol, HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ship_package


def _grow(bins: np.ndarray, weight: np.ndarray, target: np.ndarray, depth: int, width: int):
    """One regression tree on weighted cells: feature and cut of each inner node, leaf values, leaf of each cell.

    The nodes of a level stand side by side, the children of node i at 2i and 2i + 1.  A node that no
    cut improves sends everything left, which the cut ``width - 1`` does.
    """
    count = bins.shape[1]
    node, features, cuts = np.zeros(len(bins), int), [], []
    for level in range(depth):
        shape = (2 ** level, count, width)
        place = ((node[:, None] * count + np.arange(count)) * width + bins).ravel()
        w = np.bincount(place, np.repeat(weight, count), np.prod(shape)).reshape(shape)
        s = np.bincount(place, np.repeat(weight * target, count), np.prod(shape)).reshape(shape)
        w_left, s_left = w.cumsum(2)[..., :-1], s.cumsum(2)[..., :-1]
        w_all, s_all = w.sum(2, keepdims=True), s.sum(2, keepdims=True)
        w_right, s_right = w_all - w_left, s_all - s_left
        parted = (w_left > 0) & (w_right > 0)
        gain = np.zeros(parted.shape)
        np.divide((s_left * w_right - s_right * w_left) ** 2, w_left * w_right * w_all ** 2, out=gain, where=parted)
        gain = gain.reshape(len(gain), -1)
        best = gain.argmax(1)
        feature, cut = np.divmod(best, width - 1)
        cut = np.where(gain[np.arange(len(best)), best] > 1e-15, cut, width - 1)
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])
        features.append(feature)
        cuts.append(cut)
    held = np.bincount(node, weight, 2 ** depth)
    values = np.bincount(node, weight * target, 2 ** depth) / np.where(held > 0, held, 1)
    return np.concatenate(features), np.concatenate(cuts), values, node


def _booster(edges: list[list[float]], rounds: int, depth: int, step: float):
    """Function that boosts the trees of one class, given the counted cells of all classes."""
    width = max(map(len, edges)) + 1
    thresholds = np.full((len(edges), width), np.inf)
    for i, found in enumerate(edges):
        thresholds[i, :len(found)] = found

    def boost(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(list(cells.columns))
        bins = cells[[f"bin{i}" for i in range(len(edges))]].to_numpy(int)
        weight = cells["weight"].to_numpy(float)
        sign = np.where(cells["label"] == cells["level"], 1.0, -1.0)
        margin, trees = np.zeros(len(cells)), []
        for n in range(rounds):
            target = 4 * sign / (1 + np.exp(2 * sign * margin)) if n else sign
            feature, cut, values, leaf = _grow(bins, weight, target, depth, width)
            values = values * (step if n else 1.0)
            margin += values[leaf]
            trees.append((feature, thresholds[feature, cut], values))
        feature, threshold, values = (np.concatenate(part) for part in zip(*trees))
        return pd.DataFrame({"level": cells["level"].iloc[:1].to_numpy(), "feature": [feature], "threshold": [threshold], "leaf": [values]})

    return boost


class _BoostingParams(HasInputCols, HasLabelCol, HasPredictionCol, HasRawPredictionCol):
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", TypeConverters.toInt)


class BoostedTrees(Estimator, _BoostingParams, HasMaxIter, HasStepSize, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of ``BoostedTreesModel``; labels are class numbers from 0, as ``StringIndexer`` gives them."""
    maxBins = Param(Params._dummy(), "maxBins", "ranges of values that splits tell apart", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        ship_package(dataset.sparkSession)
        names = self.getInputCols()
        values, bins = [f"value{i}" for i in range(len(names))], [f"bin{i}" for i in range(len(names))]
        rows = dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"),
                              *[F.col(name).cast("double").alias(value) for name, value in zip(names, values)])
        last = self.getOrDefault("maxBins") - 1
        marks = [sorted(set(found)) for found in rows.approxQuantile(values, [i / last for i in range(last + 1)], 0.001)]
        # A column with one value has nothing to split; any edge will do.
        edges = [[(a + b) / 2 for a, b in zip(found, found[1:])] or [0.0] for found in marks]
        ranges = Bucketizer(inputCols=values, outputCols=bins, splitsArray=[[-np.inf, *found, np.inf] for found in edges])
        cells = ranges.transform(rows).groupBy("label", *bins).agg(F.count(F.lit(1)).alias("weight"))
        levels = rows.select(F.col("label").alias("level")).distinct()
        boost = _booster(edges, self.getMaxIter(), self.getOrDefault("maxDepth"), self.getStepSize())
        trees = (cells.crossJoin(F.broadcast(levels)).groupBy("level")
                 .applyInPandas(boost, "level int, feature array<int>, threshold array<double>, leaf array<double>")
                 .orderBy("level").collect())
        model = BoostedTreesModel(feature=[t.feature for t in trees], threshold=[t.threshold for t in trees],
                                  leaf=[t.leaf for t in trees])
        return self._copyValues(model)


class BoostedTreesModel(Model, _BoostingParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the margin of each class and the class with the largest one; the trees are saved as parameters."""
    feature = Param(Params._dummy(), "feature", "for each class, the inputs that its trees split on", TypeConverters.toList)
    threshold = Param(Params._dummy(), "threshold", "for each class, the smallest values that go right", TypeConverters.toList)
    leaf = Param(Params._dummy(), "leaf", "for each class, the weighted leaf values", TypeConverters.toList)

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        depth = self.getOrDefault("maxDepth")
        feature, threshold = (np.array(self.getOrDefault(name)).reshape(-1, 2 ** depth - 1) for name in ("feature", "threshold"))
        leaf = np.array(self.getOrDefault("leaf")).reshape(-1, 2 ** depth)
        classes, tree = len(self.getOrDefault("leaf")), np.arange(len(leaf))

        def margins(inputs: pd.DataFrame) -> pd.Series:
            x = inputs.to_numpy(float)
            row, node = np.arange(len(x))[:, None], np.zeros((len(x), len(leaf)), int)
            for level in range(depth):
                at = node + 2 ** level - 1
                node = 2 * node + (x[row, feature[tree, at]] >= threshold[tree, at])
            return pd.Series(list(leaf[tree, node].reshape(len(x), classes, -1).sum(2)))

        inputs = F.struct(*[F.col(name).cast("double") for name in self.getInputCols()])
        raw = F.col(self.getRawPredictionCol())
        return (dataset.withColumn(self.getRawPredictionCol(), F.pandas_udf(margins, "array<double>")(inputs))
                .withColumn(self.getPredictionCol(), (F.array_position(raw, F.array_max(raw)) - 1).cast("double")))
