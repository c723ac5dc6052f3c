"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

* Sampling: each tree draws ``sample_size`` rows by a seeded hash of the row id
  and tree id. A row is copied only for the trees whose draw it may enter, so
  the work per tree never grows with the table.
* Growing: ``groupBy("tree_id").applyInPandas`` grows one tree per group to a
  height limit of ceil(log2(sample_size)); nodes come back as a table.
* Scoring: the node table is bounded by trees x (2 x sample_size - 1) rows; it
  is broadcast and every partition scores its rows in ``mapInPandas``,
  vectorised over rows, as 2 ** (-E[h(x)] / c(sample_size)).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = ("tree_id int, node_id int, left int, right int, feature int, threshold double, size long, "
               "is_leaf boolean")
EULER_GAMMA = 0.5772156649015329


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _unit_hash(*cols) -> F.Column:
    h = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
    return h / float(1 << 53)


def draw_samples(df: DataFrame, id_cols: Sequence[str], features: Sequence[str], n_trees: int,
                 sample_size: int, seed: int) -> tuple[DataFrame, int]:
    """Rows of each tree's sample, tagged with ``tree_id``; also returns the sample size used."""
    n = df.count()
    psi = int(min(sample_size, n))
    keep = min(1.0, 3.0 * psi / max(n, 1))

    def draw(tree_id) -> F.Column:
        return _unit_hash(*[F.col(c) for c in id_cols], tree_id, F.lit(seed + 1))

    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree_id: draw(tree_id) < keep)
    per_tree = df.select(*id_cols, *features, F.explode(trees).alias("tree_id")).withColumn("_v", draw(F.col("tree_id")))
    picked = per_tree.groupBy("tree_id").applyInPandas(
        lambda pdf: pdf.nsmallest(psi, "_v"), per_tree.schema)
    return picked.select("tree_id", *features), psi


def _grow(pdf: pd.DataFrame, features: Sequence[str], height: int, seed: int) -> pd.DataFrame:
    tree_id = int(pdf["tree_id"].iloc[0])
    x = pdf[list(features)].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree_id])
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        data = x[idx]
        spread = data.max(axis=0) - data.min(axis=0) if len(idx) else np.zeros(x.shape[1])
        candidates = np.flatnonzero(spread > 0)
        if depth >= height or len(idx) <= 1 or len(candidates) == 0:
            nodes[node_id] = (tree_id, node_id, -1, -1, -1, 0.0, len(idx), True)
            return node_id
        q = int(rng.choice(candidates))
        lo, hi = data[:, q].min(), data[:, q].max()
        p = float(rng.uniform(lo, hi))
        go_left = data[:, q] < p
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id] = (tree_id, node_id, left, right, q, p, len(idx), False)
        return node_id

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=["tree_id", "node_id", "left", "right", "feature", "threshold", "size",
                                        "is_leaf"])


def fit_forest(df: DataFrame, id_cols: Sequence[str], features: Sequence[str], n_trees: int = 200,
               sample_size: int = 256, seed: int = 42) -> tuple[DataFrame, int]:
    """Grow the forest; returns the node table and the per-tree sample size."""
    samples, psi = draw_samples(df, id_cols, features, n_trees, sample_size, seed)
    height = int(math.ceil(math.log2(max(psi, 2))))
    feats = tuple(features)
    nodes = samples.groupBy("tree_id").applyInPandas(lambda pdf: _grow(pdf, feats, height, seed), NODE_SCHEMA)
    return nodes, psi


def _path_lengths(x: np.ndarray, tree: pd.DataFrame) -> np.ndarray:
    left = tree["left"].to_numpy()
    right = tree["right"].to_numpy()
    feature = tree["feature"].to_numpy()
    threshold = tree["threshold"].to_numpy()
    leaf = tree["is_leaf"].to_numpy()
    size = tree["size"].to_numpy(dtype=float)
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = ~leaf[node]
    while active.any():
        rows = np.flatnonzero(active)
        cur = node[rows]
        vals = x[rows, feature[cur]]
        node[rows] = np.where(vals < threshold[cur], left[cur], right[cur])
        depth[rows] += 1
        active = ~leaf[node]
    return depth + average_path_length(size[node])


def score_rows(df: DataFrame, nodes: DataFrame, sample_size: int, features: Sequence[str],
               score_col: str = "score") -> DataFrame:
    """Add the anomaly score 2 ** (-mean path length / c(sample_size)) to every row of ``df``."""
    table = nodes.toPandas().sort_values(["tree_id", "node_id"])
    trees = [t.reset_index(drop=True) for _, t in table.groupby("tree_id")]
    bc = df.sparkSession.sparkContext.broadcast(trees)
    norm = float(average_path_length(np.array([float(sample_size)]))[0]) or 1.0
    feats = list(features)
    out_schema = T.StructType([*df.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = bc.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for tree in forest:
                total += _path_lengths(x, tree)
            mean = total / max(len(forest), 1)
            pdf[score_col] = np.power(2.0, -mean / norm)
            yield pdf

    return df.mapInPandas(score, out_schema)


def cutoff(scored: DataFrame, contamination: float, score_col: str = "score") -> float:
    """The interpolated (1 - contamination) percentile of the scores."""
    return float(scored.select(F.percentile(score_col, F.lit(1.0 - contamination))).first()[0])
