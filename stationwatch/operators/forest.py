"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) grown and applied on Spark.

Growing: a seeded hash picks a pool of at most n_estimators * psi rows; each
tree draws psi distinct pool positions; the drawn rows are shuffled to their
tree, and each task grows its trees (psi rows each) in one `mapInPandas` call.
Nothing scales with the input beyond one hash and one bounded top-k.

Scoring: the forest is a node table of at most n_estimators * (2 psi - 1) rows,
so its size is bounded by the model's parameters, not the data. It is packed
into flat arrays, broadcast once, and an Arrow-batched pandas UDF walks a whole
batch through a block of trees one level at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwatch.config import FEATURES
from stationwatch.functions.columns import all_finite

# Euler-Mascheroni constant, used by the average path length c(m).
EULER_GAMMA = 0.5772156649

# Largest forest the scorer accepts, in nodes: about 1,000 trees of 256 rows
# hold 511,000 nodes at most, so this leaves room for much larger models.
MAX_FOREST_NODES = 50_000_000

FOREST_NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("node_size", T.LongType()),
    ]
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a binary search
    tree of m rows. c(0) = c(1) = 0 and c(2) = 1."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    out[m == 2] = 1.0
    return out


def depth_limit(psi: int) -> int:
    """Height limit ceil(log2 psi) of a tree grown on psi rows."""
    return int(math.ceil(math.log2(psi))) if psi > 1 else 0


# Deepest forest stored in the implicit complete-tree layout (2^(D+1) - 1
# slots per tree); deeper forests are walked through child pointers.
COMPLETE_LAYOUT_MAX_DEPTH = 12


@dataclass
class PackedForest:
    """A forest as dense (tree, node) arrays.

    Trees up to depth COMPLETE_LAYOUT_MAX_DEPTH are laid out as complete
    binary trees (children of slot i at 2i + 1 and 2i + 2); a leaf above the
    last level continues as always-left pass-through slots, so every row takes
    exactly `max_depth` steps with three gathers each and no child lookups.
    """

    max_depth: int
    n_trees: int
    feature: np.ndarray  # int64 feature index per slot
    threshold: np.ndarray  # float64, +inf in pass-through slots
    path_length: np.ndarray  # float64 depth + c(node_size) on the last level
    left: np.ndarray | None = None  # child pointers, pointer layout only
    right: np.ndarray | None = None

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features: Sequence[str]) -> "PackedForest":
        """Pack a node table. A node splits only when its feature, threshold
        and both children are present and both children exist in its tree;
        any other node is a leaf. Trees without a root (node 0) are left out."""
        if nodes.empty:
            raise ValueError("the forest has no nodes")
        rooted = nodes.loc[nodes["node_id"] == 0, "tree_id"].unique()
        nodes = nodes[nodes["tree_id"].isin(rooted)]
        if nodes.empty:
            raise ValueError("no tree of the forest has a root node")
        trees = np.sort(nodes["tree_id"].unique())
        tree_pos = np.searchsorted(trees, nodes["tree_id"].to_numpy())
        node_id = nodes["node_id"].to_numpy().astype("int64")
        width = int(node_id.max()) + 1
        n_trees = len(trees)
        shape = (n_trees, width)
        present = np.zeros(shape, dtype=bool)
        present[tree_pos, node_id] = True
        index = {f: i for i, f in enumerate(features)}
        names = nodes["feature"]
        unknown = set(names[names.notna()].unique()) - set(index)
        if unknown:
            raise ValueError(f"forest splits on unknown features {sorted(unknown)}")
        lc = nodes["left_child"].to_numpy(dtype="float64", na_value=-1).astype("int64")
        rc = nodes["right_child"].to_numpy(dtype="float64", na_value=-1).astype("int64")
        thr = nodes["threshold"].to_numpy(dtype="float64", na_value=np.nan)

        def exists(child):
            inside = (child >= 0) & (child < width)
            found = np.zeros(len(child), dtype=bool)
            found[inside] = present[tree_pos[inside], child[inside]]
            return found

        is_split = names.notna().to_numpy() & ~np.isnan(thr) & exists(lc) & exists(rc)
        fidx = np.full(len(nodes), -1, dtype="int64")
        fidx[is_split] = names[is_split].map(index).to_numpy().astype("int64")
        feature = np.full(shape, -1, dtype="int64")
        feature[tree_pos, node_id] = fidx
        threshold = np.zeros(shape, dtype="float64")
        threshold[tree_pos[is_split], node_id[is_split]] = thr[is_split]
        own = np.broadcast_to(np.arange(width, dtype="int64"), shape)
        left = own.copy()
        right = own.copy()
        left[tree_pos[is_split], node_id[is_split]] = lc[is_split]
        right[tree_pos[is_split], node_id[is_split]] = rc[is_split]
        path_length = np.zeros(shape, dtype="float64")
        path_length[tree_pos, node_id] = nodes["depth"].to_numpy(
            dtype="float64"
        ) + average_path_length(nodes["node_size"].to_numpy(dtype="float64"))
        depth = cls._structural_depth(feature, left, right, width)
        if depth > COMPLETE_LAYOUT_MAX_DEPTH:
            return cls(depth, n_trees, feature, threshold, path_length, left, right)
        return cls._complete(depth, n_trees, feature, threshold, path_length, left, right)

    @staticmethod
    def _structural_depth(feature, left, right, width) -> int:
        """Levels of splits below the roots, following child pointers (at
        most `width`, which also stops a cycle in a damaged table)."""
        tree = np.arange(feature.shape[0])
        node = np.zeros(feature.shape[0], dtype="int64")
        depth = 0
        while depth < width:
            split = feature[tree, node] >= 0
            if not split.any():
                break
            tree, node = (
                np.concatenate([tree[split], tree[split]]),
                np.concatenate([left[tree[split], node[split]], right[tree[split], node[split]]]),
            )
            depth += 1
        return depth

    @classmethod
    def _complete(cls, depth, n_trees, feature, threshold, path_length, left, right):
        size = 2 ** (depth + 1) - 1
        c_feature = np.zeros((n_trees, size), dtype="int64")
        c_threshold = np.full((n_trees, size), np.inf)
        c_path = np.zeros((n_trees, size))
        tree = np.arange(n_trees)
        orig = np.zeros(n_trees, dtype="int64")
        slot = np.zeros(n_trees, dtype="int64")
        # Level by level over all trees at once.
        for level in range(depth + 1):
            f = feature[tree, orig]
            leaf = f < 0
            if level == depth:
                c_path[tree, slot] = path_length[tree, orig]
                break
            c_feature[tree, slot] = np.where(leaf, 0, f)
            c_threshold[tree, slot] = np.where(leaf, np.inf, threshold[tree, orig])
            split = ~leaf
            tree, orig, slot = (
                np.concatenate([tree, tree[split]]),
                np.concatenate([np.where(leaf, orig, left[tree, orig]), right[tree, orig][split]]),
                np.concatenate([2 * slot + 1, 2 * slot[split] + 2]),
            )
        return cls(depth, n_trees, c_feature, c_threshold, c_path)

    def mean_path_length(self, x: np.ndarray, tree_block: int = 8) -> np.ndarray:
        """Mean isolation path length of each row of x (rows x features)."""
        rows = x.shape[0]
        total = np.zeros(rows, dtype="float64")
        width = self.feature.shape[1]
        flat_feature = self.feature.ravel()
        flat_threshold = self.threshold.ravel()
        flat_path = self.path_length.ravel()
        by_feature = np.ascontiguousarray(x.T).ravel()
        row_index = np.arange(rows, dtype="int64")[:, None]
        complete = self.left is None
        if not complete:
            flat_left = self.left.ravel()
            flat_right = self.right.ravel()
        for start in range(0, self.n_trees, tree_block):
            stop = min(start + tree_block, self.n_trees)
            base = (np.arange(start, stop, dtype="int64") * width)[None, :]
            node = np.zeros((rows, stop - start), dtype="int64")
            for _ in range(self.max_depth):
                at = base + node
                value = by_feature[np.maximum(flat_feature[at], 0) * rows + row_index]
                go_right = value > flat_threshold[at]
                if complete:
                    node = 2 * node + 1 + go_right
                else:
                    node = np.where(go_right, flat_right[at], flat_left[at])
            total += flat_path[base + node].sum(axis=1)
        return total / self.n_trees


def anomaly_score_column(
    spark, forest: "PackedForest | Broadcast", sample_size: int, scaled: Sequence[Column]
) -> Column:
    """Score s = 2^(-mean path length / c(sample_size)) of already scaled
    features, null when any feature is not finite. `forest` is a packed
    forest or a broadcast of one (reused across micro-batches)."""
    holder = forest if isinstance(forest, Broadcast) else spark.sparkContext.broadcast(forest)
    norm = float(average_path_length(np.array([sample_size]))[0])

    @F.pandas_udf(T.DoubleType())
    def isolation_score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])
        ok = np.isfinite(x).all(axis=1)
        out = np.full(x.shape[0], np.nan)
        if ok.any():
            mean_path = holder.value.mean_path_length(x[ok])
            # With one training row per tree c(psi) is 0 and every score is 0.5.
            out[ok] = np.exp2(-mean_path / norm) if norm > 0 else 0.5
        return pd.Series(out)

    finite = F.lit(True)
    for c in scaled:
        finite = finite & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, isolation_score(*scaled))


def _grow_tree(
    rows: np.ndarray, features: Sequence[str], rng: np.random.Generator, limit: int
) -> list[tuple]:
    """Grow one isolation tree; nodes are numbered in depth-first order."""
    nodes: list[list] = []
    stack = [(np.arange(rows.shape[0]), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        if parent is not None:
            nodes[parent][4 if side == "left" else 5] = node_id
        record = [node_id, depth, None, None, None, None, int(idx.size)]
        nodes.append(record)
        if depth >= limit or idx.size <= 1:
            continue
        part = rows[idx]
        lo = part.min(axis=0)
        hi = part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        j = int(candidates[rng.integers(candidates.size)])
        cut = float(rng.uniform(lo[j], hi[j]))
        if not cut < hi[j]:
            cut = float(lo[j])
        record[2] = features[j]
        record[3] = cut
        goes_left = part[:, j] <= cut
        # Right child is pushed first so the left subtree is numbered first.
        stack.append((idx[~goes_left], depth + 1, node_id, "right"))
        stack.append((idx[goes_left], depth + 1, node_id, "left"))
    return [(n[0], n[1], n[2], n[3], n[4], n[5], n[6]) for n in nodes]


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    n_estimators: int = 1000,
    max_samples: int = 256,
    seed: int = 42,
    row_id: Sequence[str] | None = None,
    n_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Grow a seeded forest on the rows of `df` whose features are all finite.

    Returns the node table (forest_nodes' columns without run_id) and psi, the
    rows per tree. `df` holds already scaled features. `row_id` names the
    columns that identify a row for the seeded draw; all columns by default.
    `n_rows`, when known, is the number of rows with finite features.
    """
    spark = df.sparkSession
    feats = list(features)
    rows = df.where(all_finite(feats))
    ident = list(row_id) if row_id else list(df.columns)
    n = rows.count() if n_rows is None else n_rows
    if n == 0:
        raise ValueError("no rows with finite readings to train on")
    psi = min(max_samples, n)
    pool_size = min(n, n_estimators * psi)
    limit = depth_limit(psi)
    hashed = rows.select(
        *[F.col(f).cast("double").alias(f) for f in feats],
        F.xxhash64(F.lit(seed), *[F.col(c) for c in ident]).alias("_draw"),
    )
    draw_order = [F.col("_draw")] + [F.col(f) for f in feats]
    # Only rows whose hash is below the needed share, with a margin, are sorted;
    # rows that share a hash can leave too few, and then the share grows.
    share = (pool_size + 8 * math.sqrt(pool_size) + 100) / n
    while share < 1:
        near = hashed.where(F.col("_draw") < F.lit(int(share * 2**64) - 2**63))
        if near.count() >= pool_size:
            hashed = near
            break
        share *= 2
    # A bounded top-k (TakeOrderedAndProject): at most n_estimators * psi rows.
    pool = hashed.orderBy(*draw_order).limit(pool_size)
    # Numbering the bounded pool in one partition is model-sized work.
    pool = pool.withColumn("_pos", F.row_number().over(Window.orderBy(*draw_order)) - 1)

    # Tree t takes the psi pool positions that follow a seeded start, wrapping
    # around. The pool is in hash order, a uniform random permutation of the
    # rows, so every tree's sample is a uniform psi-subset drawn without
    # replacement. All of this is JVM-side: n_estimators * psi rows.
    offset = F.explode(F.sequence(F.lit(0), F.lit(psi - 1)))
    start_at = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(pool_size))
    draws = spark.range(n_estimators).select(
        F.col("id").cast("int").alias("tree_id"), start_at.alias("_start"), offset.alias("_j")
    ).select("tree_id", F.pmod(F.col("_start") + F.col("_j"), F.lit(pool_size)).cast("int").alias("_pos"))
    # An explicit partition count keeps adaptive execution from packing all
    # trees into one task: growing is CPU work, not data volume.
    slots = max(1, min(n_estimators, 2 * spark.sparkContext.defaultParallelism))
    sample = draws.join(pool.select("_pos", *feats), "_pos").repartition(slots, "tree_id")

    node_columns = ["node_id", "depth", "feature", "threshold", "left_child", "right_child", "node_size"]

    def grow_trees(batches):
        # A partition holds whole trees (hash-partitioned on tree_id), at most
        # its share of n_estimators * psi rows, sorted by tree and position.
        batches = [b for b in batches if not b.empty]
        if not batches:
            return
        part = pd.concat(batches, ignore_index=True)
        trees = part["tree_id"].to_numpy()
        values = part[feats].to_numpy(dtype="float64")
        bounds = np.flatnonzero(np.diff(trees)) + 1
        frames = []
        for lo, hi in zip(np.r_[0, bounds], np.r_[bounds, len(trees)]):
            tree = int(trees[lo])
            rng = np.random.default_rng([seed, tree, 1])
            out = pd.DataFrame(_grow_tree(values[lo:hi], feats, rng, limit), columns=node_columns)
            out.insert(0, "tree_id", tree)
            frames.append(out)
        yield pd.concat(frames, ignore_index=True).astype(
            {
                "tree_id": "int32",
                "node_id": "int32",
                "depth": "int32",
                "threshold": "Float64",
                "left_child": "Int32",
                "right_child": "Int32",
                "node_size": "int64",
            }
        )

    forest = (
        sample.sortWithinPartitions("tree_id", "_pos")
        .select("tree_id", *feats)
        .mapInPandas(grow_trees, FOREST_NODE_SCHEMA)
    )
    return forest, psi
