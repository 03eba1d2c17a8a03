"""Tree-ensemble scoring and TreeSHAP explanations from a node table.

A node table has one row per node: ``tree_id, node_id, feature, threshold,
left_child, right_child, default_left, cover, leaf_value``.  Node 0 is the
root; a row goes left when ``value <= threshold`` and a NULL value follows
``default_left``.  The margin is the sum of one leaf per tree (log-odds) and
the probability its logistic transform.

The node table is the model, not the data: its size is fixed by the model's
settings, so it is held on the driver and broadcast, as fitted Spark ML models
are.  Scoring walks all trees for a batch of rows at once in a vectorized
function; explanations need arithmetic over tree paths and run as an
Arrow-batched ``mapInPandas`` over each partition.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions import treeshap
from creditlens.functions.columns import clean_double, log_positive

# The explanation kernel runs in Python workers.  Shipping it by value lets it
# run where this package is not installed on the executors.
cloudpickle.register_pickle_by_value(treeshap)

log = logging.getLogger("creditlens")

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()), T.StructField("right_child", T.IntegerType()),
    T.StructField("default_left", T.BooleanType()), T.StructField("cover", T.DoubleType()),
    T.StructField("leaf_value", T.DoubleType()),
])


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    default_left: bool | None
    cover: float
    leaf_value: float | None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class TreeEnsemble:
    """A collected node table: trees of nodes keyed by node id."""

    trees: dict[int, dict[int, Node]]
    features: list[str] = field(default_factory=list)

    @classmethod
    def from_rows(cls, rows) -> "TreeEnsemble":
        trees: dict[int, dict[int, Node]] = {}
        for r in rows:
            node = Node(int(r["node_id"]), r["feature"], r["threshold"],
                        None if r["left_child"] is None else int(r["left_child"]),
                        None if r["right_child"] is None else int(r["right_child"]),
                        r["default_left"], float(r["cover"]), r["leaf_value"])
            trees.setdefault(int(r["tree_id"]), {})[node.node_id] = node
        repairs = _repair(trees)
        if repairs:
            log.warning("node table repaired: %s", "; ".join(repairs[:20]))
        features = sorted({n.feature for t in trees.values() for n in t.values() if not n.is_leaf})
        return cls(trees, features)

    def base_value(self) -> float:
        """Expected margin: leaf values weighted by the cover share of their paths."""
        total = 0.0
        for nodes in self.trees.values():
            total += sum(value * math.prod(p[4] for p in path)
                         for value, path in _tree_paths(nodes))
        return total


def _repair(trees: dict[int, dict[int, Node]]) -> list[str]:
    """Make every tree walkable, recording what was changed.

    A split with one usable child sends every row to it, and so does a split
    without a threshold to its default side; a node without a
    usable child becomes a leaf (its leaf value, or 0); a leaf without a value
    is worth 0; a NULL default direction sends NULL values left.  A child is
    unusable when it is missing from the table, NULL, or an ancestor.
    """
    repairs = []
    for tid, nodes in trees.items():
        if 0 not in nodes:
            nodes[0] = Node(0, None, None, None, None, True, 1.0, 0.0)
            repairs.append(f"tree {tid}: no root, scored as 0")

        def fix(node_id: int, ancestors: frozenset):
            n = nodes[node_id]
            if n.feature is not None:
                usable = [c for c in (n.left, n.right) if c is not None and c in nodes and c not in ancestors
                          and c != node_id]
                left_ok = n.left in usable
                right_ok = n.right in usable
                if not usable:
                    repairs.append(f"tree {tid} node {node_id}: no usable child, made a leaf")
                    n.feature = None
                elif not (left_ok and right_ok):
                    only = n.left if left_ok else n.right
                    repairs.append(f"tree {tid} node {node_id}: one usable child")
                    n.left = n.right = only
                if n.feature is not None and n.default_left is None:
                    n.default_left = True
                    repairs.append(f"tree {tid} node {node_id}: no default direction, NULL goes left")
                if n.feature is not None and n.left != n.right and (
                        n.threshold is None or math.isnan(n.threshold)):
                    n.left = n.right = n.left if n.default_left else n.right
                    repairs.append(f"tree {tid} node {node_id}: no threshold, rows go the default way")
            if n.feature is None:
                if n.leaf_value is None:
                    n.leaf_value = 0.0
                    repairs.append(f"tree {tid} node {node_id}: leaf without value, 0")
                return
            for child in {n.left, n.right}:
                fix(child, ancestors | {node_id})

        fix(0, frozenset())
    return repairs


def _tree_paths(nodes: dict[int, Node]) -> list[tuple[float, list[tuple]]]:
    """Leaves reachable from the root, each with its path of
    (feature, threshold, went_left, default_left, cover share of the child).
    A split whose two branches lead to the same node is no split at all."""
    leaves = []

    def walk(node_id, path):
        node = nodes[node_id]
        if node.is_leaf:
            leaves.append((float(node.leaf_value), list(path)))
            return
        if node.left == node.right:
            walk(node.left, path)
            return
        for child, left in ((node.left, True), (node.right, False)):
            share = nodes[child].cover / node.cover if node.cover > 0 else 0.0
            path.append((node.feature, float(node.threshold), left, bool(node.default_left), share))
            walk(child, path)
            path.pop()

    walk(0, [])
    return leaves


def load_ensemble(nodes: DataFrame) -> TreeEnsemble:
    """Collect a node table: a model, not data.

    Rows repeating a (tree_id, node_id) pair are copies and collapse into one node.
    """
    rows = nodes.select(*[f.name for f in NODE_SCHEMA.fields]).collect()
    return TreeEnsemble.from_rows([r.asDict() for r in rows])


# ---------------------------------------------------------------- inputs

def model_input_columns(features: list[str], price_logged: bool = False,
                        price_column: str = "amt_goods_price") -> dict[str, Column]:
    """Model inputs as doubles with NaN as NULL; the goods price is logged
    unless the input already carries the logged price."""
    out = {}
    for f in features:
        if f == price_column and not price_logged:
            out[f] = log_positive(f)
        else:
            out[f] = clean_double(F.col(f).cast("double"))
    return out


# ---------------------------------------------------------------- scoring

def _node_arrays(ensemble: TreeEnsemble) -> dict[str, np.ndarray]:
    """The ensemble as flat node arrays; a leaf points to itself so that a walk
    of fixed depth stays on the leaf it reached."""
    feature_index = {f: i for i, f in enumerate(ensemble.features)}
    rows, roots, depth = [], [], 0
    for _, nodes in sorted(ensemble.trees.items()):
        position = {nid: len(rows) + i for i, nid in enumerate(_reachable(nodes))}
        roots.append(position[0])
        for nid, me in position.items():
            n = nodes[nid]
            if n.is_leaf:
                rows.append((0, 0.0, me, me, True, float(n.leaf_value)))
            else:
                # A split whose branches meet may lack a threshold: either way is right.
                rows.append((feature_index[n.feature], math.nan if n.threshold is None else float(n.threshold),
                             position[n.left], position[n.right], bool(n.default_left), 0.0))
        depth = max(depth, _depth(nodes, 0))
    names = ["feature", "threshold", "left", "right", "default_left", "leaf"]
    arrays = {name: np.array(values) for name, values in zip(names, zip(*rows))}
    return arrays | {"roots": np.array(roots, dtype=np.int64), "depth": depth}


def _reachable(nodes: dict[int, Node]) -> list[int]:
    """The ids of the nodes that rows can reach, the root first."""
    found = [0]
    for nid in found:
        if not nodes[nid].is_leaf:
            found += [c for c in dict.fromkeys((nodes[nid].left, nodes[nid].right)) if c not in found]
    return found


def _depth(nodes: dict[int, Node], node_id: int) -> int:
    n = nodes[node_id]
    return 0 if n.is_leaf else 1 + max(_depth(nodes, n.left), _depth(nodes, n.right))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def with_margin(df: DataFrame, ensemble: TreeEnsemble, price_logged: bool = False,
                keep: list[str] | None = None) -> DataFrame:
    """Adds ``margin``, the sum over trees, in tree order, of the leaf each row reaches."""
    kept = list(keep or df.columns)
    if not ensemble.features:
        constant = sum(nodes[0].leaf_value for _, nodes in sorted(ensemble.trees.items()))
        return df.select(*kept, F.lit(float(constant)).alias("margin"))
    inputs = model_input_columns(ensemble.features, price_logged)
    nodes = df.sparkSession.sparkContext.broadcast(_node_arrays(ensemble))

    def margin(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in columns])
        return pd.Series(treeshap.margins(x, nodes.value))

    walk = F.pandas_udf(margin, "double")
    return df.select(*kept, walk(*[inputs[f] for f in ensemble.features]).alias("margin"))


def score(df: DataFrame, ensemble: TreeEnsemble, price_logged: bool = False,
          keep: list[str] | None = None, cutoff: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Adds ``margin``, ``probability`` and ``prediction`` to ``df``.

    ``prediction`` is 1 when probability > cutoff, or >= cutoff with ``inclusive``.
    """
    base = with_margin(df, ensemble, price_logged, keep)
    probability = sigmoid(F.col("margin"))
    hit = probability >= F.lit(cutoff) if inclusive else probability > F.lit(cutoff)
    return (base.withColumn("probability", probability)
            .withColumn("prediction", F.when(hit, F.lit(1)).otherwise(F.lit(0))))


def _paths(ensemble: TreeEnsemble) -> list[list[tuple[float, list[tuple]]]]:
    return [_tree_paths(nodes) for _, nodes in sorted(ensemble.trees.items())]


def explain(df: DataFrame, ensemble: TreeEnsemble, key_cols: list[str],
            price_logged: bool = False, feature_order: list[str] | None = None) -> DataFrame:
    """Per row: the key columns, ``values`` (model inputs) and ``shap`` arrays in
    ``feature_order`` (default: the ensemble's features, sorted)."""
    spark = df.sparkSession
    order = feature_order or ensemble.features
    inputs = model_input_columns(order, price_logged)
    xs = [f"_x{i}" for i in range(len(order))]
    ss = [f"_s{i}" for i in range(len(order))]
    prepared = df.select(*[F.col(k) for k in key_cols],
                         *[inputs[f].alias(x) for f, x in zip(order, xs)])
    tables = treeshap.add_pattern_tables(treeshap.compile_paths(_paths(ensemble), order))
    compiled = spark.sparkContext.broadcast(tables)
    schema = T.StructType([*prepared.schema.fields,
                           *[T.StructField(c, T.DoubleType()) for c in ss]])

    def run(batches):
        trees_ = compiled.value
        for frames in treeshap.gathered(batches):
            x = np.concatenate([pdf[xs].to_numpy(dtype=float, na_value=np.nan) for pdf in frames])
            phi, start = treeshap.shap_values(x, trees_), 0
            for pdf in frames:
                pdf[ss] = phi[start:start + len(pdf)]
                start += len(pdf)
                yield pdf

    return (prepared.mapInPandas(run, schema)
            .select(*key_cols, F.array(*xs).alias("values"), F.array(*ss).alias("shap")))


def explain_long(df: DataFrame, ensemble: TreeEnsemble, key_cols: list[str],
                 price_logged: bool = False, feature_order: list[str] | None = None) -> DataFrame:
    """One row per input row and model feature: keys, ``feature``, ``value``, ``shap``."""
    order = feature_order or ensemble.features
    wide = explain(df, ensemble, key_cols, price_logged, order)
    names = F.array(*[F.lit(f) for f in order])
    return (wide.select(*key_cols, F.posexplode("shap").alias("pos", "shap"), "values")
            .select(*key_cols, names[F.col("pos")].alias("feature"),
                    F.col("values")[F.col("pos")].alias("value"), "shap"))
