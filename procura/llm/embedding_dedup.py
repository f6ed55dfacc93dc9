"""Near-duplicate embeddings: every pair over a cosine threshold, found with cover trees.

On the unit sphere a cosine of at least c is a distance of at most
sqrt(2 - 2 * c). Vectors of a label form blocks; signs of a few fixed
projections keep neighbours together. Two blocks meet in a task only if their
centres are near enough for their covering radii. There each block gets a cover
tree, whose levels halve the radius, and both trees are traversed together: a
pair of nodes is dropped when its centres are too far apart for its radii,
linked as a whole when everything in it is near, and split otherwise.

Equal vectors are one node with a count. Tasks return the number of links of
each node and a spanning forest of the links, not the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..plans.workspace import checkpoint_root
from . import spans

BLOCK, LEAF, SIGNS = 2048, 32, 8
#: Rounding of a distance between unit vectors; bounds are used only beyond it.
SLACK = 1e-7


@dataclass
class Node:
    """Points within ``radius`` of a centre; ``centers`` and ``radii`` repeat those of the children."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    centers: np.ndarray | None = None
    radii: np.ndarray | None = None


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def cover_tree(points: np.ndarray, members: np.ndarray, reach: float = 2.0) -> Node:
    """Nested nets of these unit vectors: centres of a level are over ``reach`` / 2 apart and cover the rest."""
    center = points[members[0]]
    node = Node(members, center, float(distances(points[members], center[None]).max()))
    if len(members) <= LEAF or node.radius <= SLACK:
        return node
    while reach / 2 >= node.radius:
        reach /= 2
    apart = distances(points[members], points[members])
    left = np.ones(len(members), dtype=bool)
    for i in range(len(members)):
        if left[i]:
            own = left & (apart[i] <= reach / 2)
            own[i] = True
            left &= ~own
            own[i] = False
            node.children.append(cover_tree(points, np.concatenate([members[i:i + 1], members[own]]), reach / 2))
    node.centers = np.array([c.center for c in node.children])
    node.radii = np.array([c.radius for c in node.children])
    return node


def traverse(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[list, list]:
    """All pairs with at least this cosine: index pairs, and pairs of index sets that link as a whole."""
    most = float(np.sqrt(2 - 2 * cosine))
    pairs, wholes = [], []
    todo = [(cover_tree(a, np.arange(len(a))), cover_tree(b, np.arange(len(b))))]
    while todo:
        x, y = todo.pop()
        if not x.children and not y.children:
            i, j = np.nonzero(a[x.members] @ b[y.members].T >= cosine)
            pairs.append((x.members[i], y.members[j]))
            continue
        split_x, split_y = bool(x.children), bool(y.children)
        if split_x and split_y and min(x.radius, y.radius) * 2 < max(x.radius, y.radius):
            split_x, split_y = x.radius > y.radius, y.radius > x.radius
        xs, ys = x.children if split_x else [x], y.children if split_y else [y]
        apart = distances(x.centers if split_x else x.center[None], y.centers if split_y else y.center[None])
        radii = (x.radii if split_x else np.array([x.radius]))[:, None] + (y.radii if split_y else np.array([y.radius]))
        whole = apart + radii < most - SLACK
        wholes += [(xs[i].members, ys[j].members) for i, j in zip(*np.nonzero(whole))]
        todo += [(xs[i], ys[j]) for i, j in zip(*np.nonzero((apart - radii <= most + SLACK) & ~whole))]
    return pairs, wholes


def forest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links a[k] - b[k] reach from each of ``count`` indices."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(a, b, same: bool, cosine: float):
    """Nodes of two blocks: (node, smallest node reached, vectors linked)."""
    (nodes_a, counts_a, points_a), (nodes_b, counts_b, points_b) = a, b
    pairs, wholes = traverse(points_a, points_b, cosine)
    shift = 0 if same else len(nodes_a)
    linked_a, linked_b = np.zeros(len(nodes_a), np.int64), np.zeros(len(nodes_b), np.int64)
    left, right = [], []
    for i, j in pairs:
        np.add.at(linked_a, i, counts_b[j])
        np.add.at(linked_b, j, counts_a[i])
        left.append(i)
        right.append(j + shift)
    for i, j in wholes:
        linked_a[i] += counts_b[j].sum()
        linked_b[j] += counts_a[i].sum()
        left += [i, np.full(len(j), i[0])]
        right += [np.full(len(i), j[0] + shift), j + shift]
    nodes = nodes_a if same else np.concatenate([nodes_a, nodes_b])
    linked = linked_a if same else np.concatenate([linked_a, linked_b])
    some = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right)]
    root = forest(len(nodes), *some)
    keep = linked > 0
    return nodes[keep], nodes[root][keep], linked[keep]


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", block: int = BLOCK) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Vectors link if their labels are equal and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other rows linked
    directly, equal vectors included; ``component_id`` is the smallest id
    reached by links, and ``kept`` marks the row that has it. Rows with a NULL
    label, or a vector that is NULL, empty, zero or has a NULL or non-finite
    component, link with nothing, and neither do vectors of different lengths.
    """
    checkpoint_root(vectors.sparkSession)
    v = F.col("vector")
    usable = F.col("label").isNotNull() & v.isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0) \
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0)).alias("vector")) \
        .withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("count"))
    planes = np.random.default_rng(11).normal(size=(SIGNS, 4096))

    @spans.releasing
    def unit(batches):
        for batch in batches:
            packed, codes = [], []
            for x in batch["vector"]:
                x = x.values.to_numpy()
                x = x / np.abs(x).max()  # so that squares neither overflow nor vanish
                x = x / np.sqrt(x @ x)
                packed.append(x.tobytes())
                codes.append(int(((np.resize(planes, (SIGNS, len(x))) @ x > 0) << np.arange(SIGNS)).sum()))
            yield pa.record_batch([batch["node"], batch["count"], pa.array([f"{len(p) // 8} {l}" for p, l in zip(packed, batch["label"])], pa.string()),
                                   pa.array(codes, pa.int32()), pa.array(packed, pa.binary())], names=["node", "count", "key", "code", "unit"])

    points = nodes.mapInArrow(unit, "node long, count long, key string, code int, unit binary").checkpoint()
    # codes in order fill blocks; a code with more vectors than a block holds gets several
    sizes = points.groupBy("key", "code").count()
    before = F.sum("count").over(Window.partitionBy("key").orderBy("code")) - F.col("count")
    places = sizes.select("key", "code", F.floor(before / block).alias("first"), F.ceil(F.col("count") / block).alias("blocks"))

    def pack(table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(x.as_py() for x in table["unit"]), np.float64).reshape(table.num_rows, -1)
        center = data.mean(axis=0)
        radius = float(np.sqrt(((data - center) ** 2).sum(axis=1)).max())
        return pa.table([table["key"][:1], table["block"][:1], pa.array([center.tolist()]), pa.array([radius]),
                         *(pa.array([x.tobytes()], pa.binary()) for x in (table["node"].to_numpy(), table["count"].to_numpy(), data))],
                        names=["key", "block", "center", "radius", "nodes", "counts", "units"])

    packed = points.join(places, ["key", "code"]) \
        .select("key", (F.col("first") + F.pmod("node", "blocks")).alias("block"), "node", "count", "unit") \
        .groupBy("key", "block").applyInArrow(
            pack, "key string, block long, center array<double>, radius double, nodes binary, counts binary, units binary").checkpoint()
    a, b = (packed.select("key", *(F.col(c).alias(c + s) for c in ("block", "center", "radius"))) for s in "ab")
    gap = F.sqrt(F.aggregate(F.zip_with("centera", "centerb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    reach = F.col("radiusa") + F.col("radiusb") + float(np.sqrt(2 - 2 * cosine)) + SLACK
    meet = a.join(b, "key").where((F.col("blocka") <= F.col("blockb")) & (gap <= reach)).select("key", "blocka", "blockb")
    for s in "ab":
        meet = meet.join(packed.select("key", *(F.col(c).alias(c + s) for c in ("block", "nodes", "counts", "units"))), ["key", "block" + s])

    @spans.releasing
    def link(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch[c][r].as_py() for c in batch.schema.names}
                sides = [(n := np.frombuffer(row["nodes" + s], np.int64), np.frombuffer(row["counts" + s], np.int64),
                          np.frombuffer(row["units" + s], np.float64).reshape(len(n), -1)) for s in "ab"]
                out = _links(*sides, row["blocka"] == row["blockb"], cosine)
                yield pa.record_batch([pa.array(x) for x in out], names=["node", "root", "links"])

    links = meet.mapInArrow(link, "node long, root long, links long").checkpoint()
    parts = connected_components(links.select(F.col("node").alias("u"), F.col("root").alias("v")))
    counted = links.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))  # a node's own count includes the row itself
    placed = rows.select("id", "node").join(counted, "node", "left").join(parts.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left") \
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component")).checkpoint()
    least = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return placed.join(least, "component", "left").select(
        "id", "n_links", F.coalesce("least", "id").alias("component_id")).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
