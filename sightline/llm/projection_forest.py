"""Near-duplicate vectors through a forest of random-projection trees.

Every tree splits the vectors of a label again and again at the middle of a random
projection.  Vectors near the middle go to both sides, so close vectors seldom part
in a tree, and hardly ever in all of them.  Vectors that end in one leaf are
compared exactly, and the links found are united.

Copies are one vector throughout.  Splits are made at quantiles, so even a crowd of
near-copies falls into leaves of bounded size, and the spill keeps it connected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.stored import stored

THRESHOLD = 0.93
#: Trees for vectors that spread evenly; crowded labels need more.
TREES = 8
#: Share of linked pairs that may part in all trees.
LOST = 0.002
LEAF = 1000
#: Share of a node on each side of its middle that goes to both children.
SPILL = 0.08
MAX_LEVELS = 40
#: Beyond this, vectors crowd so much that links form long chains, and no single one matters.
MAX_TREES = 64
SEED = 11

NODE = ["tree", "label", "dims", "node"]


def usable_vectors(df: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """(id, label, dims, unit, copy) of the rows that can have links."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform(vector, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(F.col("values"), F.lit(0.0), lambda a, x: a + x * x))
    return (df.filter(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label).alias("label"), F.size(vector).alias("dims"), values.alias("values"))
            .withColumn("norm", norm).filter("norm > 0")
            .select("id", "label", "dims", F.transform("values", lambda x: x / F.col("norm")).alias("unit"))
            .withColumn("copy", F.struct(F.xxhash64("unit"), F.xxhash64(F.lit(1), "unit"))))


def parting_chance(spread: float, threshold: float) -> float:
    """Chance that a split parts two vectors whose cosine is just ``threshold``.

    Along a random direction their distance is normal with the deviation of their
    distance in space, and the node's vectors are about normal with ``spread``.  The pair
    parts if it reaches across the band around the middle that goes to both sides.
    """
    distance = math.sqrt(2 - 2 * threshold)
    density = 1 / (spread * math.sqrt(2 * math.pi))
    band = 2 * SPILL / density / distance
    beyond = 2 * (math.exp(-band * band / 2) / math.sqrt(2 * math.pi) - band * (1 - math.erf(band / math.sqrt(2))) / 2)
    return min(density * distance * beyond, 0.9)


def trees_needed(vectors: DataFrame, leaf: int, threshold: float) -> int:
    """Trees that let at most LOST of the linked pairs part in all of them, in the label that needs most.

    The more a label's vectors crowd together and the more levels it has, the more often a pair parts.
    """
    probes = _projected(vectors, 8, 1).select("label", "dims", F.posexplode("projections").alias("probe", "p"))
    deviations = probes.groupBy("label", "dims", "probe").agg(F.count("*").alias("n"), F.stddev("p").alias("spread"))
    # A node deep in the tree is narrower than its label in the directions that led to it.
    labels = deviations.groupBy("label", "dims").agg(F.max("n").alias("n"), F.min("spread").alias("spread")).filter(F.col("n") > leaf)

    def count(batches):
        for batch in batches:
            trees = []
            for n, spread in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                together = (1 - parting_chance(max(spread, 1e-3), threshold)) ** _levels(n, leaf)
                trees.append(math.ceil(math.log(LOST) / math.log(1 - together)))
            yield pa.record_batch([pa.array(trees, pa.int64())], ["trees"])

    most = labels.select("n", "spread").mapInArrow(count, "trees long").agg(F.max("trees")).first()[0]
    return min(max(TREES, most or 0), MAX_TREES)


def _levels(n: int, leaf: int) -> int:
    """Levels of splits that bring ``n`` vectors down to leaves of about ``leaf``."""
    return min(MAX_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / leaf) / math.log2(1 / (0.5 + SPILL)))))


def _projected(vectors: DataFrame, levels: int, trees: int) -> DataFrame:
    """One row per vector and tree with the vector's projections, one for each level of the tree."""
    kind = vectors.schema["label"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            units = batch.column(3).to_pylist()
            parts = [np.zeros((len(units), levels), np.float32) for _ in range(trees)]
            dims = np.array([len(u) for u in units])
            for d in np.unique(dims):
                own = np.flatnonzero(dims == d)
                x = np.array([units[i] for i in own])
                for tree in range(trees):
                    parts[tree][own] = x @ np.random.default_rng([SEED, tree, int(d)]).standard_normal((int(d), levels))
            for tree in range(trees):
                yield pa.record_batch([pa.array(np.full(len(units), tree, np.int32)), *batch.columns[:3],
                                       pa.array(list(parts[tree]), pa.list_(pa.float32()))],
                                      ["tree", "id", "label", "dims", "projections"])

    return (vectors.select("id", "label", "dims", "unit")
            .mapInArrow(project, f"tree int, id long, label {kind}, dims int, projections array<float>"))


def forest_leaves(vectors: DataFrame, leaf: int = LEAF, threshold: float = THRESHOLD) -> DataFrame:
    """(tree, label, dims, node, id): the leaves of all trees, of at most about ``leaf`` vectors each."""
    largest = vectors.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    levels = _levels(largest, leaf)
    rows = _projected(vectors, levels, trees_needed(vectors, leaf, threshold)).withColumn("node", F.lit(1).cast("long"))
    for level in range(levels):
        rows = stored(rows, "forest-level").withColumn("p", F.get("projections", F.lit(level)))
        cuts = (rows.groupBy(*NODE).agg(F.count("*").alias("n"), F.percentile_approx("p", [0.5 - SPILL, 0.5 + SPILL], 1000).alias("cut"))
                .filter(F.col("n") > leaf).drop("n"))
        left = F.when(F.col("p") <= F.col("cut")[1], F.col("node") * 2)
        right = F.when(F.col("p") >= F.col("cut")[0], F.col("node") * 2 + 1)
        sides = F.when(F.col("cut").isNull(), F.array("node")).otherwise(F.array_compact(F.array(left, right)))
        rows = rows.join(cuts, NODE, "left").select("tree", "id", "label", "dims", "projections", F.explode(sides).alias("node"))
    return rows.drop("projections")


def _leaf_links(threshold: float):
    def link(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        x = np.array(table.column("unit").to_pylist())
        # Each vector takes the smallest number among its neighbours until nothing changes.
        group = np.arange(len(ids))
        near = [np.nonzero(x[i:i + 512] @ x.T >= threshold) for i in range(0, len(ids), 512)]
        a = np.concatenate([r + 512 * k for k, (r, _) in enumerate(near)])
        b = np.concatenate([c for _, c in near])
        while True:
            lowest = group.copy()
            np.minimum.at(lowest, a, group[b])
            lowest = lowest[lowest]
            if (lowest == group).all():
                break
            group = lowest
        far = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"a": ids[far], "b": ids[group[far]]})

    return link


def _link_counts(vectors: DataFrame, united: DataFrame, threshold: float) -> DataFrame:
    """(id, links): how many other vectors, copies counted, each linked vector reaches directly.

    Vectors within half the allowed angle of a component's first vector are all
    linked with each other, so they are counted and not compared.  Only the
    others meet the rest of their component.
    """
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    members = vectors.join(united.withColumnRenamed("node", "id"), "id").select("root", "id", "unit", "times")
    roots = vectors.join(united.select(F.col("root").alias("id")).distinct(), "id").select(F.col("id").alias("root"), F.col("unit").alias("first"), "times")
    inner = math.cos(math.acos(threshold) / 2) + 1e-9
    members = (members.union(roots.select("root", F.col("root").alias("id"), F.col("first").alias("unit"), "times"))
               .join(roots.drop("times"), "root").withColumn("core", dot("unit", "first") >= inner).drop("first"))
    members = stored(members, "component-members")
    core = members.filter("core").groupBy("root").agg(F.sum("times").alias("core_times"))
    outer = members.filter("not core").select("root", F.col("id").alias("outer_id"), F.col("unit").alias("outer_unit"), F.col("times").alias("outer_times"))
    pairs = (members.join(outer, "root").filter(F.col("id") != F.col("outer_id"))
             .filter(dot("unit", "outer_unit") >= threshold).select("id", "core", "times", "outer_id", "outer_times"))
    found = (pairs.select("id", F.col("outer_times").alias("n"))
             .union(pairs.filter("core").select(F.col("outer_id").alias("id"), F.col("times").alias("n")))
             .groupBy("id").agg(F.sum("n").alias("n")))
    return (members.join(core, "root").join(found, "id", "left")
            .select("id", "root", (F.coalesce("n", F.lit(0)) + F.when(F.col("core"), F.col("core_times") - F.col("times")).otherwise(0)).alias("links")))


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                           threshold: float = THRESHOLD, leaf: int = LEAF) -> DataFrame:
    """(id_col, n_links, component_id, kept) of every vector with an id.

    Two vectors are linked if their labels and lengths are equal and their cosine
    is at least ``threshold``.  component_id is the smallest id that links reach,
    and kept marks the vector that has it.  A vector links with nothing if it is
    null, empty or zero, holds null or non-finite values, or has no label.  Rows
    that repeat an id are kept, and count as copies if their vectors agree.
    """
    vectors = stored(usable_vectors(df, id_col, vector, label), "unit-vectors")
    distinct = stored(vectors.groupBy("label", "dims", "copy").agg(F.min("id").alias("id"), F.count("*").alias("times"), F.first("unit").alias("unit")),
                      "distinct-vectors")
    leaves = forest_leaves(distinct, leaf, threshold).join(distinct.select("id", "unit"), "id")
    united = connected_components(leaves.groupBy(*NODE).applyInArrow(_leaf_links(threshold), "a long, b long"))
    counts = _link_counts(distinct.select("id", "unit", "times"), united, threshold)
    found = (distinct.select("label", "dims", "copy", "times", F.col("id").alias("first_id"))
             .join(counts.withColumnRenamed("id", "first_id"), "first_id", "left"))
    linked = (vectors.drop("unit").join(found, ["label", "dims", "copy"])
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "first_id").alias("component_id"))
              .groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    every = df.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"))
    return (every.join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
