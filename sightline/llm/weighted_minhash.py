"""Near-duplicate documents by consistent weighted sampling of TF-IDF word shingles.

A document is the weighted set of its runs of five words.  A shingle weighs its
number of occurrences times an inverse document frequency that lies between 1
(found in up to FREQUENT of all documents) and 1/2 (found in every document), so
shared boilerplate counts less than the text around it.  Only the shingles above
FREQUENT need a lookup; there are at most (mean shingles per document / FREQUENT)
of them, whatever the number of documents.

Improved consistent weighted sampling draws ROWS x BANDS samples per document;
two documents agree in each with a probability equal to their weighted Jaccard
similarity.  Documents that agree in all samples of a band share a bucket.
Within a bucket links are verified exactly, and the linked documents are united.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.dense_counts import BLOCK, sum_over_corpus
from sightline.llm.stored import stored
from sightline.llm.word_hashes import hashed_words, mix, shingles, text_slices

BANDS = 10
ROWS = 3
THRESHOLD = 0.8
FREQUENT = 0.05
SLOTS = 1 << 20
#: Shingles that one task compares at a time; larger buckets are compared in blocks.
BLOCK_SHINGLES = 2_000_000

_U = np.uint64
_GRID = np.linspace(0, 40, 400_001)
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=_U)) | _U(1)


def weighted_samples(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample of a weighted set per seed, as a hash of the sampled point.

    Every item draws two Gamma(2, 1) values and a uniform one from its own hash;
    the item with the smallest resulting exponential race wins.  Equal sets give
    equal samples, and two sets agree in one with the probability of their
    weighted Jaccard similarity.
    """
    logs = np.log(weights).astype(np.float32)
    best = np.full(len(_SEEDS), np.inf, np.float32)
    won = np.zeros(len(_SEEDS), _U)
    for at in range(0, len(items), 2048):
        part = items[at:at + 2048]
        bits = part[None, :] * _SEEDS[:, None]
        bits ^= bits >> _U(32)
        bits *= _U(0xD6E8FEB86659FD93)
        rate = _GAMMA[(bits >> _U(48)).astype(np.int64)]
        shift = ((bits >> _U(16)) & _U(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(logs[None, at:at + 2048] / rate + shift)
        race = _LOG_GAMMA[((bits >> _U(32)) & _U(0xFFFF)).astype(np.int64)] - rate * (level - shift + 1)
        first = race.argmin(axis=1)
        row = np.arange(len(_SEEDS))
        lowest = race[row, first]
        better = lowest < best
        best[better] = lowest[better]
        point = part[first] ^ mix(level[row, first].astype(np.int64).astype(_U) + _SEEDS)
        won[better] = point[better]
    return won


def frequent_shingles(docs: DataFrame, text: str, total: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash slots, weights) of the shingles found in more than FREQUENT of ``total`` documents."""
    def count(batches):
        found = np.zeros(SLOTS, np.int64)
        for batch in text_slices(batches, text):
            words, ends = hashed_words(batch.column(0))
            slots = [np.unique(shingles(words[a:b])) & _U(SLOTS - 1) for a, b in zip(ends, ends[1:]) if b > a]
            if slots:
                found += np.bincount(np.concatenate(slots).astype(np.int64), minlength=SLOTS)
        return {"documents": found}

    least = FREQUENT * total

    def frequent(batches):
        for batch in batches:
            for block, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts = np.frombuffer(counts, "<i8")
                hot = np.flatnonzero(counts > least)
                yield pa.record_batch([pa.array(hot + block * BLOCK), pa.array(counts[hot])], ["slot", "documents"])

    rows = sum_over_corpus(docs.select(text), count).mapInArrow(frequent, "slot long, documents long").collect()
    rows.sort()
    slots = np.array([r[0] for r in rows], np.int64)
    share = np.minimum(np.array([r[1] for r in rows], float) / max(total, 1), 1)
    return slots, 0.5 + 0.5 * np.log(share) / np.log(FREQUENT)


def _weighted_set(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    items, times = np.unique(shingles(words), return_counts=True)
    return items, times * idf[(items & _U(SLOTS - 1)).astype(np.int64)]


def _idf_table(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    idf = np.ones(SLOTS, np.float32)
    idf[slots] = weights
    return idf


def _signatures(docs: DataFrame, id_col: str, text: str, frequent) -> DataFrame:
    """(id, copy_a, copy_b, size, bands) of every document; without words all but the id are null."""
    schema = pa.schema([("id", pa.int64()), ("copy_a", pa.int64()), ("copy_b", pa.int64()),
                        ("size", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(batches):
        idf = _idf_table(*frequent.value)
        for batch in text_slices(batches, text):
            words, ends = hashed_words(batch.column(1))
            rows = []
            for a, b in zip(ends, ends[1:]):
                if a == b:
                    rows.append((None, None, None, None))
                    continue
                own = words[a:b]
                place = mix(np.arange(b - a, dtype=_U)) | _U(1)
                copy = [int(x.astype(np.int64)) for x in (np.sum(own * place), np.sum(mix(own) * place))]
                items, weights = _weighted_set(own, idf)
                drawn = weighted_samples(items, weights).reshape(BANDS, ROWS)
                bands = mix(drawn[:, 0] * _U(3) + mix(drawn[:, 1] * _U(5) + mix(drawn[:, 2])))
                rows.append((*copy, len(items), bands.astype(np.int64).tolist()))
            yield pa.record_batch([batch.column(0).cast(pa.int64()),
                                   *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))], schema=schema)

    return docs.select(id_col, text).mapInArrow(sign, "id long, copy_a long, copy_b long, size long, bands array<long>")


def _weighted_sets(docs: DataFrame, text: str, frequent) -> DataFrame:
    """(id, items, weights): the weighted set of each document as sorted 32-bit hashes and floats."""
    def build(batches):
        idf = _idf_table(*frequent.value)
        for batch in text_slices(batches, text):
            words, ends = hashed_words(batch.column(1))
            items, weights = [], []
            for a, b in zip(ends, ends[1:]):
                found, weight = _weighted_set(words[a:b], idf)
                small, where = np.unique((found >> _U(32)).astype("<u4"), return_inverse=True)
                items.append(small.tobytes())
                weights.append(np.bincount(where, weight, len(small)).astype("<f4").tobytes())
            yield pa.record_batch([batch.column(0), pa.array(items, pa.binary()), pa.array(weights, pa.binary())],
                                  ["id", "items", "weights"])

    return docs.select("id", text).mapInArrow(build, "id long, items binary, weights binary")


class _Sets:
    """Weighted sets of one block, laid end to end so that one set is compared with all at once."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("id").to_numpy()
        parts = [np.frombuffer(x, "<u4") for x in table.column("items").to_pylist()]
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        self.items = np.concatenate(parts)
        self.weights = np.concatenate([np.frombuffer(x, "<f4") for x in table.column("weights").to_pylist()])
        self.totals = np.add.reduceat(self.weights.astype(float), self.starts[:-1])

    def one(self, i: int) -> tuple[np.ndarray, np.ndarray, float]:
        span = slice(self.starts[i], self.starts[i + 1])
        return self.items[span], self.weights[span], self.totals[i]

    def similarity(self, items: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
        """Weighted Jaccard similarity of one set with every set of the block."""
        at = np.minimum(np.searchsorted(items, self.items), len(items) - 1)
        common = np.where(items[at] == self.items, np.minimum(weights[at], self.weights), 0).astype(float)
        shared = np.add.reduceat(common, self.starts[:-1])
        return shared / (self.totals + total - shared)


def _spanning_links(table: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Verified links that connect whatever any verified pair of the block connects.

    One set after another is compared with all.  A set is left out only if all
    sets not compared yet are in one component already, so that no missing pair
    could unite anything.
    """
    sets = _Sets(table)
    n = len(sets.ids)
    group = np.arange(n)
    waiting = np.ones(n, dtype=bool)
    links = []
    while True:
        left = np.flatnonzero(waiting)
        names, sizes = np.unique(group[left], return_counts=True)
        if len(names) < 2:
            return links
        i = left[np.flatnonzero(group[left] == names[sizes.argmin()])[0]]
        waiting[i] = False
        near = np.flatnonzero(sets.similarity(*sets.one(i)) >= threshold)
        for other in np.unique(group[near]):
            if other != group[i]:
                links.append((int(sets.ids[i]), int(sets.ids[near[group[near] == other][0]])))
                group[group == other] = group[i]


def _links_in_blocks(members: DataFrame, threshold: float) -> DataFrame:
    def link(table):
        found = _spanning_links(table, threshold)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return members.groupBy("bucket", "block").applyInArrow(link, "a long, b long")


def _links_across_blocks(members: DataFrame, united: DataFrame, threshold: float) -> DataFrame:
    """Links between the blocks of large buckets.

    Two documents of one bucket that are not yet in one component cannot both
    belong to the bucket's main component.  So it is enough to compare the
    documents outside it with every other block.
    """
    placed = (members.join(united.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    main = (placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    rest = stored(placed.join(main, "bucket").filter(F.col("root") != F.col("main"))
            .withColumn("against", F.explode(F.expr("sequence(0, blocks - 1)"))).filter("against != block")
            .select("bucket", F.col("against").alias("block"), F.col("block").alias("home"), "id", "items", "weights"),
                  "outside-main-component")

    def link(left, right):
        links = {"a": [], "b": []}
        if left.num_rows and right.num_rows:
            near, far, roots = _Sets(left), _Sets(right), right.column("root").to_numpy()
            for i in range(len(near.ids)):
                linked = np.flatnonzero(far.similarity(*near.one(i)) >= threshold)
                # One link into each component is enough.
                for j in linked[np.unique(roots[linked], return_index=True)[1]]:
                    links["a"].append(int(near.ids[i]))
                    links["b"].append(int(far.ids[j]))
        return pa.table({k: pa.array(v, pa.int64()) for k, v in links.items()})

    homes = rest.select("bucket", "block", F.col("home").alias("from")).distinct()
    return (rest.groupBy("bucket", "block", "home")
            .cogroup(placed.join(homes, ["bucket", "block"]).groupBy("bucket", "block", "from"))
            .applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document with the class of near-duplicates it belongs to.

    Returns (id_col, class_id, kept): class_id is the smallest id that a chain
    of links of at least ``threshold`` reaches, and kept marks the document that
    has it.  Texts of equal words are copies.  A text of one to four words is a
    single shingle.  A null text or one without words resembles nothing and is
    its own class.  Rows that repeat an id count as one document if their texts
    agree.  Rows with a null id are left out.
    """
    spark = docs.sparkSession
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, "text", docs.count()))
    signed = stored(_signatures(docs, "id", "text", frequent), "signatures")

    copies = (signed.filter("size is not null").groupBy("copy_a", "copy_b")
              .agg(F.min("id").alias("first_id"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    copies = stored(copies, "distinct-texts")
    members = (copies.select(F.col("first_id").alias("id"), "size", F.posexplode("bands").alias("band", "value"))
               .select("id", "size", F.xxhash64("band", "value").alias("bucket")))
    # Bands often hold the same documents; one bucket of each set of documents is enough.
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.min("id").alias("least"),
                    F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
               .filter("n > 1").groupBy("n", "who", "least")
               .agg(F.min("bucket").alias("bucket"), F.first("total").alias("total"))
               .select("bucket", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks")))
    members = stored(members.join(buckets, "bucket")
                     .select("bucket", "id", "blocks", F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block")),
                     "bucket-members")
    # The texts' join has one form at every size, so that small runs tell what large ones need.
    texts = docs.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    sets = stored(_weighted_sets(texts, "text", frequent).dropDuplicates(["id"]), "weighted-sets")
    members = members.join(sets, "id")
    links = stored(_links_in_blocks(members, threshold), "verified-links")
    united = connected_components(links)
    large = members.filter("blocks > 1")
    if not large.select("id").isEmpty():
        across = _links_across_blocks(large, united, threshold)
        united = connected_components(links.union(across))

    classes = (copies.select("copy_a", "copy_b", "first_id")
               .join(united, F.col("first_id") == F.col("node"), "left")
               .select("copy_a", "copy_b", F.coalesce("root", "first_id").alias("class_id")))
    return (signed.join(classes, ["copy_a", "copy_b"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
            .withColumn("kept", F.col(id_col) == F.col("class_id")))
