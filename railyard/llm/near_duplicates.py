"""Join documents whose sets of word n-grams are alike, and group them by their links.

The global order of n-grams, rare ones first, is cut into vertical fragments: each holds a range of
fingerprints of every document.  The work runs over fragments and sums up per document or pair:

1. all documents' n-grams meet by fragment, which tells how common each is.  A document with too many
   n-grams of its own has no partner; the rest are few;
2. two alike documents share one of their rarest n-grams, so only those bring pairs together.  Every
   document is first paired with the least individual one it meets, its leader, which links most large groups
   at once;
3. documents that are unlike their leader are paired with those that differ from it in the same n-grams;
4. the overlap of a pair is counted in each fragment and summed.

Documents with equal sets are one from the second step on.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.arrow_text import pack, sorted_distinct, unpack
from railyard.llm.substring_dedup import BYTE_VALUES, FACTOR, SENT, dealt, distinct_values, in_buckets, received, slices
from railyard.operators.clusters import connected_labels
from railyard.sources.tables import table_path
from railyard.storage import checkpointed

#: Words in an n-gram, and the least similarity of a link in percent of the union.
WORDS, SIMILAR = 5, 80
#: Fragments that a document's set is cut into when pairs are compared.
FRAGMENTS = 4

SPACES = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
LOWER = BYTE_VALUES.copy()
LOWER[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
ANSWER = "bucket long, part int, common binary"


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def ngrams(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each document's distinct n-grams, sorted, and the number of them per document."""
    n = len(bounds) - 1
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    starts, ends = sorted_distinct(edges[::2], cuts), sorted_distinct(edges[1::2], cuts)
    # A word's fingerprint is a difference of running sums, moved to the same power wherever it stands.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LOWER[data] * _powers(FACTOR, len(data)), dtype=np.uint64)])
    word = (sums[ends] - sums[starts]) * _powers(pow(FACTOR, -1, 1 << 64), len(data) + 1)[starts]
    word = (word ^ (word >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    per_document = np.diff(np.searchsorted(starts, bounds))
    document = np.repeat(np.arange(n), per_document)
    grams = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for i in range(words):
        grams = grams * np.uint64(0x94D049BB133111EB) + word[i:len(word) - words + 1 + i]
    whole = document[words - 1:] == document[:len(grams)]
    found, owner = [grams[whole]], [document[:len(grams)][whole]]
    # A text of fewer words is one n-gram.
    for row in np.flatnonzero((per_document > 0) & (per_document < words)):
        value = per_document[row:row + 1].astype(np.uint64)
        for w in word[document == row]:
            value = value * np.uint64(0x94D049BB133111EB) + w
        found.append(value)
        owner.append(np.array([row]))
    found, owner = np.concatenate(found), np.concatenate(owner)
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    found ^= found >> np.uint64(32)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=n)


def _sets(texts: pa.Table, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for rows, data, bounds in slices(texts):
        yield rows, *ngrams(data, bounds, words)


def _distinct_ngrams(sets: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of some sets, whether several documents hold each, and each entry's distinct n-gram."""
    values, first, last, at = distinct_values(np.concatenate([grams for _, grams, _ in sets]))
    return values, first != last, at


def _how_common(part: pa.Table) -> pa.Table:
    """For each n-gram that a bucket sent: 1 if one document holds it, else 1 more than the buckets that do, up to 255."""
    sent = list(received(part))
    values, at, counts = np.unique(np.concatenate([v for _, v, _ in sent]), return_inverse=True, return_counts=True)
    several = np.bincount(at, np.concatenate([m for _, _, m in sent]), len(values)) > 0
    common = np.where((counts > 1) | several, np.minimum(counts + 1, 255), 1)
    edges = np.cumsum([0, *(len(v) for _, v, _ in sent)])
    return pa.table({"bucket": pa.array([r["bucket"] for r, _, _ in sent], pa.int64()),
                     "part": pa.array([r["part"] for r, _, _ in sent], pa.int32()),
                     "common": pa.array([pack(common[at[a:b]], 1) for a, b in zip(edges, edges[1:])], pa.binary())})


def _members(texts: pa.Table, answers: pa.Table, words: int, similar: int) -> pa.Table:
    """One row per document; those that may have a partner carry their rarest n-grams and their fragments."""
    sets = list(_sets(texts, words))
    _, _, at = _distinct_ngrams(sets)
    rows = sorted(answers.to_pylist(), key=lambda r: r["part"])
    common = np.concatenate([unpack(r["common"], 1) for r in rows]) if rows else np.zeros(0, np.uint8)
    out = {name: [] for name in ("row", "n", "own", "node", "rarest", "fragments")}
    limits = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64)
    weights = np.split(common[at], np.cumsum([len(grams) for _, grams, _ in sets])[:-1])
    for weight, (documents, grams, counts) in zip(weights, sets):
        edges = np.concatenate([[0], np.cumsum(counts)])
        for row, a, b in zip(documents, edges, edges[1:]):
            n, held = int(b - a), grams[a:b]
            own = int((weight[a:b] == 1).sum())
            out["row"].append(row), out["n"].append(n), out["own"].append(own)
            if not n or 100 * (n - own) < similar * n:
                for name in ("node", "rarest", "fragments"):
                    out[name].append(None)
                continue
            order = np.lexsort((held, weight[a:b]))[:n - -(-similar * n // 100) + 1]
            out["node"].append(int.from_bytes(blake2b(held, digest_size=8).digest(), "little", signed=True))
            out["rarest"].append(held[order].view(np.int64))
            out["fragments"].append([x.tobytes() for x in np.split(held, np.searchsorted(held, limits))])
    return pa.table({"doc_id": texts.column("doc_id").take(pa.array(out["row"], pa.int64())),
                     "place": texts.column("place").take(pa.array(out["row"], pa.int64())),
                     "n": pa.array(out["n"], pa.int64()), "own": pa.array(out["own"], pa.int64()),
                     "node": pa.array(out["node"], pa.int64()), "rarest": pa.array(out["rarest"], pa.list_(pa.int64())),
                     "fragments": pa.array(out["fragments"], pa.list_(pa.binary()))})


def _held(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(*([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("held_a", "held_b")))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams each pair shares in one fragment."""
    for batch in batches:
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in _held(batch)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), pa.array(shared, pa.int64())],
                                         ["a", "b", "n_a", "n_b", "shared"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each n-gram of a fragment that only one document of the pair holds."""
    for batch in batches:
        grams = [np.setxor1d(a, b, assume_unique=True) for a, b in _held(batch)]
        rows = pa.array(np.repeat(np.arange(len(grams)), [len(g) for g in grams]))
        found = pa.array(np.concatenate(grams).view(np.int64) if grams else [], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in ("a", "b", "n_a", "n_b")), found],
                                         ["a", "b", "n_a", "n_b", "gram"])


def _side_by_side(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The fragments of the two nodes of each pair ``a, b``."""
    parts = nodes.select("node", "n", F.posexplode("fragments").alias("fragment", "held"))
    side = lambda name: parts.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), "fragment", F.col("held").alias(f"held_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"]).select("a", "b", "n_a", "n_b", "held_a", "held_b")


def _links(pairs: DataFrame, nodes: DataFrame, similar: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are alike, counted exactly, in both directions."""
    shared = (_side_by_side(pairs, nodes).mapInArrow(_overlaps, "a long, b long, n_a long, n_b long, shared long")
              .groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared")))
    alike = shared.filter(100 * F.col("shared") >= similar * (F.col("n_a") + F.col("n_b") - F.col("shared")))
    return checkpointed(alike.select(F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                                      F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))), "links")


def _still_apart(met: DataFrame, nodes: DataFrame, labels: DataFrame, similar: int) -> DataFrame:
    """Pairs ``a, b`` of different groups that may be alike, of all that met the same leader.

    Let ``x`` be unlike the leader.  It can be like ``y`` only if both differ from the leader in the same n-grams:
    in more than half of those in which ``y`` does, if the sizes are equal.  So the rarest differences are enough to
    bring such pairs together, and documents with unrelated changes rarely meet.  ``d`` counts the differences of a
    node from its leader; two sets are alike if at most ``(100 - similar) / (100 + similar)`` of their summed sizes
    differ between them.
    """
    label = lambda node, name: labels.select(F.col("id").alias(node), F.col("label").alias(name))
    members = met.join(label("a", "label"), "a").join(label("b", "main"), "b")
    split = members.filter("label != main").select("b").distinct()
    members = checkpointed(members.join(split, "b"), "members-apart")
    differ = checkpointed(_side_by_side(members.select("a", "b"), nodes)
                          .mapInArrow(_differences, "a long, b long, n_a long, n_b long, gram long"), "differences")
    several = differ.groupBy("b", "gram").agg(F.count("*").alias("rows")).filter("rows > 1")
    changes = (differ.join(several, ["b", "gram"], "left").groupBy("a", "b", "n_a", "n_b")
               .agg(F.count("*").alias("d"), F.sort_array(F.collect_list(F.when(F.col("rows") > 1, F.struct("rows", "gram")))).alias("common"))
               .join(members, ["a", "b"]))

    # How many of the rarest differences must be looked at; those that nobody shares come first and need no row.
    far = F.expr(f"least(d, n_a * {100 - similar} div {similar} + 1)")
    near = F.least(far, F.expr(f"d - ({100 + similar} * d + {100 - similar} * (n_b - n_a)) div {2 * (100 + similar)}"))
    keys = checkpointed(changes.withColumn("alone", F.col("d") - F.size("common")).withColumn("near", near)
                        .withColumn("seen", F.when(F.col("label") != F.col("main"), far).otherwise(F.col("near")) - F.col("alone"))
                        .filter("seen > 0")
                        .select("b", "a", F.col("n_a").alias("n"), "d", "alone", "near", "label", "main",
                                F.posexplode(F.slice("common", F.lit(1), F.col("seen").cast("int"))).alias("place", "key"))
                        .select("b", "key.gram", "a", "n", "d", "label", "main", "near", (F.col("alone") + F.col("place")).alias("place")), "keys")
    x, y = keys.filter("label != main").alias("x"), keys.filter("place < near").alias("y")
    # From the first difference that both have, at most the rest of the shorter list is shared.
    enough = F.expr(f"{100 + similar} * (x.d + y.d - 2 * least(x.d - x.place, y.d - y.place)) <= {100 - similar} * (x.n + y.n)")
    return (x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.gram") == F.col("y.gram")) & (F.col("x.label") != F.col("y.label")) & enough)
            .select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct())


def _groups(nodes: DataFrame, similar: int) -> DataFrame:
    """``id, label`` of every node: equal labels for nodes that links connect."""
    keys = checkpointed(nodes.select("node", "n", "own", F.explode("rarest").alias("gram")), "rarest")
    individual = F.struct((F.col("own") / F.col("n")).alias("share"), F.col("node").alias("leader"))
    leaders = keys.groupBy("gram").agg(F.min(individual).alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    met = checkpointed(keys.join(leaders, "gram").filter("node != first.leader")
                       .select(F.col("node").alias("a"), F.col("first.leader").alias("b")).distinct(), "met")
    links = _links(met, nodes, similar)
    vertices = nodes.select(F.col("node").alias("id"))
    labels = connected_labels(vertices, links)
    more = _links(_still_apart(met, nodes, labels, similar), nodes, similar)
    return labels if more.isEmpty() else connected_labels(vertices, links.unionByName(more))


def similar_documents(docs: DataFrame, words: int = WORDS, similar: int = SIMILAR) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if ``100 * shared >= similar * union`` over their distinct n-grams of lower-cased
    words; ``component_id`` is the smallest id that links reach.  A text of fewer words is one n-gram; NULL,
    empty and blank texts have none and stay alone.  A NULL id counts as the smallest and is its group's id;
    rows with equal ids are separate documents; an empty table gives an empty table.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = in_buckets(docs.select("doc_id", "text")).groupBy("bucket")

    def send(key: tuple, bucket: pa.Table) -> pa.Table:
        return dealt(key[0].as_py(), *_distinct_ngrams(list(_sets(bucket, words)))[:2], parts)

    def judge(key: tuple, bucket: pa.Table, answers: pa.Table) -> pa.Table:
        return _members(bucket, answers, words, similar)

    common = texts.applyInArrow(send, SENT).groupBy("part").applyInArrow(_how_common, ANSWER)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    members = checkpointed(texts.cogroup(common.groupBy("bucket")).applyInArrow(
        judge, f"doc_id {id_type}, place long, n long, own long, node long, rarest array<long>, fragments array<binary>"), "members")
    # Equal sets are one node; the document with the smallest id stands for them.
    first = members.filter("node is not null").groupBy("node").agg(F.min("place").alias("place"))
    nodes = checkpointed(members.join(first, ["node", "place"]).select("node", "n", "own", "rarest", "fragments")
                         .dropDuplicates(["node"]), "nodes")
    labels = _groups(nodes, similar)
    smallest = first.join(labels.withColumnRenamed("id", "node"), "node")
    component = smallest.join(smallest.groupBy("label").agg(F.min("place").alias("component")), "label").select("node", "component")
    chosen = F.coalesce("component", "place")
    return (members.select("doc_id", "place", "n", "node").join(component, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(chosen != F.lit(-(1 << 63)).cast("long"), chosen).alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the smallest id.

    Rows that share an id are kept or go together; columns stay as they are.
    """
    kept = (similar_documents(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.kept_id")), "left_semi")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return similar_documents(spark.read.parquet(table_path(tables, "documents")), words=4, similar=85)
