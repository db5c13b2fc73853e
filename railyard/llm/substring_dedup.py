"""Remove long strings that an earlier document holds too, byte by byte and exactly.

Strings of ``LENGTH`` bytes are compared by 64-bit fingerprints of their text.  Documents are dealt into
buckets in order of their ids; a bucket is a batch that joins an index.  The index is a family of sorted
arrays whose sizes grow geometrically: a new batch gets an array of its own, is looked up in all arrays
before it, and arrays of like size are merged.  Sorting by fingerprint instead of by text brings equal
strings together just as well, and an entry needs no text beside it.

Most strings occur once, so two passes keep the index small:

1. every string is represented by the smallest fingerprint of the short pieces in it, which equal strings
   share and neighbouring strings mostly share too; representatives found in a single document are put aside;
2. the strings that are left enter the index.

A bucket sends each fingerprint once, however often it holds it, and gets one bit back, so passages shared
by very many documents make no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.arrow_text import pack, sorted_distinct, text_bytes, unpack
from railyard.sources.tables import table_path

#: Bytes of a string that counts as a repeat.
LENGTH = 50
#: Bytes of the pieces whose smallest fingerprint represents a string.
PIECE = 18
#: Documents in a bucket, and bytes of text that are fingerprinted at a time.
BUCKET_DOCUMENTS, SLICE_BYTES = 5000, 2 << 20

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of the ``length`` bytes from each position on, built by doubling."""
    part, size, done, total = BYTE_VALUES[data], 1, 0, None
    while True:
        if length & size:
            held = part[done:]
            total = held.copy() if total is None else total[:len(held)] * np.uint64(pow(FACTOR, size, 1 << 64)) + held
            done += size
        if done == length:
            break
        part = part[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[size:]
        size *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def slices(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bucket's documents in order of their ids, some at a time: row numbers, bytes and bounds."""
    column = texts.column("text").combine_chunks()
    _, bounds = text_bytes(column)
    order = np.argsort(texts.column("place").to_numpy(), kind="stable")
    ends = np.cumsum(np.diff(bounds)[order])
    for rows in np.split(order, np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1):
        data, inner = text_bytes(column.take(pa.array(rows)))
        yield rows, data, inner


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Strings that lie within one document, as runs of neighbours with one representative.

    Returns each run's first string, number of strings, document and representative.
    """
    if len(data) < length:
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    least = sliding_minimum(fingerprints(data, PIECE), length - PIECE + 1)
    begins, sizes = bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    new[begins[sizes > 0]] = True
    ends = begins + sizes
    new[ends[sizes > 0]] = True
    first = np.flatnonzero(new)
    document = np.searchsorted(bounds, first[:-1], "right") - 1
    inside = first[:-1] < ends[document]
    return (first[:-1][inside], np.diff(first)[inside].astype(np.int32), document[inside].astype(np.int32),
            least[first[:-1][inside]])


def distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the first and last entry that holds each, and each entry's distinct value."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = np.flatnonzero(new)
    at = np.empty(len(values), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    if not len(values):
        return ranked, order, order, at
    return ranked[first], np.minimum.reduceat(order, first), np.maximum.reduceat(order, first), at


def range_edges(parts: int, width: int = 1) -> np.ndarray:
    """Where ranges begin that hold equally many values: random ones, of which only the smallest in any ``width``
    neighbours are kept.

    Of those, the share above a fraction ``u`` of all values follows from how far larger neighbours reach on both sides.
    """
    above = np.linspace(1, 0, 1025) ** (4 / width) if width > 1 else np.linspace(1, 0, 1025)
    share = 1 - above ** width - (width - 1) * (1 - above ** (width + 1)) / (width + 1)
    return (np.interp(np.arange(parts) / parts * share[-1], share, 1 - above) * 2.0 ** 64).astype(np.uint64)


def dealt(bucket: int, values: np.ndarray, marks: np.ndarray, parts: int, width: int = 1) -> pa.Table:
    """Sorted values dealt by range, with a mark each; ``width`` is that of ``range_edges``."""
    edges = np.searchsorted(values, range_edges(parts, width)).tolist() + [len(values)]
    rows = [(part, a, b) for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "bucket": pa.array([bucket] * len(rows), pa.int64()),
                     "steps": pa.array([pack(np.diff(values[a:b], prepend=np.uint64(0)), 8) for _, a, b in rows], pa.binary()),
                     "marks": pa.array([np.packbits(marks[a:b]).tobytes() for _, a, b in rows], pa.binary())})


SENT = "part int, bucket long, steps binary, marks binary"
ANSWER = "bucket long, part int, size int, bits binary"


def received(part: pa.Table) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """What the buckets sent to one part, in their order."""
    rows = sorted(part.to_pylist(), key=lambda r: r["bucket"])
    for row in rows:
        values = np.cumsum(unpack(row["steps"], 8), dtype=np.uint64)
        yield row, values, np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=len(values)).astype(bool)


def _answers(rows: list[tuple[dict, np.ndarray]]) -> pa.Table:
    return pa.table({"bucket": pa.array([r["bucket"] for r, _ in rows], pa.int64()),
                     "part": pa.array([r["part"] for r, _ in rows], pa.int32()),
                     "size": pa.array([len(bits) for _, bits in rows], pa.int32()),
                     "bits": pa.array([np.packbits(bits).tobytes() for _, bits in rows], pa.binary())})


def _bits(answers: pa.Table) -> np.ndarray:
    """A bucket's answers, in the order of the sorted values it sent."""
    rows = sorted(answers.to_pylist(), key=lambda r: r["part"])
    bits = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["size"]) for r in rows]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _representatives(texts: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, list]:
    """The bucket's distinct representatives, whether two of its documents share each, and the runs of each slice."""
    places, runs = texts.column("place").to_numpy(), []
    held_by = []
    for rows, data, bounds in slices(texts):
        runs.append(_runs(data, bounds, length))
        held_by.append(places[rows][runs[-1][2]])
    held_by = np.concatenate(held_by)
    values, first, last, _ = distinct_values(np.concatenate([r[3] for r in runs]))  # the bucket's documents come in order
    return values, held_by[first] != held_by[last], runs


def _candidates(texts: pa.Table, answers: pa.Table, length: int):
    """Strings whose representative is shared: fingerprint, rank of the document and position in the bucket's bytes.

    There may be as many as bytes, so the numbers are as short as the bucket allows.
    """
    values, _, runs = _representatives(texts, length)
    shared = values[_bits(answers)]
    found, begins = [], text_bytes(texts.column("text").combine_chunks())[1]
    short = np.uint32 if begins[-1] < 1 << 32 else np.int64
    # Rows with one id are one document.
    rank = np.unique(texts.column("place").to_numpy(), return_inverse=True)[1].astype(np.int32)
    for (first, sizes, document, least), (rows, data, bounds) in zip(runs, slices(texts)):
        at = np.searchsorted(shared, least)
        hit = shared[np.minimum(at, len(shared) - 1)] == least if len(shared) else np.zeros(len(least), bool)
        if hit.any():
            first, sizes, document = first[hit], sizes[hit], np.repeat(document[hit], sizes[hit])
            starts = np.arange(len(document)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            moved = begins[rows] - bounds[:-1]
            found.append((fingerprints(data, length)[starts], rank[rows][document], (starts + moved[document]).astype(short)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, short)
    return tuple(np.concatenate(x) for x in zip(*found))


def _shared_elsewhere(part: pa.Table) -> pa.Table:
    """Which representatives more than one document holds."""
    sent = list(received(part))
    values, counts = np.unique(np.concatenate([v for _, v, _ in sent]), return_counts=True)
    many = values[counts > 1]
    return _answers([(row, marks | np.isin(own, many, assume_unique=True)) for row, own, marks in sent])


def _held_earlier(part: pa.Table) -> pa.Table:
    """Which strings of each batch an earlier one holds, by the family of sorted arrays."""
    levels: list[np.ndarray] = []
    answers = []
    for row, own, _ in received(part):
        seen = np.zeros(len(own), bool)
        for level in levels:
            at = np.minimum(np.searchsorted(level, own), len(level) - 1)
            seen |= level[at] == own
        answers.append((row, seen))
        levels.append(own[~seen])
        while len(levels) > 1 and len(levels[-2]) <= 2 * len(levels[-1]):
            levels[-2:] = [np.sort(np.concatenate(levels[-2:]), kind="stable")]
        levels = [level for level in levels if len(level)]
    return _answers(answers)


def in_buckets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place``, the id with NULL as the smallest, and ``bucket``, a number that rises with it."""
    placed = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")))
    n = 1 + placed.count() // BUCKET_DOCUMENTS
    cuts = placed.approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<bigint>")
    return placed.withColumn("bucket", F.size(F.filter(bounds, lambda c: c <= F.col("place"))).cast("long"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, digest: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what is left of every text, as bytes.

    A byte goes if a string of ``length`` bytes over it also occurs in a document with a smaller id.  NULL
    and empty texts have no bytes; a NULL id comes before all others; rows with one id leave each other
    alone; one row comes out per row in.  With ``digest``, ``kept`` is the SHA-256 of the bytes left.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = in_buckets(docs.select("doc_id", "text")).groupBy("bucket")

    def representatives(key: tuple, bucket: pa.Table) -> pa.Table:
        return dealt(key[0].as_py(), *_representatives(bucket, length)[:2], parts, length - PIECE + 1)

    def strings(key: tuple, bucket: pa.Table, answers: pa.Table) -> pa.Table:
        values = sorted_distinct(_candidates(bucket, answers, length)[0])
        return dealt(key[0].as_py(), values, np.zeros(len(values), bool), parts)

    def cut(key: tuple, bucket: pa.Table, answers: pa.Table) -> pa.Table:
        kind = answers.column("kind").to_numpy()
        first, second = (answers.filter(pa.array(kind == k)) for k in (1, 2))
        values, rank, positions = _candidates(bucket, first, length)
        _, lowest, _, at = distinct_values(values)
        del values
        gone = _bits(second)[at] | (rank > rank[lowest][at]) if len(rank) else np.zeros(0, bool)
        del at
        return _cut(bucket, positions[gone], length, digest)

    shared = texts.applyInArrow(representatives, SENT).groupBy("part").applyInArrow(_shared_elsewhere, ANSWER)
    earlier = (texts.cogroup(shared.groupBy("bucket")).applyInArrow(strings, SENT)
               .groupBy("part").applyInArrow(_held_earlier, ANSWER))
    both = shared.withColumn("kind", F.lit(1)).unionByName(earlier.withColumn("kind", F.lit(2)))
    kept = "string" if digest else "binary"
    return texts.cogroup(both.groupBy("bucket")).applyInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept {kept}")


def _cut(texts: pa.Table, at: np.ndarray, length: int, digest: bool) -> pa.Table:
    """Every text without the strings that start at the given positions of the bucket's bytes."""
    data, bounds = text_bytes(texts.column("text").combine_chunks())
    steps = np.zeros(len(data) + 1, np.int32)
    steps[at] += 1  # no string is named twice
    steps[at + length] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    removed, spans, kept = [], [], []
    for a, b in zip(bounds, bounds[1:]):
        own = gone[a:b]
        removed.append(int(own.sum()))
        spans.append(int((own[1:] & ~own[:-1]).sum() + own[:1].sum()))
        left = data[a:b][~own].tobytes()
        kept.append(sha256(left).hexdigest() if digest else left)
    return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(np.diff(bounds)), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.string() if digest else pa.binary())})


def documents_without_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes, removed bytes and spans of every document, and the digest of what is left."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return remove_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
