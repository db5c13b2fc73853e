"""Encode texts with a word-level BPE vocabulary through a table of distinct words, and decode them.

A vocabulary that drops white space gives a word the same ids wherever it stands.  So Spark splits texts
into words, every distinct word is encoded once, and its ids return to the places where it stood:

1. texts are coded in blocks: a document is a list of numbers into its block's own word list;
2. the word lists of all blocks meet by word, each distinct word is encoded once, and every block gets
   the ids of its words back;
3. numbers are exchanged for ids by position.

A word crosses the network once per block, however often it occurs, so very common words make no hot
spot.  Ids become text through a lookup in the vocabulary's pieces, a table of fixed size that every task
holds.  Nothing depends on the table of distinct words fitting into one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.arrow_text import by_bytes, pack, sorted_distinct, text_bytes, unpack
from railyard.llm.token_counts import PIECES, load_tokenizer, read_vocabulary
from railyard.sources.tables import table_path

#: Bytes of text in a block.
BLOCK_BYTES = 24 << 20
VOCABULARY = "word_bpe_49k.json"
#: The ASCII characters that separate words; rarer white space stays inside them, the tokenizer drops it.
SPACES = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def _slice_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts, end to end, and the number of words of each text."""
    data, bounds = text_bytes(texts)
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # A text may end inside a run of letters that the next text continues.
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    starts, ends = sorted_distinct(edges[::2], cuts), sorted_distinct(edges[1::2], cuts)
    # Words and the spaces between them are pieces in turn; every other piece is taken.
    offsets = np.stack([starts, ends], 1).reshape(-1).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), max(len(offsets) - 1, 0),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces.take(pa.array(np.arange(0, len(pieces), 2))), np.diff(np.searchsorted(starts, bounds))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, most frequent first; the texts' words as numbers into them; words per text."""
    slices = [_slice_words(texts.slice(start, 1000)) for start in range(0, len(texts), 1000)]
    coded = pa.chunked_array([words for words, _ in slices], pa.large_string()).dictionary_encode().combine_chunks()
    coded = coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded
    numbers = coded.indices.to_numpy()
    order = np.argsort(-np.bincount(numbers, minlength=len(coded.dictionary)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return coded.dictionary.take(pa.array(order)), rank[numbers], np.concatenate([counts for _, counts in slices])


def _name(batch: pa.RecordBatch) -> int:
    """A block's name follows from its rows, so it is the same whenever Spark computes the block again."""
    digest = blake2b(digest_size=8)
    for column in ("row", "text"):
        data, bounds = text_bytes(batch.column(column).cast(pa.large_string()))
        digest.update(data)
        digest.update(bounds)
    return int.from_bytes(digest.digest(), "little", signed=True)


def _lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def _block_words(parts: int, block_bytes: int):
    """Per block and part of the word table: the block's distinct words of that part and their numbers."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", block_bytes):
            words = split_words(batch.column("text"))[0]
            if not len(words):
                continue
            part = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            used, counts = np.unique(part, return_counts=True)
            # Numbers rise within a part, so their steps are small and pack well.
            steps = [pack(np.diff(x, prepend=0)) for x in np.split(order, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), _name(batch))), pa.array(steps, pa.binary()),
                 _lists(words.take(pa.array(order)).cast(pa.string()), counts)],
                ["part", "block", "steps", "word"])

    return code


def _coded_texts(block_bytes: int):
    """Per block: its rows and their words as numbers into the block's distinct words, packed."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", block_bytes):
            _, numbers, counts = split_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(batch)]), _lists(batch.column("row"), np.array([len(counts)])),
                 _lists(counts.astype(np.int32), np.array([len(counts)])),
                 pa.array([pack(numbers)], pa.binary())],
                ["block", "row", "n_words", "numbers"])

    return code


def _encode_words(vocabulary: bytes):
    """Encode each distinct word of one part of the word table once; give every block its words' ids."""

    def encode(part: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(vocabulary)
        lists = part.column("word").combine_chunks()
        words = lists.flatten().dictionary_encode()
        ids = []
        for start in range(0, len(words.dictionary), PIECES):
            texts = words.dictionary.slice(start, PIECES).to_pylist()
            ids += [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        found = pa.array(ids, pa.list_(pa.uint16() if tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()))
        taken = found.take(words.indices)
        per_block = lists.value_lengths().to_numpy()
        lengths = taken.value_lengths().to_numpy().astype(np.int32)
        flat, bounds = taken.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
        edges = np.concatenate([[0], np.cumsum(per_block)])
        packed = [flat[bounds[a]:bounds[b]].tobytes() for a, b in zip(edges, edges[1:])]
        counts = [pack(lengths[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.table({"block": part.column("block"), "steps": part.column("steps"),
                         "n_ids": pa.array(counts, pa.binary()), "ids": pa.array(packed, pa.binary())})

    return encode


def _place_ids(wide: bool, packed: bool):
    """Exchange the numbers of a block's texts for the ids of their words."""

    def place(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        parts = words.to_pylist()
        numbers = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unpack(x["steps"])) for x in parts)]).astype(np.int64)
        lengths = np.concatenate([np.zeros(0, np.uint32), *(unpack(x["n_ids"]) for x in parts)])
        ids = _lists(np.frombuffer(b"".join(x["ids"] for x in parts), "<u4" if wide else "<u2"), lengths)
        where = np.empty(len(numbers), np.int32)
        where[numbers] = np.arange(len(numbers), dtype=np.int32)
        rows, placed = [], []
        for text in texts.to_pylist():
            rows += text["row"]
            ends = np.cumsum(text["n_words"])[:-1]
            placed += [ids.take(pa.array(where[own])).flatten().to_numpy().astype("<i4")
                       for own in np.split(unpack(text["numbers"]), ends)]
        out = {"row": pa.array(rows, pa.string()),
               "ids": _lists(np.concatenate([np.zeros(0, np.int32), *placed]), np.array([len(x) for x in placed], np.int64))}
        if packed:
            out["packed"] = pa.array([x.tobytes() for x in placed], pa.binary())
        return pa.table(out)

    return place


def encode_texts(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", block_bytes: int = BLOCK_BYTES,
                 packed: bool = False) -> DataFrame:
    """``key, ids``: the token ids of each row's ``text``, one row out per row in.

    With ``packed``, a column of that name also holds them as little-endian 32-bit numbers, as token files do.

    The vocabulary must drop white space.  NULL and empty texts have no ids; NULL keys and repeated rows
    are kept; other columns are not carried; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    wide = load_tokenizer(vocabulary).get_vocab_size() > 1 << 16
    # Both readings below must cut the same blocks, in whatever order rows arrive.
    rows = docs.select(F.col(key).cast("string").alias("row"), "text").sortWithinPartitions("row", "text")
    words = rows.mapInArrow(_block_words(parts, block_bytes),
                            "part int, block long, steps binary, word array<string>")
    ids = words.groupBy("part").applyInArrow(_encode_words(vocabulary),
                                             "block long, steps binary, n_ids binary, ids binary")
    texts = rows.mapInArrow(_coded_texts(block_bytes), "block long, row array<string>, n_words array<int>, numbers binary")
    placed = texts.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        _place_ids(wide, packed), "row string, ids array<int>" + ", packed binary" * packed)
    return placed.select(F.col("row").cast(docs.schema[key].dataType).alias(key), *placed.columns[1:])


def vocabulary_pieces(vocabulary: bytes) -> list[str]:
    """The piece of text of every id, by position; ids without one have an empty piece."""
    content = json.loads(vocabulary)
    pieces = {i: piece for piece, i in content["model"]["vocab"].items()}
    pieces |= {x["id"]: x["content"] for x in content["added_tokens"]}
    return [pieces.get(i, "") for i in range(max(pieces) + 1)]


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the columns ``n_tokens`` and ``decoded``: the pieces of its ``ids`` with spaces between.

    That is how a tokenizer without a decoder of its own joins them.  The pieces are one constant of the plan,
    as large as the vocabulary, in which ids are looked up by position.
    """
    # No piece holds a line feed, as the vocabulary drops white space.
    pieces = F.split(F.lit("\n".join(vocabulary_pieces(vocabulary))), "\n")
    return encoded.withColumns({"n_tokens": F.size("ids").cast("long"),
                                "decoded": F.array_join(F.transform("ids", lambda i: F.get(pieces, i)), " ")})


def encoding_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Every document's number of tokens and the SHA-256 of its ids, as 32-bit numbers, and of the text they decode to."""
    decoded = decode_ids(encode_texts(docs, vocabulary, packed=True), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return encoding_digests(spark.read.parquet(table_path(tables, "documents")), read_vocabulary(VOCABULARY))
