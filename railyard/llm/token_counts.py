"""Count the tokens of texts without keeping them.

Arrow functions deal the texts into batches of equal bytes, cut them at boundaries that no token
crosses, and have the tokenizer encode every distinct piece of a batch once; only lengths leave the
function.  A very long text is cut like any other, so the library never holds one whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.arrow_text import by_bytes, cut_at_spaces, text_bytes
from railyard.sources.tables import table_path

#: Bytes of text that are encoded at a time.
BATCH_BYTES = 32 << 20
#: Pieces handed to the library in one call.
PIECES = 20_000
#: Tokens that fit in the context of a small model.
CONTEXT = 512
VOCABULARY = "byte_bpe_50k.json"


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: bytes):
    """The tokenizer of a ``tokenizers`` JSON file's content, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_lengths(tokenizer, pieces: pa.Array) -> np.ndarray:
    """Tokens of each piece; equal pieces are encoded once."""
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary
    lengths = np.zeros(len(distinct), np.int64)
    for start in range(0, len(distinct), PIECES):
        found = tokenizer.encode_batch_fast(distinct.slice(start, PIECES).to_pylist(), add_special_tokens=False)
        lengths[start:start + PIECES] = [len(x) for x in found]
    return lengths[coded.indices.to_numpy()]


def count_tokens(docs: DataFrame, vocabulary: bytes, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row's ``text``, one row out per row in.

    The tokenizer must split at white space before it merges, as byte-level BPE does.  NULL and empty
    texts have no bytes and no tokens; rows with equal ids are counted each; an empty table gives an
    empty table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        for batch in by_bytes(batches, "text", batch_bytes):
            data, bounds = text_bytes(batch.column("text"))
            pieces, first = cut_at_spaces(data, bounds)
            until = np.concatenate([[0], np.cumsum(piece_lengths(tokenizer, pieces))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(until[first]))],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a small model's context."""
    counts = count_tokens(spark.read.parquet(table_path(tables, "documents")), read_vocabulary(VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
