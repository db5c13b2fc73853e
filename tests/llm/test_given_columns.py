"""Documents keep every column, also ones named like those that the operators make for themselves."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railyard.llm import line_dedup, mixing, near_duplicates, quality, substring_dedup, word_bpe
from railyard.llm.token_counts import read_vocabulary

CLASHING = ["_t", "_n", "_c", "_words", "_lines", "_chars", "_common", "_id", "_hash", "_runs", "_gone", "_source", "_copies",
            "_rows", "_copy", "given", "quality", "copies", "rows", "place", "order", "text_hash", "runs", "kept_id", "digest"]
PROSE = "the quiet river and the old stone house stood in the morning light of that garden"


@pytest.mark.parametrize("function", [quality.clean_documents, line_dedup.drop_repeated_lines, near_duplicates.without_near_duplicates,
                                      mixing.mixed_documents], ids=lambda f: f.__name__)
def test_columns_with_clashing_names(spark, function):
    rows = [(i, f"{PROSE} number {i}\n{PROSE} {i * 7} times {i}", f"s{i % 2}", *[f"{c}{i}" for c in CLASHING]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHING])
    out = function(docs)
    assert out.columns == docs.columns
    assert all(r[c] == f"{c}{r.doc_id}" for r in out.collect() for c in CLASHING)


def test_rows_with_one_id_take_the_copies_planned(spark):
    rows = [(None, f"{PROSE} {i}", "a") for i in range(300)] + [(i, PROSE, "b") for i in range(200)] + [(7, PROSE, "b")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    planned = {(r.doc_id, r.source): r.n for r in mixing.mixture_plan(docs, mixture=0.8).groupBy("doc_id", "source")
               .agg(F.sum("copies").alias("n")).collect()}
    taken = {(r.doc_id, r.source): r.n for r in mixing.mixed_documents(docs, mixture=0.8).groupBy("doc_id", "source")
             .agg(F.count("*").alias("n")).collect()}
    assert taken == {key: n for key, n in planned.items() if n}
    assert planned[None, "a"] % 300  # the copies can't be shared out evenly


def test_words_are_encoded_whatever_the_order_of_rows(spark):
    # The order of the rows changes at every reading; an empty key is not a missing one.
    vocabulary = read_vocabulary(word_bpe.VOCABULARY)
    rows = [(str(i), f"{PROSE} {i} {i * i}") for i in range(400)] + [("", "empty key"), (None, "no key")]
    docs = spark.createDataFrame(rows, "key string, text string").coalesce(1)
    want = {(r.key, tuple(r.ids)) for r in word_bpe.encode_texts(docs, vocabulary, "key").collect()}
    shuffled = docs.sortWithinPartitions(F.rand())
    got = {(r.key, tuple(r.ids)) for r in word_bpe.encode_texts(shuffled, vocabulary, "key", block_bytes=2000).collect()}
    assert got == want and len(got) == len(rows) and {"", None} <= {key for key, _ in got}


def test_representatives_are_spread_evenly():
    rng = random.Random(6)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(300)) for _ in range(60)]
    texts = pa.table({"text": texts, "place": list(range(60))})
    values = substring_dedup._representatives(texts, 50)[0]
    edges = substring_dedup.range_edges(16, 50 - substring_dedup.PIECE + 1)
    counts = np.diff(np.append(np.searchsorted(values, edges), len(values)))
    assert counts.max() < 1.2 * counts.mean()
