"""Fill-in-the-middle examples against cuts made with a regular expression, over small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.llm import fill_middle

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def by_hand(doc_id, text, seed=1):
    text = text or ""
    tokens = TOKEN.findall(text)
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    if not text or h3 % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:first]), "".join(tokens[first:second]), "".join(tokens[second:])
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    pieces = ["word", "É", "ßtra", " ", "\n", "😀", "1234", "<", ">", "<P", "S>", "ǅ", "\x00", "it's", "a" * 700, "漢字"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "x", "é", "<P>", "a <M> b", "a" * 9000, "!" * 9000, "no mark < P >", "🙂" * 5000 + "z" * 5000]
    return [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "a text without an id")]


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_every_boundary_is_found_again(piece, monkeypatch, rows):
    monkeypatch.setattr(fill_middle, "PIECE_BYTES", piece)
    texts = [(t or "").encode() for _, t in rows[-60:]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0] + [len(t) for t in texts])
    index, firsts = fill_middle.index_tokens(data, bounds)
    want = [at for start, t in zip(bounds, texts)
            for at in start + np.cumsum([0] + [len(x.encode()) for x in TOKEN.findall(t.decode())])[:-1]] + [len(data)]
    assert index.offsets(np.arange(index.size)).tolist() == want
    assert np.diff(firsts).tolist() == [len(TOKEN.findall(t.decode())) for t in texts]
    assert index.residual.dtype == np.int8


def test_examples_equal_those_made_by_hand(spark, rows):
    # Columns named like the operator's own are left out of account.
    docs = spark.createDataFrame([(*r, "given", 0) for r in rows], "doc_id long, text string, output string, n long").repartition(4)
    for seed in (1, 2):
        made = fill_middle.fill_in_middle(docs, seed)
        got = made.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
        key = lambda row: (row[0] is None, row[0])
        assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((by_hand(*r, seed) for r in rows), key=key)
        texts = {i: t or "" for i, t in rows}
        assert all(r.restored == texts[r.doc_id] for r in got)
        assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
