"""Exact duplicates against a plain grouping of small made-up rows."""

import hashlib
from collections import defaultdict

import pytest

from railyard.llm import exact_dedup

ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def brute_force(rows):
    """(doc_id, keep_id, group_size, text_sha256) of each row, and the number of distinct texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").translate(ASCII_LOWER).encode()).hexdigest()].append(doc_id)
    best = {d: max((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    return [(i, best[d], len(ids), d) for d, ids in groups.items() for i in ids], len(groups)


@pytest.fixture(scope="module")
def rows():
    """A text with very many copies, small groups, case that must and must not matter, repeats, NULLs."""
    listed = [(i, "Same text " * 3) for i in range(0, 600, 2)] + [(i, f"text {i // 3}") for i in range(1, 300, 2)]
    listed += [(1000, "ABC"), (1001, "abc"), (1002, "É"), (1003, "é"), (1004, None), (1005, ""), (1006, " "),
               (1007, "long " * 50_000), (1008, "LONG " * 50_000), (None, "abc"), (None, "no id"), (None, "no id")]
    return listed + [(598, "Same text " * 3)] * 40 + [(1001, "abc")]


@pytest.mark.parametrize("support", [1e-4, 0.05])
def test_groups_equal_a_plain_grouping(spark, rows, support):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = exact_dedup.copy_groups(docs, support).collect()
    want, n_texts = brute_force(rows)
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=key) == sorted(want, key=key)
    stays = [r for r in got if r.kept]
    assert len(stays) == len({r.text_sha256 for r in stays}) == n_texts
    assert all(r.doc_id == r.keep_id for r in stays)


def test_frequent_texts_are_few_and_certain(spark, rows):
    marked = spark.createDataFrame([(t or "", i) for i, t in rows], "digest string, place long")
    got = {r.digest: r.group_size for r in exact_dedup.frequent_winners(marked, 0.05).collect()}
    assert got == {"Same text " * 3: 340}


def test_documents_keep_their_columns(spark, rows):
    # Columns named like the operator's own.
    named = [(i, t, f"d{n}", n, "w") for n, (i, t) in enumerate(rows)]
    docs = spark.createDataFrame(named, "doc_id long, text string, digest string, place long, winner string")
    for support in (1e-4, 0.05):
        left = exact_dedup.without_copies(docs, support)
        assert left.columns == docs.columns
        got = left.collect()
        want, n_texts = brute_force(rows)
        assert len(got) == n_texts and {tuple(r) for r in got} <= set(named)
        assert {r.doc_id for r in got} == {keep for _, keep, _, _ in want}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.copy_groups(none).count() == 0
    assert exact_dedup.without_copies(none).count() == 0
