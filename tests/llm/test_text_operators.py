"""Operators on documents against brute-force versions, over small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import struct
from collections import Counter

import pytest

from railyard.llm import (licences, line_dedup, mixing, near_duplicates, quality, substring_dedup, token_counts,
                          word_bpe)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, quality string, node long, bucket string"


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made up: prose-like texts, near and exact copies, shared passages, and NULL, empty and odd ones."""
    rng = random.Random(7)
    syllables = ["an", "ther", "on", "Éa", "lo", "mi", "ra", "ß", "ti", "wo"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)] + ["the", "of", "and"] * 40
    texts = []
    for _ in range(40):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        texts.append("\n".join(lines))
    passage = " ".join(rng.choices(words, k=30))
    texts += [texts[0], texts[1] + " end", texts[2].replace(" ", "  ", 3), f"new {passage} text", f"{passage}\nother",
              None, "", " \t\n", "one", "two words", " x y <|endoftext|> z", "a " * 300, "no-space" * 900]
    listed = [(i, t, f"s{i % 3}" if i % 7 else None, "given", i, "own") for i, t in enumerate(texts)]
    return listed + [listed[5], (None, "a text without an id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(values):
    return sorted(values, key=lambda row: tuple((x is not None, x) for x in row))


def test_token_counts_equal_the_library(docs, rows, empty):
    vocabulary = token_counts.read_vocabulary(token_counts.VOCABULARY)
    tokenizer = token_counts.load_tokenizer(vocabulary)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows]
    for size in (100, 1 << 20):
        assert ordered(map(tuple, token_counts.count_tokens(docs, vocabulary, size).collect())) == ordered(want)
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_word_encoding_equals_the_library(docs, rows, empty):
    vocabulary = token_counts.read_vocabulary(word_bpe.VOCABULARY)
    tokenizer = token_counts.load_tokenizer(vocabulary)
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows]
    want = [(i, len(x), digest(struct.pack(f"<{len(x)}I", *x)), digest(tokenizer.decode(x, skip_special_tokens=False).encode()))
            for i, x in ids]
    assert ordered(map(tuple, word_bpe.encoding_digests(docs, vocabulary).collect())) == ordered(want)
    encoded = word_bpe.encode_texts(docs, vocabulary, block_bytes=500)
    assert ordered((r.doc_id, r.ids) for r in encoded.collect()) == ordered(ids)
    assert word_bpe.encode_texts(empty, vocabulary).count() == 0


def test_quality_signals(docs, rows, empty):
    def signals(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))

    got = quality.quality_signals(docs).select("doc_id", "quality.*").collect()
    assert ordered(tuple(r)[:6] for r in got) == ordered((i, *signals(t)) for i, t, *_ in rows)
    assert quality.clean_documents(docs).columns == docs.columns
    assert quality.clean_documents(empty).count() == 0


def test_quality_verdict(spark):
    common = "the of and to a in is that there house garden river stone morning quiet people little water evening".split()
    rng = random.Random(1)
    prose = " ".join(rng.choices(common, k=260)) + "."
    texts = [(1, prose), (2, " ".join(w + "***" for w in prose.split())), (3, prose.upper().replace(" ", "!! ")), (4, "too short")]
    kept = quality.clean_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_short_texts_keep_prose_only(spark):
    rng = random.Random(2)
    rare = ["".join(rng.choices("aeinorst", k=rng.randint(4, 9))) for _ in range(300)]
    prose = " ".join(rng.choice(["the", "of", "and", "to", "in"]) if i % 5 == 0 else rare[i] for i in range(90)) + "."
    menu = [a + b[:3] for a, b in zip(rare[:70], rare[70:])]
    # Made up: a long number as it stands in messages, and a menu torn out of a page.
    texts = [(1, prose), (2, prose + " 4876689123053285 5551234567 20260601"), (3, " | ".join(menu)), (4, " // ".join(menu))]
    judged = quality.quality_signals(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: r for r in judged.select("doc_id", "quality.*", quality.is_clean(judged["quality"]).alias("kept")).collect()}
    assert all(0.18 < got[i].character_distance < 0.25 for i in (2, 3, 4)), got
    assert [i for i, r in sorted(got.items()) if r.kept] == [1, 2]


def test_later_line_copies_go(spark, docs, empty):
    shared = "a line of more than five words\nshort\nanother line that also has many words"
    texts = [(1, f"first here\n{shared}\nend"), (2, f"{shared}\nsecond has words of its own too"), (3, "short\n\nshort"), (4, None),
             (5, "a line of more than five words\nnew")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), count="gone")
    assert sorted(map(tuple, got.collect())) == [
        (1, texts[0][1], 0), (2, "second has words of its own too", 3), (3, "short\n\nshort", 0), (4, None, 0), (5, "new", 1)]
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_later_copies_of_short_lines_go(spark):
    for size in (3, 5, 6, 7):
        signed = ["Ann Lee", "Sales desk", "Room nine", "Hall b", "Gate two", "Dock c", "Pier one"][:size]
        if size > 3:
            signed = [line.split()[0] if i < 5 else "" for i, line in enumerate(signed)]
            signed = signed[:4] + signed[5:] + signed[4:5]
        texts = [(i, "\n".join([f"text {i}", *signed, f"end {i}"])) for i in range(3)]
        got = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), count="gone")
        assert sorted(map(tuple, got.collect())) == [(0, texts[0][1], 0), (1, "text 1\nend 1", size), (2, "text 2\nend 2", size)]


def test_repeated_strings_go(docs, rows, empty, monkeypatch):
    lowest = -(1 << 63)
    texts = [(lowest if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, text in texts:
        for a in range(len(text) - 49):
            first[text[a:a + 50]] = min(first.get(text[a:a + 50], i), i)
    want = []
    for i, text in texts:
        gone = bytearray(len(text))
        for a in range(len(text) - 49):
            if first[text[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        want.append((None if i == lowest else i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    monkeypatch.setattr(substring_dedup, "BUCKET_DOCUMENTS", 9)
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", 700)
    got = [(*r[:4], bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()]
    assert ordered(got) == ordered(want) and any(r[2] for r in want)
    assert substring_dedup.remove_repeats(empty).count() == 0


def similar_groups(rows):
    """``doc_id, set size, smallest id of the group`` by comparing all pairs; a NULL id is the smallest."""
    def grams(text, n=4):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[a:a + n]) for a in range(max(len(words) - n + 1, 1))} if words else set()

    sets = [(-(1 << 63) if i is None else i, grams(t)) for i, t, *_ in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if group[a] != group[b] and x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    want = []
    for (i, x), g in zip(sets, group):
        least = min(j for (j, _), h in zip(sets, group) if h == g)
        want.append((None if i == -(1 << 63) else i, len(x), None if least == -(1 << 63) else least))
    return want


def test_near_duplicate_groups(docs, rows, empty):
    want = similar_groups(rows)
    got = near_duplicates.similar_documents(docs, words=4, similar=85)
    assert ordered(map(tuple, got.collect())) == ordered(want) and any(r[0] != r[2] for r in want)
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()
    assert near_duplicates.similar_documents(empty).count() == 0


def test_near_duplicates_in_large_families(spark):
    """Made up: versions of a few texts, changed by so much that many are unlike the first but like each other."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randint(0, 60)}"
    texts = []
    for _ in range(4):
        family = [[word() for _ in range(rng.choice((60, 150)))]]
        for _ in range(120):
            version = list(rng.choice(family[:rng.choice((1, 3, len(family)))]))
            for _ in range(rng.randint(1, 7)):
                at = rng.randrange(len(version))
                version[at:at + rng.choice((0, 1, 1, 2))] = [word() for _ in range(rng.choice((0, 1, 1, 3)))]
            family.append(version)
        texts += family
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    want = similar_groups(rows)
    sizes = Counter(least for *_, least in want)
    assert len(sizes) > 40 and sum(n > 1 for n in sizes.values()) > 10
    got = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=4, similar=85)
    assert ordered(map(tuple, got.collect())) == ordered(want)


def test_mixture_reaches_its_targets(spark, docs, empty):
    rng = random.Random(3)
    sized = [(i, "w " * rng.randint(1, 60), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    plan = mixing.mixture_plan(spark.createDataFrame(sized, "doc_id long, text string, source string"))
    once = plan.collect()
    assert ordered(map(tuple, once)) == ordered(map(tuple, plan.collect()))
    taken = Counter()
    for r in once:
        taken[r.source, r.target] += r.size * r.copies
        assert r.copies <= 2 and r.target <= 2 * r.source_size
    assert len(taken) == 4 and all(abs(words - target) <= 60 for (_, target), words in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(r.size for r in once))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_licence_notices(spark, docs):
    # Held-out wordings, and sentences that share words with notices.
    texts = [(1, "intro\nThis library is licensed under the Apache License, Version 2.0 (the License)."), (2, None), (3, ""),
             (4, "Code is released under the MIT License, see the file"), (5, "The driver was licensed under the old law in version 2.0"),
             (6, "The general public was free to use the source")]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(1, 1, "apache"), (4, 0, "mit")]
    assert licences.find_licences(docs).count() == 0


def test_wrapped_licence_notices(spark):
    gpl = ("    This program is free software: you can redistribute it and/or modify\n"
           "    it under the terms of the GNU General Public License as published by\n"
           "    the Free Software Foundation, either version 3 of the License, or\n"
           "    (at your option) any later version.")
    mit = " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and associated files"
    texts = [(1, f"The end of the story\n\n{gpl}\n\nMore of the text"), (2, f"{mit}\nLicensed under the Apache\nLicense, Version 2.0"),
             (3, "\n".join("Redistribution and use in source and binary forms, with or without modification, are permitted".split())),
             (4, "Released under the MIT License\nReleased under the MIT License\nLicensed under CC BY 4.0\nof the"),
             (5, "He was licensed under the\nold law of the\nMIT campus"),
             (6, "Licensed under the MIT\nLicense. Licensed under the Apache\nLicense, Version 2.0")]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.text.count("\n") + 1) for r in found) == [
        (1, 2, "gpl", 3), (2, 0, "mit", 2), (2, 2, "apache", 2), (3, 0, "bsd", 14), (4, 0, "mit", 1), (4, 1, "mit", 1),
        (4, 2, "creative-commons", 1), (6, 0, "mit", 2), (6, 1, "apache", 2)]


def test_pipeline_stages_keep_columns(spark):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == columns, name
