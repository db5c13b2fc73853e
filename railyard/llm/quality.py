"""Quality rules: how far a document's make-up lies from that of clean prose.

Two histograms describe a document: its characters by class, and its words by the most common words of
a language.  Each is compared with language references by Jensen-Shannon distance, which lies between 0
(equal) and 1 (nothing in common); the nearest language counts.  In short documents a number or an address
shifts the first histogram, and the second is coarse: where the first leaves doubt, both have to be near, and
texts full of symbols are rejected.  Everything is a Spark expression over one scan.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.words import SPACE, words
from railyard.sources.tables import table_path

#: Documents with fewer words are rejected.
MIN_WORDS = 50
#: Documents with fewer words are short: their common words alone do not make them clean.
MIN_WORDS_FOR_HISTOGRAM = 150
#: A document is clean if one of its histograms lies within this distance of a reference.
MAX_CHARACTER_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.20
#: A short document may lie so far off by its characters if its common words lie within the second distance.
MAX_SHORT_DISTANCE = 0.25
MAX_SHORT_WORD_DISTANCE = 0.21
#: Symbols that a short document may have for every hundred words.
MAX_SHORT_SYMBOLS = 10

#: Shares of characters in clean prose: small letters, capitals, digits, symbols, other signs, white space.
CHARACTER_CLASSES = {
    "en": (0.810, 0.016, 0.001, 0.001, 0.022, 0.150),
    "de": (0.815, 0.016, 0.001, 0.001, 0.022, 0.145),
    "fr": (0.790, 0.018, 0.001, 0.001, 0.025, 0.165),
    "es": (0.790, 0.018, 0.001, 0.001, 0.025, 0.165),
}
#: The most common words of each language and their shares of all words.
COMMON_WORDS = {
    "en": {"the": 0.055, "of": 0.029, "and": 0.023, "to": 0.017, "a": 0.014, "in": 0.012, "is": 0.010, "that": 0.009},
    "de": {"der": 0.055, "die": 0.029, "und": 0.023, "in": 0.017, "den": 0.014, "von": 0.012, "zu": 0.010, "das": 0.009},
    "fr": {"de": 0.055, "la": 0.030, "le": 0.022, "et": 0.017, "les": 0.014, "des": 0.012, "en": 0.011, "un": 0.009},
    "es": {"de": 0.055, "la": 0.029, "que": 0.022, "el": 0.017, "en": 0.014, "y": 0.011, "los": 0.010, "se": 0.009},
}


def distance(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance of two histograms: the root of their divergence in bits."""
    terms = []
    for p, q in zip(shares, reference):
        middle = (p + F.lit(q)) / 2
        terms.append(F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0))
        if q > 0:
            terms.append(F.lit(q) * F.log2(F.lit(q) / middle))
    return F.sqrt(F.greatest(reduce(add, terms) / 2, F.lit(0.0)))


def repeated_window_words(of: Column) -> Column:
    """How many of the words lie in a three-word window that occurs twice or more.

    Windows are sorted together with their places, so equal ones become neighbours; a document without
    repeats, found by counting its distinct windows, is not sorted.
    """
    rest = lambda a, start: F.slice(a, start, F.greatest(F.size(a) - (start - 1), F.lit(0)))
    joined = lambda a, b: F.concat(a, F.lit(" "), b)
    two = F.zip_with(of, rest(of, 2), joined)
    windows = F.slice(F.zip_with(two, rest(of, 3), joined), 1, F.greatest(F.size(of) - 2, F.lit(0)))

    def places(placed: Column) -> Column:
        pairs = F.zip_with(placed, rest(placed, 2),
                           lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, rest(at, 2), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array binds a value to a name, so that it is computed once.
    bind = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    found = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        bind(F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i")))),
             lambda p: bind(places(p), covered))))
    return F.when(F.size(of) < 4, F.lit(0)).otherwise(found).cast("long")


def quality_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with struct ``quality``: word, line and character counts and both distances.

    NULL text has no words; its distances are NULL.  Rows are judged one by one: equal rows get equal
    results, ties cannot arise, and an empty table stays empty.  A column of ``docs`` that is called
    ``quality`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keep = [c for c in docs.columns if c != "quality"]
    step = docs.select(*keep, F.struct(text.alias("text"), words(F.col("text")).alias("words")).alias("_t"))
    # The text is stripped of one class after another; lengths tell how many characters each had.
    names = ("small", "space", "capital", "digit", "symbol")
    last = F.col("_t.text")
    for name, kind in zip(names, (r"\p{Ll}+", SPACE + "+", r"\p{Lu}+", r"\p{Nd}+", r"[#*$%&|<>]+")):
        step = step.withColumn(f"_{name}", F.regexp_replace(last, kind, ""))
        last = F.col(f"_{name}")
    before = ("_t.text", "_small", "_space", "_capital", "_digit")
    count = {n: F.length(F.col(b)) - F.length(F.col(f"_{n}")) for n, b in zip(names, before)}
    count["other"] = F.length("_symbol")
    lines = F.filter(F.split("_t.text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = sorted({w for table in COMMON_WORDS.values() for w in table})
    counted = step.select(
        *keep, F.length("_t.text").alias("_chars"), F.struct(*[v.alias(k) for k, v in count.items()]).alias("_n"),
        F.size("_t.words").alias("_words"), lines.alias("_lines"), repeated_window_words(F.col("_t.words")).alias("_repeat"),
        F.filter(F.transform("_t.words", F.lower), lambda w: w.isin(common)).alias("_common"))

    share = lambda n, of: n / F.nullif(of, F.lit(0))
    order = ("small", "capital", "digit", "symbol", "other", "space")
    characters = [share(F.col(f"_n.{k}"), F.col("_chars")) for k in order]
    frequency = {w: share(F.size("_common") - F.size(F.array_remove("_common", w)), F.col("_words")) for w in common}
    shares = counted.select(*keep, "_n", "_words", "_lines", "_repeat", "_chars",
                            F.struct(*[c.alias(k) for k, c in zip(order, characters)]).alias("_c"),
                            F.struct(*[f.alias(w) for w, f in frequency.items()]).alias("_w"))

    def nearest(references: dict, histogram) -> Column:
        return F.least(*[distance(*histogram(table)) for table in references.values()])

    def word_histogram(table: dict[str, float]) -> tuple[list[Column], list[float]]:
        own = [F.col(f"_w.{w}") for w in table]
        rest = F.greatest(1 - reduce(add, own), F.lit(0.0))
        return [*own, rest], [*table.values(), 1 - sum(table.values())]

    return shares.select(*keep, F.struct(
        F.col("_words").cast("long").alias("n_words"),
        (F.col("_chars") - F.col("_n.space")).cast("long").alias("word_chars"),
        F.col("_n.symbol").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeat").alias("n_repeat_words"),
        nearest(CHARACTER_CLASSES, lambda t: ([F.col(f"_c.{k}") for k in order], list(t))).alias("character_distance"),
        nearest(COMMON_WORDS, word_histogram).alias("word_distance")).alias("quality"))


def base_failed(q: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])


def is_clean(q: Column) -> Column:
    """The verdict on a document's signals: not failed outright and close to some language."""
    near = (q["character_distance"] <= MAX_CHARACTER_DISTANCE) | (q["word_distance"] <= MAX_WORD_DISTANCE)
    short = q["n_words"] < MIN_WORDS_FOR_HISTOGRAM
    near_short = (q["character_distance"] <= MAX_CHARACTER_DISTANCE) | (
        (q["character_distance"] <= MAX_SHORT_DISTANCE) & (q["word_distance"] <= MAX_SHORT_WORD_DISTANCE))
    few_symbols = 100 * q["n_symbols"] <= MAX_SHORT_SYMBOLS * q["n_words"]
    return ~base_failed(q) & F.when(short, near_short & few_symbols).otherwise(near)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are, whatever their names.

    Each row is judged by its ``text`` alone: NULL and empty texts fail, and repeated rows stay or go together.
    """
    judged = quality_signals(docs.select("text", F.struct("*").alias("given")))
    # A generator drops the others; Spark would copy all signals into a filter and compute them anew for each use.
    return judged.select(F.inline(F.when(is_clean(F.col("quality")), F.array("given"))))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Signals and verdict of every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    q = F.col("quality")
    return quality_signals(docs).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(q).alias("base_failed"), is_clean(q).alias("kept"),
        q["character_distance"].alias("character_distance"), q["word_distance"].alias("word_distance"))
