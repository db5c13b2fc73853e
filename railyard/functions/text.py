"""Text column expressions: accent folding, slugs, reduced stop names, title case.

All of them are built from native Spark expressions so they stay in the JVM and
inside whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard import config

# Korean syllables decompose into their own letters one to one, so they may stay as they are.
_SYLLABLES = range(0xAC00, 0xD7A4)


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Compatibility decomposition without combining marks, as translation tables.

    Derived from ``unicodedata``: characters whose decomposition is a single base
    character go to ``translate``; the few that expand to several characters
    (ligatures, fractions) are replaced one by one.
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if cp in _SYLLABLES or not unicodedata.decomposition(ch):
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base == ch or not base:
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    return "".join(src), "".join(dst), tuple(multi)


def fold_accents(c: Column) -> Column:
    """Decompose compatibility characters and drop combining marks ('é' → 'e', 'ﬁ' → 'fi')."""
    src, dst, multi = fold_tables()
    folded = F.translate(c, src, dst)
    # Expanding characters are rare: only strings holding one are split into characters.
    expand = F.from_json(F.lit(json.dumps(dict(multi))), "map<string,string>")
    pattern = "[" + "".join(ch for ch, _ in multi) + "]"
    per_char = F.array_join(F.transform(F.split(folded, ""),
                                        lambda ch: F.coalesce(F.try_element_at(expand, ch), ch)), "")
    folded = F.when(folded.rlike(pattern), per_char).otherwise(folded)
    folded = F.regexp_replace(folded, r"\p{M}+", "")
    return F.when(c.rlike(r"[^\x00-\x7F]"), folded).otherwise(c)


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def strip_quotes(c: Column) -> Column:
    """Remove every double-quote character; text without one is passed on as it is."""
    return F.replace(c, F.lit('"'), F.lit(""))


def slugify(c: Column) -> Column:
    """Folded, lower-cased text where digits, '_' and punctuation runs become one space."""
    lowered = F.lower(fold_accents(c))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{Nl}\p{No}]+", " ")
    return F.regexp_replace(spaced, r"^ +| +$", "")


def reduce_stop_name(c: Column, stop_words=config.STOP_WORDS,
                     abbreviations=config.ABBREVIATIONS) -> Column:
    """Comparable key of a stop name: slug tokens without stop words, abbreviated.

    One-letter tokens and stop words are dropped, then common words are abbreviated.
    If nothing is left the lower-cased original is returned; NULL and '' pass through.
    """
    words = F.array(*[F.lit(w) for w in stop_words])
    abbrev = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in abbreviations.items()))
    tokens = F.split(slugify(c), " ")
    kept = F.filter(tokens, lambda t: (F.length(t) > 1) & ~F.array_contains(words, t))
    short = F.transform(kept, lambda t: F.coalesce(F.try_element_at(abbrev, t), t))
    return (F.when(c.isNull() | (c == ""), c)
            .when(F.size(short) == 0, F.lower(c))
            .otherwise(F.array_join(short, " ")))


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case each letter that starts a word; trimmed.

    A word starts at the beginning or after any character that is not a letter or
    digit, so ``saint-denis l'église 2e`` gives ``Saint-Denis L'Église 2e``.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}\p{N}])")
    cap = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return strip_ws(F.array_join(cap, ""))


def clean_column_name(c: Column) -> Column:
    """Header name → identifier: folded, lower-case, runs outside [a-z0-9] → '_', trimmed."""
    lowered = F.lower(fold_accents(c))
    snake = F.regexp_replace(F.regexp_replace(lowered, "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return F.when(snake == "", F.lit("col")).otherwise(snake)
