"""Fill-in-the-middle examples: cut each text into three parts at token boundaries and move the middle to the end.

A cut is given as a number of tokens, and needs the place of that boundary in the text.  The boundaries of a
batch of texts are kept in a learned index: straight lines that predict the offset of a boundary from its rank,
each off by no more than a byte can hold, and the difference of every boundary from its line.  It takes about one
byte a boundary instead of eight, is built piece by piece, and gives every offset exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.arrow_text import by_bytes, text_bytes
from railyard.sources.tables import table_path

#: What marks the three parts in the transformed text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are transformed, and of these the percentage that begin with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20
#: Bytes of text that a task transforms at once; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20
#: Bytes whose boundaries are found at once, and boundaries that one line covers at most.
PIECE_BYTES, LONGEST_LINE = 1 << 20, 4096
#: A line is off by no more than this.
LARGEST_RESIDUAL = 127


def token_starts(data: np.ndarray, before: int | None = None) -> np.ndarray:
    """Where tokens begin in UTF-8 bytes: runs of the letters A-Z and a-z, and every other character.

    ``before`` is the byte that precedes ``data`` in the same text, if any.
    """
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    after_letter = np.empty_like(letter)
    after_letter[1:] = letter[:-1]
    after_letter[:1] = before is not None and chr(before).isascii() and chr(before).isalpha()
    return ((data & 0xC0) != 0x80) & ~(letter & after_letter)


class RankIndex:
    """Offsets of ascending boundaries by their rank, as straight lines and small residuals."""

    def __init__(self, pieces: Iterator[np.ndarray]):
        """``pieces`` hold the offsets in order."""
        self.size = 0
        lines, residuals = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1))], []
        for offsets in pieces:
            line, residual = self._fit(offsets)
            lines.append((line[0] + self.size, *line[1:]))
            residuals.append(residual)
            self.size += len(offsets)
        self.first, self.offset, self.slope = map(np.concatenate, zip(*lines))
        self.residual = np.concatenate(residuals) if residuals else np.zeros(0, np.int8)

    @staticmethod
    def _fit(offsets: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Lines (first rank, offset, slope) over ``offsets``, and each offset's difference from its line.

        Lines join the ends of equal stretches; where one is off by too much, both halves are tried anew.
        """
        residual = np.zeros(len(offsets), np.int8)
        first = np.arange(0, len(offsets), LONGEST_LINE)
        length, done = LONGEST_LINE, []
        while len(first):
            last = np.minimum(first + length, len(offsets)) - 1
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            sizes = last - first + 1
            line = np.repeat(np.arange(len(first)), sizes)
            rank = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            off = offsets[first[line] + rank] - offsets[first[line]] - np.floor(slope[line] * rank).astype(np.int64)
            good = np.maximum.reduceat(np.abs(off), np.cumsum(sizes) - sizes) <= LARGEST_RESIDUAL
            kept = good[line]
            residual[first[line[kept]] + rank[kept]] = off[kept]
            done.append((first[good], offsets[first[good]], slope[good]))
            length //= 2
            halves = (first[~good, None] + np.array([0, length])).ravel()
            first = halves[halves < len(offsets)]
        first, offset, slope = map(np.concatenate, zip(*done)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(first)
        return (first[order], offset[order], slope[order]), residual

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of each rank: predicted by its line, corrected by its residual."""
        line = np.searchsorted(self.first, ranks, "right") - 1
        return (self.offset[line] + np.floor(self.slope[line] * (ranks - self.first[line])).astype(np.int64)
                + self.residual[ranks])


def index_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[RankIndex, np.ndarray]:
    """The index of all token starts in texts that lie end to end, and the first rank of each text.

    The end of the last text is the last boundary, and where a text ends, the next begins.
    """
    firsts = np.zeros(len(bounds), np.int64)
    found = 0

    def pieces():
        nonlocal found
        for start in range(0, len(data), PIECE_BYTES):
            end = min(start + PIECE_BYTES, len(data))
            starts = token_starts(data[start:end], int(data[start - 1]) if start else None)
            texts = slice(*np.searchsorted(bounds, (start, end)))
            starts[bounds[texts] - start] = True
            offsets = np.flatnonzero(starts) + start
            firsts[texts] = found + np.searchsorted(offsets, bounds[texts])
            found += len(offsets)
            yield offsets
        firsts[np.searchsorted(bounds, len(data)):] = found
        yield np.array([len(data)])

    return RankIndex(pieces()), firsts


def _transform(transformed: int, suffix_first: int) -> Callable:
    marks = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            index, firsts = index_tokens(data, bounds)
            n = np.diff(firsts)
            chance = np.stack(batch.column("chance").flatten().to_numpy().reshape(-1, 4), axis=1)
            cuts = np.sort(chance[:2] % (n + 1), axis=0)
            cuts = index.offsets(firsts[:-1] + cuts)
            forms, parts, outputs = [], [], []
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                text = data[start:end].tobytes()
                if not text or chance[2, i] % 100 >= transformed or any(mark in text for mark in marks):
                    forms.append("plain")
                    parts.append((None, None))
                    outputs.append(text)
                    continue
                first, second = cuts[:, i] - start
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                parts.append((len(prefix.decode()), len(middle.decode())))
                if chance[3, i] % 100 < suffix_first:
                    forms.append("spm")
                    outputs.append(b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle)))
                else:
                    forms.append("psm")
                    outputs.append(b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle)))
            prefixes, middles = zip(*parts) if parts else ((), ())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()), "form": pa.array(forms, pa.string()),
                                   "prefix_chars": pa.array(prefixes, pa.int64()), "middle_chars": pa.array(middles, pa.int64()),
                                   "output": pa.array(outputs, pa.string())})

    return transform


def fill_in_middle(docs: DataFrame, seed: int = 1, transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Transform every text of ``docs`` (``doc_id``, ``text``) for learning to fill gaps.

    Both cuts are drawn from a hash of ``seed`` and the id, so reruns agree and another seed cuts anew.  Returns
    one row per input row: ``doc_id, n`` (tokens), ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars,
    middle_chars`` (NULL if plain) and ``output``.  NULL counts as an empty text; empty texts, and texts that hold
    a mark themselves, stay plain; rows with equal ids and texts are transformed alike, and a NULL id is drawn for
    like an empty one; other columns are ignored; no documents give no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    rows = docs.select("doc_id", "text", chance.alias("chance"))
    ids = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_transform(transformed, suffix_first),
                           f"doc_id {ids}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    part = lambda after, before: F.substring_index(F.substring(output, len(after) + 1, F.length(output)), before, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    ahead = lambda mark: F.substring_index(F.substring_index(output, MIDDLE, 1), mark, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, ahead(SUFFIX)))
            .when(form == "spm", F.concat(ahead(PREFIX), middle, part(SUFFIX, PREFIX)))
            .otherwise(output))


def document_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """How every document was cut, with digests of the transformed text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(table_path(tables, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
