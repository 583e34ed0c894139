"""Hashed text features, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_bytes, text_slices

# Odd multipliers that spread sums and pairs of hashes over 64 bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
_SKIP = np.uint64(0x165667B19E3779F9)
# Lengths in bytes of the stems that stand for all inflections of a word.
_STEMS = (4, 6)
# Weight of the byte at each place of a word; places beyond the table start over.
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters and digits with A-Z lower-cased, 0 for everything else; bytes of non-ASCII characters count as letters.
_WORD = np.zeros(256, dtype=np.uint8)
_WORD[128:] = np.arange(128, 256)
_WORD[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_WORD[ord("a") : ord("z") + 1] = _WORD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
# The kind of each byte: upper case, lower case (with non-ASCII), digit, or the character itself.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("a") : ord("z") + 1] = _KIND[128:] = ord("a")
_KIND[ord("0") : ord("9") + 1] = ord("0")


def spread(values: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` of well-mixed hashes."""
    mixed = (values ^ (values >> np.uint64(29))) * _SPREAD
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _NEXT
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _run_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each run of ``values``; ``first`` marks where runs start."""
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.empty(0, dtype=np.uint64)
    place = np.arange(len(values)) - np.repeat(begin, np.diff(np.append(begin, len(values))))
    return np.add.reduceat((values.astype(np.uint64) + np.uint64(1)) * _PLACES[place % len(_PLACES)], begin)


def word_grams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` of every word, its stems, every word pair and pair with one word between."""
    data, starts = text_bytes(texts)
    word = _WORD[data]
    inside = np.flatnonzero(word)
    first = np.diff(inside, prepend=-2) > 1
    hashes = _run_hashes(word[inside], first)
    owner = np.searchsorted(starts, inside[first], side="right") - 1
    rows, found = [owner], [spread(hashes, bits)]
    begin = np.flatnonzero(first)
    place = np.arange(len(inside)) - np.repeat(begin, np.diff(np.append(begin, len(inside))))
    for size in _STEMS:
        head = place < size
        rows.append(owner)
        found.append(spread(_run_hashes(word[inside[head]], first[head]) + np.uint64(size), bits))
    for gap, factor in ((1, _NEXT), (2, _SKIP)):
        same = owner[gap:] == owner[:-gap]
        rows.append(owner[gap:][same])
        found.append(spread((hashes[:-gap] * factor + hashes[gap:])[same], bits))
    return np.concatenate(rows), np.concatenate(found)


def hashed_words(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` of every word, A-Z in lower case and without punctuation."""
    data, starts = text_bytes(texts)
    word = _WORD[data]
    inside = np.flatnonzero(word)
    first = np.diff(inside, prepend=-2) > 1
    return np.searchsorted(starts, inside[first], side="right") - 1, spread(_run_hashes(word[inside], first), bits)


def token_shapes(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` of the shape of every token, pair of shapes, and repetition of the token before.

    A shape is the order of upper case, lower case, digits and each
    punctuation character in a token, with runs taken once.
    """
    data, starts = text_bytes(texts)
    inside = np.flatnonzero(~_SPACE[data])
    first = np.diff(inside, prepend=-2) > 1
    owner = np.searchsorted(starts, inside[first], side="right") - 1
    words = _run_hashes(data[inside], first)
    kind = _KIND[data[inside]]
    turn = first | (np.diff(kind, prepend=np.uint8(0)) != 0)
    shapes = _run_hashes(kind[turn], first[turn])
    same = owner[1:] == owner[:-1]
    again = same & (words[1:] == words[:-1])
    rows = [owner, owner[1:][same], owner[1:][again]]
    found = [spread(shapes, bits), spread((shapes[:-1] * _NEXT + shapes[1:])[same], bits), np.full(int(again.sum()), 1)]
    return np.concatenate(rows), np.concatenate(found)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int, chars: int) -> DataFrame:
    """``id, text, label`` of at most ``rows`` labelled texts, chosen by a hash of the id.

    Texts of more than ``chars`` characters are left to the others, so that the
    sample's size is bounded.  Only the chosen ids, not the texts, are moved.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    texts = docs.where(F.length(text_col) <= chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def scored(docs: DataFrame, text_col: str, out: str, score) -> DataFrame:
    """``docs`` with a double column ``out``: ``score`` maps an array of texts to an array of numbers.

    A column of that name is replaced.
    """
    given = docs.drop(out)
    schema = given.select("*", F.lit(0.0).alias(out)).schema
    at, names = given.columns.index(text_col), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score(part.column(at)), pa.float64())], names=names)

    return given.mapInArrow(run, schema)
