"""Packing tokenized documents into fixed-length training sequences by best-two-fit.

Only the number of documents of each length matters for a packing, and there
are at most as many lengths as a sequence has tokens.  So the corpus is
reduced to a histogram of lengths, the packing of that histogram is worked out
once, and every document finds its place by its length and its number among
the documents of that length.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import numbered, saved, text_slices

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
# Token ids of this many word parts are kept by a task, so that common ones are tokenized once.
KEPT_PARTS = 300_000

# Characters that stand after words.
TRAILING = ".,;:!?*#&%$"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its text's token ids followed by the end-of-text id; a null
    text is empty.  Only a document longer than a sequence is cut, into pieces
    of ``capacity`` tokens and a last shorter one.  Returns one row per piece:
    ``id, piece, start, length, ids_crc32, sequence_id, offset``, where
    ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's.  The tokenizer file is sent to every executor.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, id_col, text_col, capacity), "token_pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(lengths, capacity)
    ranked = numbered(pieces, ["length"], [id_col, "piece"], "_rank")
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = places(plan, length, rank)
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_in_order(
    docs: DataFrame, tokenizer_file: str, order: Sequence[str], stretch: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """``pack_documents`` for documents in a given order, which the numbers of the sequences follow.

    ``order`` names whole-number columns.  Documents whose first one lies in the
    same ``stretch`` of values are packed together, in one task, so a stretch
    should hold some thousands.  Inside it, sequences follow their first documents.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, capacity, order).withColumn("_stretch", F.floor(F.col(order[0]) / stretch))
    columns = [c for c in pieces.columns if c not in order]

    def pack(table: pa.Table) -> pa.Table:
        length, piece, *keys = (table.column(c).to_numpy() for c in ("length", "piece", *order))
        turn = np.empty(len(length), dtype=np.int64)
        turn[np.lexsort((piece, *reversed(keys)))] = np.arange(len(length))
        lengths, which, counts = np.unique(length, return_inverse=True, return_counts=True)
        rank = np.empty_like(turn)
        rank[np.lexsort((turn, which))] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
        sequence, offset = places(packing_plan(dict(zip(lengths.tolist(), counts.tolist())), capacity), length, rank)
        first = np.flatnonzero(offset == 0)
        number = np.empty(len(first), dtype=np.int64)
        number[sequence[first[np.argsort(turn[first])]]] = np.arange(len(first))
        return table.select(columns).append_column("sequence_id", pa.array(number[sequence])).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    packed = saved(pieces.groupBy("_stretch").applyInArrow(pack, f"{fields}, sequence_id bigint, offset bigint"), "packed_stretches")
    before = Window.partitionBy(F.lit(0)).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("_n"))
    firsts = sizes.select("_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return packed.join(firsts, "_stretch").withColumn("sequence_id", F.col("sequence_id") + F.col("_first")).drop("_stretch", "_first")


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, capacity: int, keep: Sequence[str] = ()) -> DataFrame:
    """Every document's token ids cut to ``capacity``: ``id, piece, start, length, ids_crc32`` and the columns to ``keep``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(vocabulary.value)
        for batch in batches:
            for part in text_slices(batch, "text", most_bytes=4 << 20):
                rows = []
                for at, ids in enumerate(words.encode(part.column(1))):
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        rows.append((at, piece, start, len(own), zlib.crc32(own.tobytes())))
                at, *rest = (pa.array(c) for c in zip(*rows))
                rest[0] = rest[0].cast(pa.int32())
                kept = [part.column(c).take(at) for c in keep]
                names = [id_col, "piece", "start", "length", "ids_crc32", *keep]
                yield pa.RecordBatch.from_arrays([part.column(0).take(at), *rest, *kept], names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *keep)
    more = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{more}")


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    """One instance for all tasks that a worker process runs: a tokenizer takes long to load and much memory."""
    return WordTokens(Tokenizer.from_str(vocabulary))


class WordTokens:
    """Token ids of whole texts, with each distinct word part tokenized once.

    The tokenizers this serves drop white space, so a text's ids are its words'
    ids one after another.  Punctuation after a letter is a run of tokens of its
    own, so a word is looked up as a stem and a tail.  A stem of plain letters
    goes straight to the vocabulary model, everything else through the whole
    tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self._forget()

    def _forget(self) -> None:
        # The ids of part number n stand in ``flat`` from ``starts[n]`` to ``starts[n + 1]``.
        self.parts: dict[str, int] = {}
        self.flat, self.starts = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as little-endian 32-bit numbers, the end-of-text id last."""
        if len(self.parts) > KEPT_PARTS:
            self._forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        stems, tails = _stems_and_tails(coded.dictionary)
        parts = np.stack([self._numbers(stems), self._numbers(tails)], axis=1)[coded.indices.to_numpy()].ravel()
        starts, flat = np.array(self.starts), np.array(self.flat, dtype="<u4")
        counts = np.diff(starts)[parts]
        ends = np.cumsum(counts)
        shift = np.repeat(starts[parts] - (ends - counts), counts)
        tokens = flat[np.arange(len(shift)) + shift]
        per_text = np.asarray(pc.list_value_length(split), dtype=np.int64)
        edges = np.concatenate([[0], ends])[2 * np.concatenate([[0], np.cumsum(per_text)])]
        for lo, hi in zip(edges.tolist(), edges[1:].tolist()):
            yield np.append(tokens[lo:hi], np.uint32(END_OF_TEXT)).astype("<u4", copy=False)

    def _numbers(self, coded: pa.DictionaryArray) -> np.ndarray:
        """The number of each word part; unknown ones are tokenized first."""
        distinct = coded.dictionary.to_pylist()
        odd = []
        for part in distinct:
            if part not in self.parts:
                if part.isascii() and part.isalpha() and part.islower():
                    self._learn(part, [token.id for token in self.model.tokenize(part)])
                else:
                    odd.append(part)
        for part, encoded in zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
            self._learn(part, encoded.ids)
        numbers = np.fromiter(map(self.parts.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        return numbers[coded.indices.to_numpy()]

    def _learn(self, part: str, ids: list[int]) -> None:
        self.parts[part] = len(self.starts) - 1
        self.flat.extend(ids)
        self.starts.append(len(self.flat))


def _stems_and_tails(words: pa.StringArray) -> tuple[pa.DictionaryArray, pa.DictionaryArray]:
    """Each word without the punctuation after its last letter, and that punctuation (up to 7 characters)."""
    bare = pc.ascii_rtrim(words, characters=TRAILING)
    tail = np.asarray(pc.subtract(pc.binary_length(words), pc.binary_length(bare)))
    last = pc.utf8_slice_codeunits(bare, -1).dictionary_encode()
    letters = np.array([_stays_letter(c) for c in last.dictionary.to_pylist()], dtype=bool)
    cut = (tail > 0) & (tail <= 7) & letters[last.indices.to_numpy()]
    stems = pc.if_else(pa.array(cut), bare, words)
    stems = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems)

    # A tail's bytes make up one number, so that equal tails are found without handling strings.
    size = np.where(cut, tail, 0)
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset + 1 : words.offset + 1 + len(words)]
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    keys = np.zeros(len(words), dtype=np.int64)
    for place in range(int(size.max(initial=0))):
        long = size > place
        keys[long] |= data[ends[long] - 1 - place].astype(np.int64) << (8 * place)
    distinct, which = np.unique(keys, return_inverse=True)
    names = [int(key).to_bytes(8, "big").lstrip(b"\0").decode("ascii") for key in distinct]
    return stems.dictionary_encode(), pa.DictionaryArray.from_arrays(pa.array(which.astype(np.int32)), pa.array(names, pa.string()))


def _stays_letter(character: str) -> bool:
    """Whether a letter is still one at the end of its normalized lower-case form; a dot or mark there would join punctuation that follows."""
    return unicodedata.category(character[:1] or " ")[0] == "L" and unicodedata.category(unicodedata.normalize("NFC", character).lower()[-1])[0] == "L"


def packing_plan(lengths: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Best-two-fit packing of ``lengths`` (length -> number of documents).

    A bin takes the longest document left, then again and again the longest
    that fits.  If room is left, its smallest document gives way to the two
    unpacked ones that fill the widened gap best, if they fill it better.  The
    same bin is repeated while its lengths last, so the plan has about as many
    distinct bins as there are lengths, whatever the number of documents.

    Returned as arrays sorted by ``key``: entry i serves the documents of one
    length from number ``first`` on, ``each`` per bin.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in lengths.items():
        left[length] = count
    used = np.zeros(capacity + 1, dtype=np.int64)
    entries, bins = [], 0
    while left.any():
        own = _fill(left, capacity)
        repeats = min(int(left[length]) // each for length, each in own.items())
        offset = 0
        for length, each in own.items():
            entries.append(((length << 40) + int(used[length]), int(used[length]), each, bins, offset))
            offset += length * each
            used[length] += each * repeats
            left[length] -= each * repeats
        bins += repeats
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("key", "first", "each", "bin", "offset"), table.T.copy()))


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """One bin as length -> number of documents."""
    free, room, own = left.copy(), capacity, {}
    while room and (fits := np.flatnonzero(free[: room + 1])).size:
        length = int(fits[-1])
        each = min(int(free[length]), room // length) if own else 1
        own[length] = own.get(length, 0) + each
        free[length] -= each
        room -= length * each
    smallest = min(own)
    if room and sum(own.values()) > 1:
        gap = room + smallest
        one = np.flatnonzero(free[: gap + 1])
        # For every first document the longest second one that fits beside it.
        longest = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
        other = longest[gap - one]
        other = np.where((other == one) & (free[one] < 2), longest[one - 1], other)
        fill = np.where(other > 0, one + other, 0)
        if fill.size and fill.max() > smallest:
            best = int(fill.argmax())
            own[smallest] -= 1
            for length in (int(one[best]), int(other[best])):
                own[length] = own.get(length, 0) + 1
    return {length: each for length, each in own.items() if each}


def places(plan: dict[str, np.ndarray], length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the documents with these lengths and numbers within their length."""
    at = np.searchsorted(plan["key"], (length << 40) + rank, side="right") - 1
    turn = rank - plan["first"][at]
    each = plan["each"][at]
    return plan["bin"][at] + turn // each, plan["offset"][at] + turn % each * length
