"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Two tokenizers cut the same bytes differently.  Wherever a token of each ends at
the same byte, both sequences can be cut, and the tokens between two such places
form a group; the tokens of a group are linked with each other.  How many
documents link a pair of tokens says how well the two correspond.

Pair-document records far outnumber the documents, so they are never moved as
rows.  Each slice of the corpus writes them as compressed runs, ordered by pair
and dealt by the first tokenizer's token.  The runs' pairs are merged and
counted, and the counts then pass over the same runs once more, which adds up
what every document's links are worth.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import saved, text_slices

# A slice's runs are dealt to so many parts by the first tokenizer's token.
PARTS = 16
# Rows of a run that are unpacked at a time.
BLOCK_ROWS = 1 << 16
# Alignments of this many different words are kept by a task.
KEPT_WORDS = 250_000
# Links of a group are listed one by one up to this number; beyond it, by distinct tokens.
LISTED_LINKS = 256

_SPACE = ord(" ")


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE tokenizer with a sentencepiece model over all ``docs``.

    ``first_file`` is a ``tokenizers`` JSON file, which gets a space and the
    text; ``second_file`` a sentencepiece model, which adds that space itself.
    Special tokens in a text are plain text.

    Returns two tables.  The first has the columns of ``docs`` without the text
    (a column that has one of the new names is replaced) and

    * ``n_a, n_b, n_groups, n_links``: tokens of each, groups, and linked pairs of occurrences;
    * ``n_best``: links whose pair is in the most documents of all pairs of its first token, ties included;
    * ``count_sum``: documents of each link's pair, added up over the links;
    * ``groups_sha256``: digest of the groups, written as ``a1,a2|b1;a3|b2,b3`` with token ids.

    The second has one row per linked pair: ``a, b, documents, best``.

    A text that is null or empty, or whose tokens of either side do not spell it
    exactly (a model may change or lose characters), has zeros and an empty
    digest, and takes no part in the counts.  Repeated rows each count.
    """
    new = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in docs.columns if c not in (text_col, *new)]
    aligned = saved(aligned_slices(docs.select(F.struct(*kept).alias("document"), F.col(text_col).alias("text")), first_file, second_file), "aligned_slices")
    runs = aligned.where("part IS NOT NULL").select("part", "slice", "pairs", "records")
    pairs = saved(pair_counts(runs), "token_pairs")
    worth = link_worth(runs, pairs)
    rows = aligned.where("part IS NULL").drop("part", "pairs", "records").join(worth, ["slice", "place"], "left")
    totals = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in new[:-1]]
    return rows.select("document.*", *totals, "groups_sha256"), pairs


def aligned_slices(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Every document's counts and digest, and beside them the runs of each slice of documents.

    ``slice`` and ``place`` number the documents.  Rows with a ``part`` hold a
    run: its ``records`` (pair, place, times), and its ``pairs`` with their documents.
    """
    context = docs.sparkSession.sparkContext
    first, second = (context.broadcast(Path(f).read_bytes()) for f in (first_file, second_file))
    document = docs.schema["document"]
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    schema = (
        f"slice bigint, place int, document {document.dataType.simpleString()}, {', '.join(f'{n} bigint' for n in numbers)}, "
        "groups_sha256 string, part int, pairs binary, records binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = _word_alignments(first.value, second.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", most_bytes=2 << 20):
                counts, digests, records = words.align(part.column("text").to_pylist())
                n = part.num_rows
                whole = [pa.repeat(pa.scalar(number, pa.int64()), n), pa.array(np.arange(n, dtype=np.int32)), part.column("document")]
                whole += [pa.array(c) for c in counts] + [pa.array(digests, pa.string())]
                whole += [pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary())]
                kinds = pa.schema([(name, column.type) for name, column in zip(names, whole)])
                yield pa.RecordBatch.from_arrays(whole, schema=kinds)
                for own, *packed in packed_runs(*records):
                    row = dict(zip(("slice", "part", "pairs", "records"), (number, own, *packed)))
                    yield pa.RecordBatch.from_arrays([pa.array([row.get(f.name)], f.type) for f in kinds], schema=kinds)
                number += 1

    names = ["slice", "place", "document", *numbers, "groups_sha256", "part", "pairs", "records"]
    return docs.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def _word_alignments(first: bytes, second: bytes) -> WordAlignments:
    """One instance for all tasks that a worker process runs: tokenizers take long to load."""
    return WordAlignments(ByteTokens(first), PieceTokens(second))


class ByteTokens:
    """A byte-level BPE tokenizer, with the bytes of each of its tokens."""

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_buffer(file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spelling = [b""] * (max(vocabulary.values()) + 1)
        letters = byte_letters()
        for token, number in vocabulary.items():
            self.spelling[number] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, and the other bytes take
    the characters from U+0100 on in their order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class PieceTokens:
    """A sentencepiece model, with the bytes of each of its pieces.  It adds the space before a word."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self.model.id_to_piece(n) for n in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if self.model.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.space = self.model.piece_to_id("▁")

    def encode(self, words: list[str]) -> list[list[int]]:
        # Given nothing, the model adds no space.
        return [ids if word != " " else [self.space] for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1))]


class WordAlignments:
    """Alignments of whole texts, with each distinct word tokenized once.

    A word here is a run of spaces and what follows it up to the next space.
    Both tokenizers end a token before such a run, so a text's groups are its
    words' groups one after another.
    """

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.sides = first, second
        self.sizes = [np.array([len(s) for s in side.spelling]) for side in self.sides]
        most = max(len(side.spelling) for side in self.sides)
        # Each id in decimal with what follows it, in eight bytes.
        self.written = {end: np.array([f"{n}{end}" for n in range(most)], dtype="S8") for end in ",|;"}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.counts = np.empty((0, 4), dtype=np.int64)
        self.valid = np.empty(0, dtype=bool)
        self.texts: list[bytes] = []
        # The pairs of word n stand from starts[n] to starts[n + 1].
        self.starts, self.pairs, self.times = np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Four counts and the digest of each text, and the records ``(pair, text, times)`` of all."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        words, owner = split_words(texts)
        coded = words.dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        spelt = np.array([bool(t) for t in texts], dtype=bool)
        spelt[owner[~self.valid[numbers]]] = False
        inside = spelt[owner]
        numbers, owner = numbers[inside], owner[inside]
        counts = np.array([np.bincount(owner, c, minlength=len(texts)) for c in self.counts[numbers].T]).astype(np.int64)

        edges = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        order = numbers.tolist()
        digests = ["" if lo == hi else hashlib.sha256(b";".join([self.texts[n] for n in order[lo:hi]])).hexdigest() for lo, hi in zip(edges, edges[1:])]

        # A word's pairs are listed once per text, however often it stands there.
        distinct, often = np.unique(owner.astype(np.int64) << 32 | numbers, return_counts=True)
        text, word = distinct >> 32, distinct & 0xFFFFFFFF
        size = self.starts[word + 1] - self.starts[word]
        at = _ranges(self.starts[word], size)
        return counts, digests, (self.pairs[at], np.repeat(text, size), self.times[at] * np.repeat(often, size))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; unknown ones are aligned first."""
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def _learn(self, words: list[str]) -> None:
        spelt = [w.encode() for w in words]
        a, b = (_Tokens(side.encode(words), sizes) for side, sizes in zip(self.sides, self.sizes))
        valid = np.ones(len(words), dtype=bool)
        for tokens, side in zip((a, b), self.sides):
            tokens.compare(side.spelling, spelt, valid)
        a.keep(valid), b.keep(valid)
        a.group(b), b.group(a)
        n_groups = int(a.closes.sum())
        group_word = a.word[a.closes]
        in_a, in_b = (np.bincount(t.groups, minlength=n_groups) for t in (a, b))
        group, pair, times = _links(a, b, in_a, in_b)
        words_pairs = np.bincount(group_word[group], minlength=len(words))
        order = np.argsort(group, kind="stable")

        counts = [np.bincount(x, w, minlength=len(words)) for x, w in ((a.word, None), (b.word, None), (group_word, None), (group_word, in_a * in_b))]
        self.known.update(zip(words, range(len(self.valid), len(self.valid) + len(words))))
        self.counts = np.concatenate([self.counts, np.array(counts).T.astype(np.int64)])
        self.valid = np.concatenate([self.valid, valid])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(words_pairs)])
        self.pairs, self.times = np.concatenate([self.pairs, pair[order]]), np.concatenate([self.times, times[order]])
        self.texts += self._written(a, b, in_a, in_b, len(words))

    def _written(self, a: _Tokens, b: _Tokens, in_a: np.ndarray, in_b: np.ndarray, words: int) -> list[bytes]:
        """The groups of each word as text."""
        # A token stands after all earlier tokens of its own side and those of the other side's earlier groups.
        before_b, through_a = np.cumsum(in_b) - in_b, np.cumsum(in_a)
        out = np.empty(len(a.ids) + len(b.ids), dtype="S8")
        for side, shift, end in ((a, before_b, "|"), (b, through_a, ";")):
            place = np.arange(len(side.ids)) + shift[side.groups]
            out[place] = np.where(side.closes, self.written[end][side.ids], self.written[","][side.ids])
        ends = np.cumsum(np.bincount(a.word, minlength=words) + np.bincount(b.word, minlength=words)).tolist()
        data = out.tobytes()
        return [data[8 * lo : 8 * hi].translate(None, b"\0")[:-1] for lo, hi in zip([0, *ends], ends)]


class _Tokens:
    """One side's tokens of many words: ids, the word of each, and the byte at which it ends."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray):
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=int(counts.sum()))
        self.word = np.repeat(np.arange(len(ids)), counts)
        self.sizes = sizes[self.ids]

    def compare(self, spelling: list[bytes], words: list[bytes], valid: np.ndarray) -> None:
        """Mark the words as not ``valid`` that these tokens do not spell."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        same = np.bincount(self.word, self.sizes, minlength=len(words)) == lengths
        own = b"".join(map(spelling.__getitem__, self.ids[same[self.word]].tolist()))
        wanted = b"".join(compress(words, same))
        if own != wanted:
            differ = np.frombuffer(own, dtype=np.uint8) != np.frombuffer(wanted, dtype=np.uint8)
            same[np.repeat(np.flatnonzero(same), lengths[same])[differ]] = False
        valid &= same

    def keep(self, words: np.ndarray) -> None:
        inside = words[self.word]
        self.ids, self.word = self.ids[inside], self.word[inside]
        self.ends = np.cumsum(self.sizes[inside])

    def group(self, other: _Tokens) -> None:
        """Find the tokens that end where one of the other side does, and number the groups that they close."""
        shared = np.zeros(int(other.ends[-1]) + 1 if len(other.ends) else 1, dtype=bool)
        shared[other.ends] = True
        self.closes = shared[self.ends]
        self.groups = np.cumsum(self.closes) - self.closes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _links(a: _Tokens, b: _Tokens, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, pair, times)`` of the linked tokens; a pair is both ids in one number."""
    start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    large = in_a * in_b > LISTED_LINKS
    listed = np.flatnonzero(~large[a.groups])
    size = in_b[a.groups[listed]]
    left, right = np.repeat(listed, size), _ranges(start_b[a.groups[listed]], size)
    found = [(a.groups[left], a.ids[left] << 16 | b.ids[right], np.ones(len(left), dtype=np.int64))]
    for group in np.flatnonzero(large):
        (own, n), (other, m) = (np.unique(t.ids[s[group] : s[group] + k[group]], return_counts=True) for t, s, k in ((a, start_a, in_a), (b, start_b, in_b)))
        pair = (own[:, None] << 16 | other).ravel()
        found.append((np.full(len(pair), group), pair, np.outer(n, m).ravel()))
    return tuple(np.concatenate(c) for c in zip(*found))


def split_words(texts: Sequence[str | None]) -> tuple[pa.StringArray, np.ndarray]:
    """All words of a space and each text, and the number of each word's text.  A null or empty text has none."""
    joined = pa.array([" " + t if t else "" for t in texts], pa.large_string())
    _, offsets, data = joined.buffers()
    data = np.frombuffer(data or b"", dtype=np.uint8)
    ends = np.frombuffer(offsets, dtype=np.int64)[1 : len(texts) + 1]
    space = data == _SPACE
    begins = space & ~np.concatenate([[False], space[:-1]])
    begins[(ends - np.diff(ends, prepend=0))[np.diff(ends, prepend=0) > 0]] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return words, np.searchsorted(ends, starts, side="right")


def packed_runs(pair: np.ndarray, text: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The records dealt to parts and ordered by pair: part, its pairs with their documents, its records."""
    # Part, pair (32 bits) and text in one number, which sorts them all.
    part = (pair >> 16) % PARTS
    key = part << 58 | pair << 26 | text
    order = np.argsort(key)
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    if not len(first):
        return
    key, times = key[first], np.add.reduceat(times, first)
    edges = np.searchsorted(key >> 58, np.arange(PARTS + 1))
    for own in range(PARTS):
        lo, hi = edges[own], edges[own + 1]
        if hi > lo:
            pairs, texts = key[lo:hi] >> 26 & 0xFFFFFFFF, key[lo:hi] & 0x3FFFFFF
            distinct = np.flatnonzero(np.diff(pairs, prepend=-1))
            documents = np.diff(np.append(distinct, hi - lo))
            yield own, packed(pair=pairs[distinct].astype(np.uint32), documents=documents), packed(
                pair=pairs.astype(np.uint32), place=texts.astype(np.int32), times=times[lo:hi]
            )


def packed(**columns: np.ndarray) -> bytes:
    """Columns as zstd-compressed blocks."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table, max_chunksize=BLOCK_ROWS)
    return sink.getvalue().to_pybytes()


def blocks(run: bytes) -> Iterator[list[np.ndarray]]:
    """The columns of a run, one block after another."""
    for batch in pa.ipc.open_stream(run):
        yield [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def merged_counts(runs: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of several runs in their order, with their documents added up; one block of each run is open at a time."""
    sources, opened, heap = [blocks(r) for r in runs], {}, []

    def advance(n: int) -> None:
        if (block := next(sources[n], None)) is not None:
            opened[n] = block
            heapq.heappush(heap, (int(block[0][-1]), n))

    for n in range(len(runs)):
        advance(n)
    while heap:
        # No unopened block holds a pair up to the smallest of the last ones.
        last, cut = heap[0][0], []
        for n, (pair, documents) in opened.items():
            size = int(np.searchsorted(pair, last, side="right"))
            cut.append((pair[:size], documents[:size]))
            opened[n] = [pair[size:], documents[size:]]
        while heap and heap[0][0] == last:
            n = heapq.heappop(heap)[1]
            del opened[n]
            advance(n)
        pair, documents = (np.concatenate(c) for c in zip(*cut))
        distinct, which = np.unique(pair, return_inverse=True)
        yield distinct, np.bincount(which, documents).astype(np.int64)


def pair_counts(runs: DataFrame) -> DataFrame:
    """``a, b, documents, best`` of every linked pair: its documents, and whether no pair of ``a`` has more."""

    def merge(table: pa.Table) -> pa.Table:
        found = list(merged_counts([r.as_py() for r in table.column("pairs")]))
        pair, documents = (np.concatenate(c) for c in zip(*found))
        return pa.table({"a": (pair >> 16).astype(np.int32), "b": (pair & 0xFFFF).astype(np.int32), "documents": documents})

    dealt = runs.select("part", _together(), "pairs").groupBy("part", "together")
    sums = dealt.applyInArrow(merge, "a int, b int, documents bigint").groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # At most as many rows stand together here as the second vocabulary has tokens.
    most = F.max("documents").over(Window.partitionBy("a"))
    return sums.withColumn("best", F.col("documents") == most)


def link_worth(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``slice, place, n_best, count_sum`` of every document with links."""

    def pack(table: pa.Table) -> pa.Table:
        ordered = table.append_column("pair", pa.array(_pair(table))).sort_by("pair")
        run = packed(**{c: ordered.column(c).to_numpy() for c in ("pair", "documents", "best")})
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([run], pa.binary())})

    def add_up(own: pa.Table, counts: pa.Table) -> pa.Table:
        pair, documents, best = (np.concatenate(c) for c in zip(*blocks(counts.column("counts")[0].as_py())))
        out = []
        for number, run in zip(own.column("slice").to_pylist(), own.column("records")):
            found = [(place, times, np.searchsorted(pair, one)) for one, place, times in blocks(run.as_py())]
            place, times, at = (np.concatenate(c) for c in zip(*found))
            sums = [np.bincount(place, times * worth[at]).astype(np.int64) for worth in (best, documents)]
            places = np.flatnonzero(sums[1])
            out.append(pa.table({"slice": np.full(len(places), number), "place": places.astype(np.int32), "n_best": sums[0][places], "count_sum": sums[1][places]}))
        return pa.concat_tables(out)

    dealt = runs.select("slice", "part", _together(), "records")
    # The pairs of a part are bounded by the two vocabularies, and go to every group of its runs as one value.
    counts = pairs.withColumn("part", F.col("a") % PARTS).groupBy("part").applyInArrow(pack, "part int, counts binary")
    counts = dealt.select("part", "together").distinct().join(counts, "part").toDF("its_part", "its_together", "counts")
    sums = dealt.groupBy("part", "together").cogroup(counts.groupBy("its_part", "its_together")).applyInArrow(add_up, "slice bigint, place int, n_best bigint, count_sum bigint")
    return sums.groupBy("slice", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _pair(table: pa.Table) -> np.ndarray:
    return table.column("a").to_numpy().astype(np.int64) << 16 | table.column("b").to_numpy()


def _together() -> Column:
    """Number of the group of up to 256 slices, 8 from each of 32 partitions, whose runs one task takes."""
    return (F.shiftright("slice", 37) * (1 << 29) + F.shiftright(F.col("slice").bitwiseAND((1 << 32) - 1), 3)).alias("together")
