"""A hidden Markov language model: the probability of whole texts under latent states.

The model reads a text word by word.  A state emits a word in two steps: first the
word's class, whose probability depends on the state, then the word within its
class, by its count in the corpus.  The most frequent words have a class of their
own, and the others share one with the words of equal ending.  So the states
stay small enough to send to every worker, while the vocabulary grows with the
corpus and never leaves its tables.

States are trained by the Baum-Welch method.  Every round, each partition works
out the expected counts of its texts under the current model, and their sum over
all partitions gives the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved, text_slices

STATES = 8
# Rounds of training over all texts.
ROUNDS = 4
# Words with a class of their own, and their greatest length; classes of word endings.
OWN_CLASSES, OWN_CHARS = 8192, 64
ENDING_CLASSES = 4096
CLASSES = OWN_CLASSES + ENDING_CLASSES
# Tokens of a text that training takes as one sequence.
STRETCH = 256
# The first states come from one stretch each of so many texts, in so many rounds.
FIRST_TEXTS, FIRST_ROUNDS = 1000, 10
# Weight, in tokens, of the corpus-wide distribution of classes in a state's own.
PRIOR = 100.0


class Model(NamedTuple):
    """Probabilities of the first state, of moves between states, and of classes by state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def score_texts(docs: DataFrame, learned: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the log10 probability of each whole text.

    The model learns from the rows for which ``learned`` holds.  A text's tokens
    are its words with A-Z in lower case, and one end; a null text is empty.
    New columns, which replace any of the same name:

    * ``n_tokens``, and ``n_known``: those that stand in the learned texts;
    * ``train_tokens``: tokens of all learned texts;
    * ``base_score``: log10 probability by the tokens' counts alone, with one added to each;
    * ``score``: log10 probability by the hidden Markov model.

    All unknown words count as one.  With nothing to learn from, all tokens are
    unknown and scores say little, but every text has them.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [F.col(c) for c in docs.columns if c not in (text_col, *new)]
    given = docs.select(F.struct(*kept).alias("document"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    slices = saved(encoded_slices(given), "encoded_texts", codec="zstd")
    texts = saved(classed_texts(slices), "classed_texts", codec="zstd")
    model = learn_states(texts.where("learned").select("classes"))
    return with_likelihood(texts, model).select("document.*", *new)


def encoded_slices(docs: DataFrame) -> DataFrame:
    """Texts as numbers of words, and beside them the words of each slice of texts.

    A text's row has its ``tokens`` (see ``by_byte``); a word's row has its
    ``number`` in the slice and how often the slice's learned texts have it
    (``seen``).  The end of a text is the empty word.
    """
    schema = f"slice bigint, document {docs.schema['document'].dataType.simpleString()}, learned boolean, tokens binary, word string, number int, seen bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", most_bytes=16 << 20):
                tokens, ends, words = word_numbers(part.column("text"))
                learned = part.column("learned").to_numpy(zero_copy_only=False)
                seen = np.bincount(tokens[np.repeat(learned, np.diff(ends, prepend=0))], minlength=len(words))
                packed = pa.array([by_byte(tokens[lo:hi]) for lo, hi in zip([0, *ends.tolist()], ends.tolist())], pa.binary())
                texts = [part.column("document"), part.column("learned"), packed]
                vocabulary = [words, pa.array(np.arange(len(words), dtype=np.int32)), pa.array(seen)]
                for filled, n in (([*texts, *(pa.nulls(part.num_rows, c.type) for c in vocabulary)], part.num_rows), ([*(pa.nulls(len(words), c.type) for c in texts), *vocabulary], len(words))):
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(number, pa.int64()), n), *filled], names=names)
                number += 1

    names = ["slice", "document", "learned", "tokens", "word", "number", "seen"]
    return docs.mapInArrow(run, schema)


def by_byte(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all the next ones, and so on: the higher ones are mostly zero and compress well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(data: pa.Buffer) -> np.ndarray:
    """The numbers that ``by_byte`` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<i4").ravel()


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokens of all texts as numbers of words, where each text's tokens end, and the words; the last one is the end of a text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(split)))
    numbers = coded.indices.to_numpy()
    # White space at either end of a text leaves empty words there.
    words = np.asarray(pc.not_equal(coded.dictionary, ""), dtype=bool)[numbers]
    owner, numbers = owner[words], numbers[words]
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)) + 1)
    last = len(coded.dictionary)
    tokens = np.full(int(ends[-1]) if len(ends) else 0, last, dtype="<i4")
    tokens[np.arange(len(numbers)) + owner] = numbers
    return tokens, ends, pa.concat_arrays([coded.dictionary, pa.array([""], coded.dictionary.type)])


def classed_texts(slices: DataFrame) -> DataFrame:
    """Every text with its tokens' ``classes`` as 16-bit numbers, its counts, and what its words add to its scores.

    ``within`` is the log10 probability of the words given their classes.
    """
    words = slices.where("word IS NOT NULL").select("slice", "number", "word", "seen")
    counts = words.where("seen > 0").groupBy("word").agg(F.sum("seen").alias("count"))
    own = counts.where(F.length("word") <= OWN_CHARS).orderBy(F.desc("count"), "word").limit(OWN_CLASSES)
    own = own.sparkSession.createDataFrame([(r["word"], n) for n, r in enumerate(own.collect())], "word string, own int")
    # At most OWN_CLASSES short words.
    counts = saved(counts.join(F.broadcast(own), "word", "left").withColumn("class", _class()), "word_counts")
    sizes = np.zeros((2, CLASSES))
    for r in counts.groupBy("class").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():
        sizes[:, r["class"]] = r["tokens"], r["words"]
    total, distinct = (int(n) for n in sizes.sum(axis=1))

    def look_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words.column("number").to_numpy())
        count, kind = (words.column(c).to_numpy()[order] for c in ("count", "class"))
        base = np.log10((count + 1) / (total + distinct + 1))
        within = np.log10((count + 1) / (sizes[0] + sizes[1] + 1)[kind])
        out = []
        for text in texts.column("tokens"):
            own = from_bytes(text.as_buffer())
            out.append((kind[own].astype("<u2").tobytes(), len(own), int((count[own] > 0).sum()), total, float(base[own].sum()), float(within[own].sum())))
        return pa.table([texts.column("document"), texts.column("learned"), *map(pa.array, zip(*out))], names=names)

    names = ["document", "learned", "classes", "n_tokens", "n_known", "train_tokens", "base_score", "within"]
    schema = f"document {slices.schema['document'].dataType.simpleString()}, learned boolean, classes binary, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, within double"
    known = words.join(counts.select("word", "count", F.col("class").alias("own")), "word", "left")
    known = known.select(F.col("slice").alias("its_slice"), "number", F.coalesce("count", F.lit(0)).alias("count"), _class().alias("class"))
    texts = slices.where("word IS NULL").select("slice", "document", "learned", "tokens")
    return texts.groupBy("slice").cogroup(known.groupBy("its_slice")).applyInArrow(look_up, schema)


def _class() -> Column:
    """The class of a word: its ``own``, or else that of its last two characters."""
    ending = F.pmod(F.xxhash64(F.right("word", F.lit(2))), F.lit(ENDING_CLASSES)) + OWN_CLASSES
    return F.coalesce("own", ending).cast("int")


def learn_states(texts: DataFrame) -> Model:
    """Baum-Welch training on the ``classes`` of all ``texts``.

    Only where the states start from is worked out on a sample: one stretch of
    at most ``FIRST_TEXTS`` texts, from a place given by a hash of the text.
    """
    tokens = F.octet_length("classes") / 2
    place = F.pmod(F.xxhash64("classes"), F.greatest(tokens - STRETCH, F.lit(1)).cast("long"))
    sample = texts.select(F.xxhash64("classes", F.lit(1)).alias("order"), F.substring("classes", (2 * place + 1).cast("int"), F.lit(2 * STRETCH)).alias("classes"))
    sample = [bytes(r["classes"]) for r in sample.orderBy("order", "classes").limit(FIRST_TEXTS).collect()]
    model = first_model(sample)
    for _ in range(ROUNDS):
        model = improved(expected_over(texts, model))
    return model


def expected_over(texts: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of all texts, as of ``expected_counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + STATES + 1, STATES))
        for batch in batches:
            for part in text_slices(batch, "classes", most_bytes=1 << 20):
                total += expected_counts(model, part.column(0).to_pylist())
        filled = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(list(total[filled]), pa.list_(pa.float64()))], names=["item", "counts"])

    sums = F.array(*[F.sum(F.col("counts")[k]) for k in range(STATES)]).alias("counts")
    total = np.zeros((CLASSES + STATES + 1, STATES))
    for r in texts.mapInArrow(run, "item int, counts array<double>").groupBy("item").agg(sums).collect():
        total[r["item"]] = r["counts"]
    return total


def first_model(texts: list[bytes]) -> Model:
    """States that start from texts as unlike each other as possible, improved on ``texts`` alone."""
    counts = np.array([np.bincount(np.frombuffer(t, dtype="<u2"), minlength=CLASSES) for t in texts], dtype=np.float64).reshape(-1, CLASSES)
    common = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
    emits, best = [], np.full(len(texts), -np.inf)
    lengths = np.maximum(counts.sum(axis=1), 1)
    for _ in range(min(STATES, len(texts))):
        # The next state starts from the text that the states so far tell least about.
        chosen = int(best.argmin())
        emits.append((counts[chosen] + PRIOR * common) / (lengths[chosen] + PRIOR))
        best = np.maximum(best, counts @ np.log(emits[-1] / common) / lengths)
    emits += [common] * (STATES - len(emits))
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), np.array(emits))
    for _ in range(FIRST_ROUNDS):
        model = improved(expected_counts(model, texts))
    return model


def improved(counts: np.ndarray) -> Model:
    """The model that fits the expected counts, with every probability above zero."""
    emits, moves, start = counts[:CLASSES].T, counts[CLASSES:-1], counts[-1]
    common = (emits.sum(axis=0) + 1) / (emits.sum() + CLASSES)
    emits = emits + PRIOR * common
    moves, start = moves + 1, start + 1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


class _Steps:
    """Sequences side by side: step t holds token t of every sequence that is long enough, the longest first."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rank = np.empty_like(self.order)
        rank[self.order] = np.arange(len(lengths))
        active = np.bincount(place)
        self.edges = np.concatenate([[0], np.cumsum(active)]).tolist()
        self.at = np.array(self.edges)[place] + np.repeat(rank, lengths)
        self.tokens = np.empty_like(tokens)
        self.tokens[self.at] = tokens


def _forward(model: Model, steps: _Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward probabilities of the states, the scale, and the states' emissions, at every place."""
    emitted = model.emits.T[steps.tokens]
    states, scale = np.empty_like(emitted), np.empty(len(emitted))
    for lo, hi, before in zip(steps.edges, steps.edges[1:], [None, *steps.edges]):
        now = emitted[lo:hi] * (model.start if before is None else states[before : before + hi - lo] @ model.moves)
        scale[lo:hi] = total = now.sum(axis=1)
        np.divide(now, total[:, None], out=states[lo:hi])
    return states, scale, emitted


def expected_counts(model: Model, texts: list[bytes]) -> np.ndarray:
    """Expected counts of states by class, of moves (a row per state before) and, in the last row, of first states.

    Texts are taken in stretches, each a sequence of its own.
    """
    tokens = np.frombuffer(b"".join(texts), dtype="<u2")
    lengths = np.array([len(t) // 2 for t in texts], dtype=np.int64)
    pieces = -(-lengths // STRETCH)
    cut = np.full(int(pieces.sum()), STRETCH)
    full = pieces > 0
    cut[np.cumsum(pieces)[full] - 1] = (lengths - (pieces - 1) * STRETCH)[full]
    total = np.zeros((CLASSES + STATES + 1, STATES))
    if not len(tokens):
        return total
    steps = _Steps(tokens, cut)
    states, scale, emitted = _forward(model, steps)
    emitted /= scale[:, None]
    after = None
    for lo, hi in zip(reversed(steps.edges[:-1]), reversed(steps.edges[1:])):
        if after is not None:
            n = len(after)
            total[CLASSES:-1] += model.moves * (states[lo : lo + n].T @ after)
            states[lo : lo + n] *= (later := after @ model.moves.T)
            after = np.concatenate([later, np.ones((hi - lo - n, STATES))]) * emitted[lo:hi]
        else:
            after = emitted[lo:hi]
    total[-1] = states[: steps.edges[1]].sum(axis=0)
    for k in range(STATES):
        total[:CLASSES, k] = np.bincount(steps.tokens, states[:, k], minlength=CLASSES)
    return total


def log_likelihoods(model: Model, texts: list[bytes]) -> np.ndarray:
    """Log10 probability of the classes of each whole text; a text has at least its end."""
    lengths = np.array([len(t) // 2 for t in texts], dtype=np.int64)
    steps = _Steps(np.frombuffer(b"".join(texts), dtype="<u2"), lengths)
    scale = _forward(model, steps)[1]
    return np.add.reduceat(np.log10(scale)[steps.at], np.cumsum(lengths) - lengths)


def with_likelihood(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` with the model's log10 probability in ``score``."""
    schema = texts.drop("classes", "within").withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "classes", most_bytes=2 << 20):
                score = log_likelihoods(model, part.column("classes").to_pylist()) + part.column("within").to_numpy()
                yield part.drop_columns(["classes", "within"]).append_column("score", pa.array(score))

    return texts.mapInArrow(run, schema)
