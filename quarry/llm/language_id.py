"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds all substrings of a sample of its
text.  A new text is cut greedily into the longest phrases that occur in the
sample; a text of the same language needs the fewest.  The number of phrases
times the bits that name a place in the sample, over the length of the text,
estimates the cross entropy of text and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import text_bytes, text_slices

UNDETERMINED = "und"
# The labelled sample of each language: so many texts, and so many characters from a place in each that its id decides.
SAMPLE_TEXTS = 160
SAMPLE_CHARS = 400
# Texts are parsed in stretches of this many bytes, many at a time.
STRETCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata of several languages, with nothing stored for moves that do not exist.

    ``symbols`` maps a byte to its symbol, 0 standing for bytes not in the sample.
    The move of a state stands at ``offset[state] + symbol`` if ``owner`` names the
    state there; the rows of all states are laid into each other's gaps.
    """

    languages: list[str]
    roots: np.ndarray
    place_bits: np.ndarray
    symbols: np.ndarray
    offset: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    def after(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next state of each pair, or 0 if there is none."""
        at = self.offset[state] + symbol
        return np.where(self.owner[at] == state, self.target[at], 0)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model to a bounded sample of labelled rows, the same for the same rows.

    Rows without a label or without a letter are passed over.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    spare = F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0))
    excerpt = F.substring(F.col(text_col), (F.pmod(F.xxhash64(id_col), spare + 1) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    rows = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), excerpt.alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    chosen = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_TEXTS)
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return language_model(texts)


def language_model(texts: dict[str, list[str]]) -> LanguageModel:
    """Automata of the given texts of each language."""
    samples = {lang: text_bytes(letters(pa.array(own)))[0] for lang, own in sorted(texts.items())}
    symbols = np.zeros(256, dtype=np.int32)
    known = np.unique(np.concatenate([np.empty(0, np.uint8), *[_spaced(s) for s in samples.values()]]))
    symbols[known] = np.arange(1, len(known) + 1)
    symbols[ord("\n")] = symbols[ord(" ")]
    # State 0 stands for no move.
    moves: list[dict[int, int]] = [{}]
    roots = []
    for sample in samples.values():
        first = len(moves)
        roots.append(first)
        moves += [{symbol: state + first for symbol, state in own.items()} for own in suffix_automaton(symbols[sample].tolist())]
    bits = np.log2([max(2, len(s)) for s in samples.values()])
    return LanguageModel(list(samples), np.array(roots, np.int64), bits, symbols, *interleaved(moves, len(known) + 1))


def interleaved(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``offset, owner, target`` of a :class:`LanguageModel`: each state's moves at the first place where all of them fit."""
    total = sum(map(len, moves))
    size = 2 * total + width * (2 + sum(len(own) > 1 for own in moves))
    offset, taken, owner, target = np.zeros(len(moves), np.int32), bytearray(size), np.full(size, -1, np.int32), np.zeros(size, np.int32)
    # States with many moves first: those with one fill the gaps.
    free: dict[int, int] = {}
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        own = moves[state]
        if not own:
            break
        least, kind = min(own), len(own)
        at = taken.find(0, max(least, free.get(kind, 0)))
        while any(taken[at - least + symbol] for symbol in own):
            at = taken.find(0, at + 1)
        free[kind] = at
        offset[state] = at - least
        for symbol, after in own.items():
            place = at - least + symbol
            taken[place], owner[place], target[place] = 1, state, after
    end = taken.rfind(1) + 1 + width
    return offset, owner[:end].copy(), target[:end].copy()


def _spaced(data: np.ndarray) -> np.ndarray:
    return np.where(data == ord("\n"), np.uint8(ord(" ")), data)


def letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with every run of other characters than letters as one space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), pattern=r"[^\pL]+", replacement=" ")


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Moves of each state, by symbol, of the automaton of all substrings; the root is state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return moves


def phrase_counts(model: LanguageModel, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column).

    The parse starts anew every ``STRETCH`` bytes, so that long texts are parsed
    in parallel; that costs every language the same.
    """
    texts, languages = len(starts) - 1, len(model.languages)
    sizes = np.diff(starts) - 1  # without the line feed after each text
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(texts), stretches)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = starts[:-1][owner] + within * STRETCH
    size = np.minimum(STRETCH, sizes[owner] - within * STRETCH)
    order = np.argsort(-size, kind="stable")
    owner, begin, size = owner[order], begin[order], size[order]

    symbols = model.symbols[data]
    roots = np.tile(model.roots, (len(owner), 1))
    state, count = roots.copy(), np.zeros((len(owner), languages), dtype=np.int64)
    for step in range(int(size[0]) if len(size) else 0):
        live = int(np.searchsorted(-size, -step, side="left"))
        symbol = symbols[begin[:live] + step][:, None]
        after = model.after(state[:live], symbol)
        anew = model.after(roots[:live], symbol)
        # A phrase starts where the last one cannot go on; a symbol that the language lacks is one of its own.
        count[:live] += (after == 0) | (state[:live] == roots[:live])
        state[:live] = np.where(after > 0, after, np.where(anew > 0, anew, roots[:live]))
    total = np.zeros((texts, languages), dtype=np.int64)
    np.add.at(total, owner, count)
    return total


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score"
) -> DataFrame:
    """``docs`` with the predicted language and a score, read from nothing but the text.

    The score is the share of phrases that the best language saves against the
    second best: 0 for a tie, near 1 for a clear case, 1 if only one language is
    known.  A text that is null or has no letter gets ``und`` and 0, as does
    every text if no language was learned.  On a tie the first code wins.
    Columns of ``docs`` named as the two new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.drop(lang_out, score_out)
    added = [T.StructField(lang_out, T.StringType()), T.StructField(score_out, T.DoubleType())]
    schema = T.StructType([*given.schema.fields, *added])
    at, names = given.columns.index(text_col), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                found, score = _best(shared.value, part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, found, score], names=names)

    return given.mapInArrow(run, schema)


def _best(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    plain = letters(pc.fill_null(texts, ""))
    data, starts = text_bytes(plain)
    known = np.asarray(pc.match_substring_regex(plain, pattern=r"\pL"), dtype=bool) & bool(model.languages)
    if not model.languages:
        return pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))
    cost = phrase_counts(model, data, starts) * model.place_bits
    best = cost.argmin(axis=1)
    least = cost[np.arange(len(cost)), best]
    others = np.sort(cost, axis=1)[:, 1] if cost.shape[1] > 1 else np.full(len(cost), np.inf)
    score = np.where(known, 1 - least / np.maximum(others, 1), 0.0)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    return pa.array(names[np.where(known, best, len(model.languages))], pa.string()), pa.array(score)
