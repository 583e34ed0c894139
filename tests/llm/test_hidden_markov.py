"""The hidden Markov language model against plain counts and sums over all paths of states."""

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hidden_markov as markov
from quarry.llm import jobs


def packed(*tokens):
    return np.array(tokens, dtype="<u2").tobytes()


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    emits = np.full((markov.STATES, markov.CLASSES), 1e-9)
    emits[:, :3] = rng.dirichlet([1, 1, 1], markov.STATES)
    return markov.Model(rng.dirichlet(np.ones(markov.STATES)), rng.dirichlet(np.ones(markov.STATES), markov.STATES), emits)


def paths(model, tokens):
    """Every path of states with its joint probability."""
    for path in itertools.product(range(markov.STATES), repeat=len(tokens)):
        p = model.start[path[0]] * model.emits[path[0], tokens[0]]
        for a, b, token in zip(path, path[1:], tokens[1:]):
            p *= model.moves[a, b] * model.emits[b, token]
        yield path, p


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths(model):
    texts = [(0,), (2, 1, 0, 1), (1, 1), (0, 2, 2, 1), (2,)]
    found = markov.log_likelihoods(model, [packed(*t) for t in texts])
    counts = np.zeros((markov.CLASSES + markov.STATES + 1, markov.STATES))
    for text, score in zip(texts, found):
        own = list(paths(model, text))
        whole = sum(p for _, p in own)
        assert math.isclose(score, math.log10(whole), rel_tol=1e-9)
        for path, p in own:
            counts[-1, path[0]] += p / whole
            for state, token in zip(path, text):
                counts[token, state] += p / whole
            for a, b in zip(path, path[1:]):
                counts[markov.CLASSES + a, b] += p / whole
    assert np.allclose(markov.expected_counts(model, [packed(*t) for t in texts] + [b""]), counts)


def test_training_stretches_cover_every_token(model):
    text = packed(*np.random.default_rng(2).integers(0, 3, 2 * markov.STRETCH + 5))
    counts = markov.expected_counts(model, [text, packed(1), text[: 2 * markov.STRETCH]])
    assert np.isclose(counts[: markov.CLASSES].sum(), 3 * markov.STRETCH + 6)
    assert np.isclose(counts[-1].sum(), 5)


def test_a_round_of_training_makes_its_texts_likelier(model):
    texts = [packed(*own) for own in np.random.default_rng(4).integers(0, 3, (20, markov.STRETCH)) ** 2 % 3]
    # So many copies that the weight of unseen classes does not show.
    better = markov.improved(1e6 * markov.expected_counts(model, texts))
    assert markov.log_likelihoods(better, texts).sum() > markov.log_likelihoods(model, texts).sum() + 1


# Made up for the test: white space of all kinds, upper case beyond A-Z, a very long text.
TEXTS = [None, "", " \t\n", "The cat", "the  CAT\x0bsat.", "ÉTÉ été", "a b　c", "word " * 30_000, "the cat", "the cat"]


def test_counts_and_base_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, score STRING").repartition(3)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").translate(lower)) if w] + [""] for t in TEXTS]
    for learned in (F.col("doc_id") % 3 > 0, F.lit(False)):
        counts = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own) if "doc_id" in str(learned) else Counter()
        total, size = counts.total(), counts.total() + len(counts) + 1
        rows = {r["doc_id"]: r for r in markov.score_texts(docs, learned).collect()}
        assert len(rows) == len(TEXTS)
        for i, own in enumerate(tokens):
            expected = (len(own), sum(counts[w] > 0 for w in own), total)
            assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == expected
            assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 1) / size) for w in own), rel_tol=1e-9, abs_tol=1e-9)
            assert rows[i]["score"] <= 0
    assert markov.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_texts_are_likelier_than_by_counts_alone(spark):
    rows = jobs.text_likelihoods(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2) for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.1
