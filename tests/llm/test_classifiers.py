"""Language, toxicity and quality: held-out accuracy and odd texts, on rows made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import jobs, language_id, quality, toxicity
from quarry.llm.common import corpus_table, text_bytes


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_accuracy(spark, tables, result, truth, column):
    rows = result.where("held_out").join(truth, "doc_id").select(column, truth.columns[1]).collect()
    return sum(a == b for a, b in rows) / len(rows), rows


def test_languages_of_held_out_texts(spark, tables):
    truth = corpus_table(spark, tables, "documents").select("doc_id", "lang")
    found = jobs.languages(spark, tables)
    assert held_out_accuracy(spark, tables, found, truth, "lang_pred")[0] > 0.99
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found.limit(50).collect())


def test_quality_of_held_out_texts(spark, tables):
    truth = corpus_table(spark, tables, "labels").select("doc_id", "quality").dropna()
    assert held_out_accuracy(spark, tables, jobs.quality_scores(spark, tables), truth, "predicted")[0] > 0.97


def test_toxicity_of_held_out_texts(spark, tables):
    truth = corpus_table(spark, tables, "labels").select("doc_id", "toxic").dropna()
    accuracy, rows = held_out_accuracy(spark, tables, jobs.toxicity_scores(spark, tables), truth, "predicted")
    assert accuracy > 0.95
    assert sum(p for p, t in rows if not t) <= 0.01 * len(rows)


ODD = [(1, None), (2, ""), (3, " 12 !? "), (4, "x"), (5, "der Hund und die Katze " * 20_000), (5, "the cat and the dog")]


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in ODD], "doc_id BIGINT, text STRING, score INT")
    model = language_id.language_model({"de": ["der Hund und die Katze"], "en": ["the cat and the dog"]})
    rows = language_id.identify_languages(docs, model).collect()
    assert [r["lang_pred"] for r in rows if r["doc_id"] in (1, 2, 3)] == ["und"] * 3
    assert sorted(r["lang_pred"] for r in rows if r["doc_id"] == 5) == ["de", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    unknown = language_id.learn_languages(docs.selectExpr("doc_id", "text", "string(null) lang"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, unknown).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), model).count() == 0

    nothing = spark.createDataFrame([(1, None, None)], "doc_id BIGINT, toxic INT, quality INT")
    for learn, score in ((toxicity.learn_toxicity, toxicity.score_toxicity), (quality.learn_quality, quality.score_quality)):
        for labels in (nothing, spark.createDataFrame([(4, 1, 1), (5, 0, 0)], nothing.schema)):
            scores = score(docs, learn(docs, labels)).select("doc_id", "score").collect()
            assert len(scores) == len(ODD) and all(0 <= r["score"] <= 1 for r in scores)


def test_votes_equal_a_plain_comparison_with_every_labelled_text():
    rng = np.random.default_rng(6)
    good, poor = ["river", "stone", "cloud", "field"], ["cheap", "offer", "click", "prize"]
    texts = [" ".join(rng.choice(own, 12)) + "." for own in (good, poor) for _ in range(30)]
    labels = np.repeat([1.0, 0.0], 30).astype(np.float32)
    model = quality.fit_space(quality.damped_counts(pa.array(texts)), labels)
    new = ["river stone cloud field river.", "cheap offer click prize cheap.", "river offer."]
    scores = quality.quality_scores(model, pa.array(new))
    for text, score in zip(new, scores):
        vector = quality.damped_counts(pa.array([text]))[0] @ model.project
        votes = sorted(((float(vector @ v) / float(np.linalg.norm(vector)), float(label)) for v, label in zip(model.vectors, labels)), reverse=True)[: quality.NEIGHBOURS]
        assert abs(score - sum(c * label for c, label in votes) / sum(c for c, _ in votes)) < 1e-4
    # The two differ in their words only.
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_the_automaton_holds_exactly_the_substrings():
    text = [1, 2, 2, 1, 2, 3, 1]
    moves = language_id.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(7) for j in range(i + 1, 8)}
    for word in inside | {(3, 3), (2, 1, 1), (1, 3)}:
        state = 0
        for at, symbol in enumerate(word):
            state = moves[state].get(symbol, 0)
            if not state:
                break
        assert bool(state) == (word in inside)


def phrases_by_search(sample, text):
    """Phrases of a greedy parse, each found by looking for longer and longer strings in the sample."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return max(count, 1)


def test_phrase_counts_equal_a_plain_search_in_the_samples():
    rng = np.random.default_rng(3)
    texts = {"aa": ["".join(rng.choice(list("abc é"), 300)) for _ in range(3)], "bb": ["".join(rng.choice(list("bcdж "), 200))], "cc": ["x"]}
    model = language_id.language_model(texts)
    new = ["".join(rng.choice(list("abcdéжxq "), n)) for n in (1, 2, 30, 100, 200)] + [texts["aa"][1][40:200], "q", ""]
    plain = language_id.letters(pa.array(new))
    data, starts = text_bytes(plain)
    samples = [text_bytes(language_id.letters(pa.array(own)))[0].tobytes().replace(b"\n", b" ") for own in texts.values()]
    expected = [[phrases_by_search(sample, text.encode()) for sample in samples] for text in plain.to_pylist()]
    found = language_id.phrase_counts(model, data, starts)
    # A text that is empty has no stretch to parse.
    assert found[:-1].tolist() == expected[:-1] and not found[-1].any()


def test_without_labels_no_text_is_called_toxic():
    model = toxicity.fit_ftrl([], [])
    assert np.allclose(toxicity.toxicity_scores(model, pa.array(["a b c", "", None])), toxicity.PRIOR)


def test_regression_equals_a_plain_one_written_feature_by_feature():
    rng = np.random.default_rng(8)
    texts = [np.unique(rng.integers(0, 12, 5)).astype("<i4") for _ in range(80)]
    labels = [int(3 in t) for t in texts]
    z, n = {}, {}
    weight = lambda i: 0.0 if i != "bias" and abs(z.get(i, 0.0)) <= toxicity.L1 else -(z.get(i, 0.0) - (0 if i == "bias" else np.sign(z[i]) * toxicity.L1)) / (
        (toxicity.BETA + n.get(i, 0.0) ** 0.5) / toxicity.ALPHA + (0 if i == "bias" else toxicity.L2)
    )
    for _ in range(toxicity.PASSES):
        for own, label in zip(texts, labels):
            used = {i: weight(i) for i in ["bias", *own.tolist()]}
            gradient = 1 / (1 + np.exp(-sum(used.values()))) - label
            for i, w in used.items():
                rate = ((n.get(i, 0.0) + gradient**2) ** 0.5 - n.get(i, 0.0) ** 0.5) / toxicity.ALPHA
                z[i], n[i] = z.get(i, 0.0) + gradient - rate * w, n.get(i, 0.0) + gradient**2
    model = toxicity.fit_ftrl(texts, labels)
    kept = {i: weight(i) for i in range(12) if weight(i)}
    assert np.isclose(model.bias, weight("bias")) and model.features.tolist() == sorted(kept)
    assert np.allclose(model.weights, [kept[i] for i in sorted(kept)]) and 3 in kept
