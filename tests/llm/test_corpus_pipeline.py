"""Every stage of the corpus pipeline, on documents made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = {
    "de": "der Hund und die Katze laufen durch den Garten wenn es regnet oder schneit am Abend".split(),
    "en": "the dog and the cat run through the garden when it rains or snows in the evening".split(),
}
# The last columns have the names that stages use for their own work.
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, found_lang STRING, row_key INT, _lang STRING, extra INT"


def sentence(lang, seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, "own", 7, "own", i) for i, text, lang, source in rows], SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    docs = documents(spark, []).withColumn("mix_slot", F.lit(0)).withColumn("mix_place", F.lit(0))
    assert stage(spark, docs, "").count() == 0


def test_texts_without_a_language_go_and_others_get_theirs(spark):
    rows = [(i, sentence(lang, i), lang, "a") for i, lang in enumerate(["de", "en"] * 10)]
    odd = [(50, None, "de", "a"), (51, "", "en", None), (52, "12 + 3", "en", "a"), (53, sentence("de", 99), None, "a"), (53, sentence("en", 98), "en", "a")]
    out = pipeline.identify_language(spark, documents(spark, rows + odd), "")
    assert out.columns == documents(spark, []).columns
    assert ids(out) == [*range(20), 53, 53]
    found = {(r["doc_id"], r["lang"]) for r in out.collect()}
    assert found == {(i, lang) for i, _, lang, _ in rows} | {(53, "de"), (53, "en")}
    assert {(r["found_lang"], r["_lang"]) for r in out.collect()} == {("own", "own")}
    unlabelled = documents(spark, rows + odd).withColumn("lang", F.lit(None).cast("string"))
    assert ids(pipeline.identify_language(spark, unlabelled, "")) == [*range(20), 53, 53]


def test_one_row_of_equal_texts_stays(spark):
    rows = [(1, "a b", "en", "a"), (2, "a  b", "en", "b"), (2, "c", "en", "a"), (3, "c", None, "a"), (3, "c", None, "a"), (4, None, None, None), (5, " ", None, None)]
    out = pipeline.drop_exact_duplicates(spark, documents(spark, rows), "")
    assert out.columns == documents(spark, []).columns
    assert sorted((r["doc_id"], r["text"]) for r in out.collect()) == [(2, "a  b"), (2, "c"), (5, " ")]


def test_one_document_of_each_near_group_stays_and_other_texts_of_its_id_too(spark):
    # Long enough for one more word to change few bits of a fingerprint.
    base, apart = (" ".join(f"{w}{i}" for i in range(4000)) for w in ("w", "v"))
    rows = [(3, base, "en", "a"), (5, base + " end", "en", "a"), (5, apart, "en", "a"), (8, "start " + base, "en", "b"), (9, None, None, None), (10, "", None, None)]
    out = pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert out.columns == documents(spark, []).columns
    assert sorted((r["doc_id"], (r["text"] or "")[:2]) for r in out.collect()) == [(3, "w0"), (5, "v0"), (9, "")]


def test_mixing_keeps_every_row_and_packing_follows_its_order(spark):
    sizes = {"big": 6000, "small": 1500, None: 30}
    rows = [(i, f"text {i} " + "word " * (i % 40), "en", source) for source, n in sizes.items() for i in range(n)]
    mixed = pipeline.mix_sources(spark, documents(spark, rows), "")
    assert mixed.columns == [*documents(spark, []).columns, "mix_slot", "mix_place"]
    found = mixed.collect()
    assert Counter((r["doc_id"], r["source"]) for r in found) == Counter((i, s) for i, _, _, s in rows)
    # Weights are the square roots of the sizes: the small source gets a third while all last.
    early = Counter(r["source"] for r in found if r["mix_slot"] < 60)
    assert abs(early["small"] / (early["small"] + early["big"]) - 1 / 3) < 0.04

    only = mixed.where("source = 'big'")
    packed = pipeline.pack_sequences(spark, only, "").collect()
    slots = {r["doc_id"]: r["mix_slot"] for r in only.collect()}
    assert sorted(r["doc_id"] for r in packed) == sorted(slots)
    held = defaultdict(set)
    for r in packed:
        held[r["sequence_id"]].add(slots[r["doc_id"]] // pipeline.PACKED_SLOTS)
    order = [held[s] for s in sorted(held)]
    assert all(len(stretch) == 1 for stretch in order)
    assert [min(s) for s in order] == sorted(min(s) for s in order)


def test_a_whole_run_packs_each_distinct_text_once(spark, tmp_path):
    rows = [(i, sentence(lang, i, 300), lang, "ab"[i % 2]) for i, lang in enumerate(["de", "en"] * 15)]
    rows += [(100 + i, text, lang, source) for i, text, lang, source in rows[:5]] + [(200, None, None, None), (201, "1 2 3", None, "a")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()) == list(range(30))
