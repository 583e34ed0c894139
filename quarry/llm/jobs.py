"""Corpus jobs: each reads the stored tables from a folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates as exact
from quarry.llm import archives, hidden_markov, language_id, line_rules, mixture, packing, quality, token_alignment, toxicity
from quarry.llm import near_duplicates as near
from quarry.llm.common import corpus_table, hash_modulus, saved
from quarry.sources.storage import fresh_dir

# Near duplicates: shingles of four words, fingerprints at most four bits apart.
SHINGLE_WORDS = 4
NEAR_BITS = 4
# Documents of one source that stand together in the mixture.
MIX_BLOCK = 100
# Vocabulary file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
# The two vocabularies that are aligned with each other.
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and fingerprint of every document."""
    return near.near_duplicate_groups(corpus_table(spark, tables_dir, "documents"), shingle_words=SHINGLE_WORDS, distance=NEAR_BITS)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text, from a digest index built in this run."""
    documents = corpus_table(spark, tables_dir, "documents")
    index = exact.open_index(spark, fresh_dir(spark, "digest_index"), documents.schema["doc_id"].dataType.simpleString(), documents.count())
    return exact.deduplicate(documents, index)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mixture that gives small sources more than their natural share."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixture.mix_sources(documents, mixture.flattened_weights(documents), block=MIX_BLOCK)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_file())


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(hash_modulus("doc_id", 4) == 2, F.lit(False))
    model = language_id.learn_languages(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    documents, labels = (corpus_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(hash_modulus("doc_id", 5) == 0, F.lit(False))
    model = toxicity.learn_toxicity(documents, labels.where(~held_out))
    rows = toxicity.score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them is held out from learning."""
    documents, labels = (corpus_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(hash_modulus("doc_id", 4) == 2, F.lit(False))
    model = quality.learn_quality(documents, labels.where(~held_out))
    rows = quality.score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return rows.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it passes, with sources as hosts."""
    return line_rules.judge_documents(corpus_table(spark, tables_dir, "documents")).drop("boilerplate")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report every page's record."""
    pages = corpus_table(spark, tables_dir, "pages")
    packages = saved(archives.write_packages(pages, fresh_dir(spark, "page_archives")), "page_packages")
    key = pages.schema["page_id"].dataType
    return archives.read_packages(packages).select(
        F.col("id").cast(key).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_alignment.align_tokenizers(documents, *map(tokenizer_file, ALIGNED))[0]


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model; a seventh of them is held out from learning."""
    held_out = F.coalesce(hash_modulus("doc_id", 7) == 2, F.lit(False))
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return hidden_markov.score_texts(documents, ~F.col("held_out"))
