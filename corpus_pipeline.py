"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the columns of ``documents``; the mixture adds each document's
place in it, and the last stage returns the packing, which follows these places.
Stages are written to shared storage and read back, so each can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates, jobs, language_id, mixture, near_duplicates, packing
from quarry.llm.common import corpus_table, saved
from quarry.sources.storage import fresh_dir

# Slots of the mixture, half a block each, whose documents are packed together.
PACKED_SLOTS = 100


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language (null or without letters), and store the predicted one in ``lang``."""
    model = language_id.learn_languages(docs)
    name, score = _unused(docs, "found_lang"), _unused(docs, "found_score")
    found = language_id.identify_languages(docs, model, lang_out=name, score_out=score)
    # With no labelled row to learn from, no text can be told from another and all with letters stay.
    known = F.col(name) != language_id.UNDETERMINED if model.languages else F.col("text").rlike(r"\p{L}")
    lang = F.col(name) if model.languages else F.col("lang")
    return found.where(known).withColumn("lang", lang).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text."""
    index = exact_duplicates.open_index(spark, fresh_dir(spark, "digest_index"), docs.schema["doc_id"].dataType.simpleString(), docs.count())
    return exact_duplicates.drop_duplicates(docs, index)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Different texts under a repeated id are judged apart; rows equal in id and text stay or go together.
    """
    key = _unused(docs, "row_key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = near_duplicates.near_duplicate_groups(keyed, id_col=key, shingle_words=jobs.SHINGLE_WORDS, distance=jobs.NEAR_BITS)
    others = groups.where(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("other"))
    return keyed.join(others, F.col(key).eqNullSafe(F.col("other")), "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in the mixture, and write them in that order."""
    whole = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    mixed = mixture.mix_sources(whole, mixture.flattened_weights(docs), block=jobs.MIX_BLOCK)
    return mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place").select("document.*", "mix_slot", "mix_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in a training sequence; consecutive sequences hold the sources in their target shares."""
    return packing.pack_in_order(docs, jobs.tokenizer_file(), ["mix_slot", "mix_place"], stretch=PACKED_SLOTS)


STAGES = [
    ("language_id", identify_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
