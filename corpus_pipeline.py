"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept and gives those it
keeps, in the same columns; the last gives their tokens.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import jobs, language, mixing, simhash
from podium.llm.common import free_name, read_table, staged, word_count


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good."""
    name = free_name(docs, "quality")
    judged = jobs.with_quality(docs, read_table(spark, sf_dir, "labels"), name)
    return judged.filter(F.col(name)["score"] >= jobs.GOOD_FROM).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages learned; texts in other scripts or without a letter go."""
    found = language.identify(F.col("text"), jobs.language_profiles(docs, None))
    return docs.filter((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= jobs.KNOWN_FROM))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, or left out, so that the sources meet their target weights."""
    size = free_name(docs, "size")
    sized = docs.withColumn(size, word_count(F.col("text")))
    sources = mixing.cycled_weights(mixing.source_sizes(staged(sized.select("source", size), "sizes"), size=size),
                                    jobs.SOURCE_WEIGHTS)
    targets = mixing.share_out(sources, jobs.MIX_SHARE, jobs.MAX_REPEATS)
    return mixing.repeated(mixing.mix(docs, targets)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, lang, token_ids``, one row per document taken."""
    return docs.select("doc_id", "source", "lang", jobs.tokenizer(spark).encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each),
    ("mixing sources to target weights", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the tokens."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
