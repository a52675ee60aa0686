"""The corpus operators applied to a folder of stored tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (bpe, conversation_trie, fingerprints, language, mixing, quality_classifier, quality_rules,
                        sharding, simhash, token_files, toxicity, url_filter, whitening)
from podium.llm.common import read_table, remainder, staged, word_count
from podium.session import shared_dir

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]  # in turn over the sources in code point order, null last
MIX_SHARE, MAX_REPEATS = 1.5, 2.0  # words of the mix against those there are; most a source repeats
SHARDS = 40
SHINGLE_WORDS, MAX_BITS = 3, 2
TOXIC_FROM = 0.7
GOOD_FROM = 0.5
KNOWN_FROM = 0.3  # texts of a learned language score 0.4 and more, other scripts near 0
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY, END_ID = "word_bpe_49k.json", 2
WHITENED_COMPONENTS, FIXED_SCALE, FIXED_OFFSET = 8, 1024, 100_000
FORK_EVERY, FORK_TURNS = 100, 6  # conversations that start as the first of each hundred does, with fewer turns than this
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def mix_plan(sized: DataFrame) -> DataFrame:
    """``copies`` and target of every document; ``sized`` has ``doc_id, source, size``."""
    sources = mixing.cycled_weights(mixing.source_sizes(sized), SOURCE_WEIGHTS)
    return mixing.mix(sized, mixing.share_out(sources, MIX_SHARE, MAX_REPEATS))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, given the weights of the sources."""
    docs = read_table(spark, data_dir, "documents")
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_plan(sized).select("doc_id", "size", "source_size", "target",
                                  (F.col("size") * F.col("copies")).alias("taken"))


def language_profiles(docs: DataFrame, held_out: int | None = 2) -> dict[str, list[int]]:
    """Profiles learned from all documents but those held out: one in four, or none for None."""
    return language.learn_profiles(docs if held_out is None else docs.filter(remainder(F.col("doc_id"), 4) != held_out))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in four is held out of learning, to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(F.col("text"), language_profiles(docs))
    return (docs.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))


def tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    """The production vocabulary, from the folder that TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the text decoded from them, to compare vocabularies and copies."""
    codec = tokenizer(spark)
    coded = read_table(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    decoded = coded.withColumn("decoded", codec.decode(F.col("ids")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place in it, and its shard once one more is added."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.assign_shards(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS).select(
        "doc_id", "fingerprint", "component_id")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document's phrase fingerprint moves when half of its text is replaced."""
    return fingerprints.edit_report(read_table(spark, data_dir, "documents"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether fixed and adaptive rules keep it."""
    docs = quality_rules.measured(read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text"))
    judged = quality_rules.within_limits(staged(docs.drop("text"), "measures"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"),
                         (~failed & F.col("within")).alias("kept"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one in three are held out, to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter("toxic is not null")
    labels = labels.filter(remainder(F.col("doc_id"), 3) != 1)
    # Half a document of either kind more keeps the share off 0 and 1, however rare a kind is.
    share = labels.agg((F.count_if(F.col("toxic") == 1) + 0.5) / (F.count("*") + 1)).first()[0]
    model = toxicity.learn_toxicity(docs.filter(remainder(F.col("doc_id"), 3) != 1), labels.filter("toxic = 1"), share)
    scored = docs.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def with_quality(docs: DataFrame, labels: DataFrame, name: str = "quality") -> DataFrame:
    """Add a struct ``name`` of scores, learned from the labels that aren't held out (one in five is)."""
    model = quality_classifier.learn_quality(docs, labels.filter(remainder(F.col("doc_id"), 5) != 0))
    return docs.withColumn(name, quality_classifier.quality_scores(F.col("text"), F.col("source"), F.col("lang"), model))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, by its content, its metadata and both, and whether it is kept."""
    docs = with_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "quality.*").withColumn(
        "kept", F.col("score") >= GOOD_FROM)


def filter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed: by the longest rule that fits, else by the trees."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_addresses(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the directions of most variance, one row per component, with the fit's own checks."""
    entries = whitening.fixed_point(F.col("embedding"), FIXED_SCALE, FIXED_OFFSET)
    points = staged(read_table(spark, data_dir, "embeddings").select("vec_id", entries.alias("entries"))
                    .filter("entries is not null"), "points")
    model = whitening.learn_whitening(points, "entries", WHITENED_COMPONENTS)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.lit(model.sums.tolist()).cast("array<long>")
    # Null where the exact sum has no room in 64 bits.
    deviation = F.aggregate(F.zip_with("entries", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count)), s)),
                            F.lit(0).cast("long"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
    shares = F.lit((model.variances / max(model.total_variance, 1e-300)).tolist()).cast("array<double>")
    rows = whitening.whiten(points, "entries", model).select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                       "whitened", shares[F.col("place")].alias("explained"),
                       F.lit(whitening.identity_error(points, "entries", model)).alias("identity_error"))


def store_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as training sequences, and give each one's place and checksum as read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    folder = shared_dir(spark, "sequences")
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary, END_ID, folder,
                                          by_word=True)
    return token_files.read_documents(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def forked_turns(turns: DataFrame) -> DataFrame:
    """Conversations as forks: each takes over up to five first turns of the first one of its hundred.

    ``turns`` comes from ``turn_keys``.  A fork keeps its own turns after as many as it takes over.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % FORK_TURNS
    ids = turns.select("conv_id").distinct()
    opening = turns.filter(F.col("place") < FORK_TURNS).withColumnRenamed("conv_id", "opened")
    opened = (ids.withColumn("opened", F.col("conv_id") - F.col("conv_id") % FORK_EVERY).join(opening, "opened")
              .filter(F.col("place") <= taken).select("conv_id", "place", "turn_key", "chars"))
    own = turns.filter(F.col("place") > taken).withColumn("place", F.col("place") + FORK_TURNS)
    return opened.unionByName(own).unionByName(ids, allowMissingColumns=True)


def share_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opening that forked conversations share, how many do, and what reading it once saves."""
    turns = staged(conversation_trie.turn_keys(read_table(spark, data_dir, "conversations")), "turns")
    paths = staged(conversation_trie.conversation_paths(forked_turns(turns)), "paths")
    nodes = conversation_trie.prefix_nodes(paths).withColumnRenamed("saved_chars", "saved_tokens")
    return (nodes.join(conversation_trie.ended_conversations(paths), "key", "left").drop("key")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))))
