"""Operators that learn or encode: compared with a library, exact round trips, or held-out accuracy."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from podium.llm import bpe, fingerprints, jobs, language, quality_classifier, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
# Made up: pieces that meet at every kind of split, and odd white space.
PIECES = ["a", "aa", "b", "é", " ", "  ", "\n", "\t", "'s", "'", "\x1c", "\x85", "​", "　", "1", "٣", "漢字",
          "the", "ing", "<|endoftext|>", "!", "!!", "😀", "́", "\r\n", "====="]


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    return bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)


def test_encoding_equals_the_library(codec):
    encoder, decoder = codec
    library = Library.from_file(VOCABULARY)
    random.seed(3)
    texts = ["", "a" * 5000, *("".join(random.choices(PIECES, k=random.randint(1, 14))) for _ in range(5000))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert decoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_encoding_of_columns(spark):
    # Made-up rows: null, empty, repeated and very long texts.
    texts = [None, "", "Hello there", "Hello there", "x y " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    codec = bpe.Tokenizer(spark, VOCABULARY)
    coded = docs.withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids")))
    assert [r.back for r in coded.orderBy("doc_id").collect()] == [t or "" for t in texts]
    assert docs.limit(0).withColumn("ids", codec.encode(F.col("text"))).count() == 0


def test_languages_of_held_out_documents(spark, mid_dir):
    found = jobs.identify_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id")
    right, n = found.filter("held_out").agg(F.count_if(F.expr("lang_pred = lang")), F.count("*")).first()
    assert right >= 0.97 * n > 0


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(i, t, g) for i, (t, g) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"),
                                               (None, "en"), ("the end", None), ("12 34 --", "de"), ("", "en")])],
        "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    assert sorted(profiles) == ["de", "en"]
    found = docs.select("doc_id", language.identify(F.col("text"), profiles).alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang_pred for r in found] == ["en", "de", "und", "en", "und", "und"]
    assert all(0 <= r.x.score <= 1 for r in found)
    none = docs.select(language.identify(F.col("text"), language.learn_profiles(docs.limit(0))).alias("x"))
    assert {r.x.lang_pred for r in none.collect()} == {"und"}


def test_rank_order_distance_by_hand():
    grams = language.top_grams("Aa a")
    pack = lambda s: sum((1 if c == " " else ord(c)) << 21 * i for i, c in enumerate(reversed(s)))
    assert grams[0] == pack("a")  # three times; all others once, by code point
    assert set(grams.tolist()) == {pack(s) for s in ("a", "aa", "a ", " a", "aa ", "a a")}


def test_likeness_of_fingerprints():
    half = " ".join(f"w{i}" for i in range(400))
    other = " ".join(f"v{i}" for i in range(400))
    a, b = (fingerprints.signature(t.encode()) for t in (half + " " + other, half))
    exact = lambda x, y: len(x & y) / len(x | y)
    sets = [set(fingerprints.phrase_hashes(t.encode()).tolist()) for t in (half + " " + other, half)]
    assert abs(fingerprints.likeness(a, b) - exact(*sets)) < 0.15
    assert fingerprints.likeness(a, a) == 1 == fingerprints.likeness(a[:0], b[:0])
    assert fingerprints.likeness(a, fingerprints.signature(b"")) == 0
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(a)), a)


@pytest.mark.parametrize("first, last", [(0x4E00, 0x4F00), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x61, 0x7A)])
def test_half_edited_texts_without_spaces(first, last):
    # Made-up texts: characters drawn at random.
    draw = random.Random(first)
    half, old, new, apart = ("".join(chr(draw.randint(first, last)) for _ in range(1500)) for _ in range(4))
    a, b, other = (fingerprints.signature(t.encode()) for t in (half + old, half + new, apart + new))
    assert 0.2 < fingerprints.likeness(a, b) < 0.8
    assert fingerprints.likeness(a, b) > fingerprints.likeness(a, other)


def test_phrases_are_made_of_words_and_unspaced_characters():
    text = "über 서울 시 iPhone手机 ไทย"
    assert fingerprints.units(text.encode()) == [u.encode() for u in ["über", "서울", "시", "iPhone", "手", "机", *"ไทย"]]
    assert b"".join(fingerprints.units(b"\xe4\xb8 \x80\xff")) == b"\xe4\xb8\x80\xff"


def test_runs_of_any_length_are_cut_by_their_content():
    # Made-up encoded data without white space.
    data = base64.b64encode(random.Random(1).randbytes(3000))
    for n in (150, 199, 200, 201, 202, 400):
        assert abs(len(fingerprints.units(data[:n + 1])) - len(fingerprints.units(data[:n]))) <= 1
    pieces = fingerprints.units(data)
    assert b"".join(pieces) == data and 30 < len(pieces) < 120
    assert len(set(pieces) & set(fingerprints.units(b"edit" + data[700:]))) > 0.6 * len(pieces)


def test_edited_texts(spark):
    texts = {1: "abcd", 2: None, 3: "xy", 5: "", 8: "é" * 9, 9: "one two three four five six"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, tail string")
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.edit_report(docs).collect()}
    assert sorted(rows) == sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, following = texts[i] or "", texts[after] or ""
        edited = own[:len(own) - len(own) // 2] + following[:len(own) // 2]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_fingerprint == fingerprints.to_text(fingerprints.signature(edited.encode()))
        assert rows[i].fingerprint == fingerprints.to_text(fingerprints.signature(own.encode()))
    assert fingerprints.edit_report(docs.limit(0)).count() == 0
    assert fingerprints.edit_report(docs.filter("doc_id = 9")).first().near_next == 1


def test_edited_texts_of_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c d"), (4, "e f"), (4, "e f"), (4, None)],
                                 "doc_id long, text string")
    assert fingerprints.edit_report(docs).count() == 5


def test_toxicity_of_held_out_documents(spark, mid_dir):
    found = jobs.score_toxicity(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    rows = found.filter("held_out and toxic is not null").select("toxic", "predicted", "score").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert sum(toxic) >= 0.7 * len(toxic) > 0
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.02 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_confirmed_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, docs.limit(0), 0.1)
    assert {round(r[0], 6) for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()} == {0.0}


def test_unlabelled_toxic_documents_do_not_count_as_clean():
    # Feature 0 marks toxic rows. Half of them are unlabelled, beside 90% clean ones.
    features = [np.array([0])] * 100 + [np.array([0])] * 20 + [np.array([1])] * 180
    toxic = np.arange(300) < 100
    weights, bias = toxicity.fit_non_negative(features, toxic, 0.1, 2)
    odds = weights + bias
    assert odds[0] > 2 and odds[1] < -2


def test_quality_of_held_out_documents(spark, mid_dir):
    found = jobs.classify_quality(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    rows = found.filter("held_out and quality is not null").select("quality", "kept").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.9 * len(rows) > 0


def test_views_are_read_from_arrow_columns():
    views = np.arange(12, dtype=np.float32).reshape(4, 3)
    rows = pa.chunked_array([[v.tobytes() for v in views[:1]], [v.tobytes() for v in views[1:]]])
    assert (quality_classifier._matrix(rows) == views).all()


def test_quality_learns_a_rare_class(spark):
    # Made-up texts: one in 500 is junk.
    draw = random.Random(5)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randint(2, 8)))
    rows = [(i, " ".join(word("#$%&0189" if i % 500 == 7 else "abcdefghij") for _ in range(40)), "s", "en", int(i % 500 != 7))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    model = quality_classifier.learn_quality(docs.drop("quality"), docs.select("doc_id", "quality"), sample=500)
    scores = quality_classifier.quality_scores(F.col("text"), F.col("source"), F.col("lang"), model)
    found = docs.select("quality", scores["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in found)


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "a b", None, None), (2, None, "s", "en")],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality_classifier.learn_quality(docs, labels) is None
    scores = quality_classifier.quality_scores(F.col("text"), F.col("source"), F.col("lang"), None)
    assert [r.q.score for r in docs.select(scores.alias("q")).collect()] == [1.0, 1.0]


def test_bytes_that_are_no_text(spark):
    # Made-up damage: a byte that no UTF-8 text has.
    damaged = spark.range(1).select(F.lit(bytearray(b"the c\xffat")).cast("string").alias("text"))
    codec = bpe.Tokenizer(spark, VOCABULARY)
    ids = damaged.select(codec.encode(F.col("text"))).first()[0]
    assert ids == Library.from_file(VOCABULARY).encode("the c\ufffdat", add_special_tokens=False).ids
    found = damaged.select(language.identify(F.col("text"), {"en": [ord("t"), ord("h")]}).alias("f")).first().f
    assert found.lang_pred == "en" and found.score > 0


def test_distance_of_every_gram():
    # The definition, gram by gram, on made-up texts.
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcde  -é", k=draw.randrange(1, 400))) for _ in range(40)]

    def ranked(text: str) -> list[str]:
        plain = re.sub("[^a-zé]+", " ", text)
        counts = Counter(g for n in (1, 2, 3) for g in (plain[i:i + n] for i in range(len(plain) - n + 1)) if g != " ")
        return sorted(counts, key=lambda g: (-counts[g], [0] * (3 - len(g)) + [ord(c) if c != " " else 1 for c in g]))[:language.TOP]

    def number(gram: str) -> int:
        return sum((ord(c) if c != " " else 1) << 21 * i for i, c in enumerate(reversed(gram)))

    for text in texts:
        assert language.top_grams(text).tolist() == [number(g) for g in ranked(text)]
