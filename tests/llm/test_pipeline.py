"""The whole way from documents to tokens, stage by stage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from podium.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, mid_dir, tmp_path_factory):
    """The stored documents and labels, with made-up ones and a column that a stage uses itself."""
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    first = docs.filter("length(text) > 2000").orderBy("doc_id").first()
    made = [(10 ** 6, first.text, "en", "s"), (10 ** 6 + 1, first.text + " end", "en", "s"), (10 ** 6 + 2, first.text, "en", "s"),
            (10 ** 6 + 3, "Это сделанный для проверки русский текст. " * 20, None, None), (10 ** 6 + 4, None, None, None),
            (None, "12 34 --", None, None)]
    rows = docs.unionByName(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"), allowMissingColumns=True)
    rows.withColumn("quality", F.lit("own")).write.parquet(f"{out}/documents.parquet")
    spark.read.parquet(f"{mid_dir}/labels.parquet").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = good.join(labels.withColumnRenamed("quality", "rated"), "doc_id").groupBy("rated").count().collect()
    of = {r.rated: r["count"] for r in kept}
    rated = {r.quality: r["count"] for r in labels.join(docs.select("doc_id"), "doc_id").groupBy("quality").count().collect()}
    assert of[1] >= 0.97 * rated[1] and of.get(0, 0) <= 0.1 * rated[0]
    assert {r.quality for r in good.select("quality").distinct().collect()} == {"own"}

    known = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).select("doc_id").collect()}
    assert known >= {r.doc_id for r in docs.filter("doc_id < 1000000 and text rlike '[a-z]'").select("doc_id").collect()}
    assert not {10 ** 6 + 3, 10 ** 6 + 4, None} & known

    single = [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, folder).select("doc_id").collect()]
    assert len(single) == len(set(single)) and not {10 ** 6, 10 ** 6 + 1, 10 ** 6 + 2} & set(single)


def test_whole_way(spark, folder):
    tokens = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.count("*").alias("copies"), F.first("token_ids").alias("ids"))
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    rows = tokens.join(texts, "doc_id").collect()
    assert len(rows) > 500
    assert all(r.ids == coder.encode(r.text or "", add_special_tokens=False).ids and r.copies <= jobs.MAX_REPEATS for r in rows)


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
