"""Token files against the tokenizer itself, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_round_trip(spark, vocabulary, tmp_path):
    # Made-up rows: missing and empty texts, repeated ids and rows, no id, and a text of many sequences.
    rows = [(7, "Seven # two"), (3, None), (5, ""), (5, "five"), (5, "five"), (None, "no id"), (-2, "lorem ipsum 漢字 " * 9000),
            *[(i, f"text number {i} " * (i % 9)) for i in range(100, 160)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(5)
    folder = str(tmp_path / "files")
    files = token_files.write_token_files(docs, "doc_id", "text", vocabulary, 2, folder, length=64)
    got = token_files.read_documents(files, folder).orderBy("start").collect()
    coder = Tokenizer.from_str(vocabulary)
    want = {}
    for i, t in rows:
        want.setdefault(i, []).append([*coder.encode(t or "", add_special_tokens=False).ids, 2])
    found, start = {}, 0
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
        found.setdefault(row.doc_id, []).append(ids)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    order = [r.doc_id for r in got]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    # Sequences have one length, and the mask marks every id and nothing else.
    names = [r.name for r in files.collect()]
    assert sum(int(np.sum([m.as_py() for m in token_files.open_sequences(folder, n)["mask"]])) for n in names) == start


@pytest.mark.parametrize("by_word", [True, False])
def test_ids_equal_the_tokenizers(vocabulary, by_word):
    dice = random.Random(5)
    # Made-up text over letters that case, white space, marks and special tokens make awkward.
    letters = [*"aAzİßΣσς09'’ \n\t\x1c\x85\u2028\u3000\u0301é漢#_", "'s", " \u0301", "<|endoftext|>", " the ", "\x00", "🙂"]
    texts = ["", " ", *["".join(dice.choices(letters, k=dice.randrange(40))) for _ in range(3000)]]
    whole = Tokenizer.from_str(vocabulary)
    got = [ids.tolist() for ids in token_files.Coder(vocabulary, by_word).encode(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_spellings_of_a_word_are_encoded_once(vocabulary):
    coder, encoded = token_files.Coder(vocabulary, True), []
    encode = coder._encode
    coder._encode = lambda texts: encoded.extend(texts) or encode(texts)
    text = "École école, ÉCOLE&&& école. Straße STRAßE! it's It's"
    ids = next(iter(coder.encode([text]))).tolist()
    assert ids == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert sorted(encoded) == sorted(["école", "straße", "", ",", "&&&", ".", "!", "it's", "It's"])


def test_reading_copies_nothing(spark, vocabulary, tmp_path):
    docs = spark.range(50).select("id", F.lit("some words of a text").alias("text"))
    files = token_files.write_token_files(docs, "id", "text", vocabulary, 2, str(tmp_path), length=16)
    import pyarrow as pa
    before = pa.total_allocated_bytes()
    ids = token_files.open_sequences(str(tmp_path), files.first().name)["ids"].chunk(0)
    view = ids.flatten().to_numpy(zero_copy_only=True).reshape(-1, 16)
    assert view[1].shape == (16,) and not view.flags.owndata and pa.total_allocated_bytes() - before < 1000


def test_no_documents(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, "doc_id", "text", vocabulary, 2, str(tmp_path))
    assert files.count() == 0 and token_files.read_documents(files, str(tmp_path)).count() == 0
