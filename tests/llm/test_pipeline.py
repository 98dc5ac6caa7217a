"""The corpus pipeline from end to end, over made-up documents."""

import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pedalcast.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]

    def text(n=200):
        return " ".join(rng.choices(words, k=n))

    good, item = [text() for _ in range(30)], text(14)
    near = good[0].split()
    near[50] = "changed"
    texts = dict(enumerate(good)) | {
        100: good[0], 101: " ".join(near), 102: "too short", 103: None, 104: "", 105: "again and again " * 60,
        106: f"{text(100)} {item} {text(100)}", 107: f'{text(90)} password = "kzwq9mbt" {text(90)}', 108: text(5000),
    }
    rows = [(i, t, "en", "s", 1, "mine") for i, t in texts.items()] + [(1, good[1], "en", "s", 1, "mine")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = "doc_id bigint, text string, lang string, source string, n_chars int, row_key string"
    spark.createDataFrame(rows, names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_every_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_key"]
        docs = corpus_pipeline.stored(docs, "stage")
        left.append(sorted(row.doc_id for row in docs.collect()))
    good = list(range(30))
    assert left[0] == sorted([*good, 1, 100, 101, 106, 107, 108])
    assert left[1] == [*good, 106, 107, 108]
    assert left[2] == left[3] == [*good, 107, 108]
    masked = {row.doc_id: row.text for row in docs.collect()}
    assert masked == {i: texts[i].replace("kzwq9mbt", "[secret]") for i in masked}

    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    pieces = {}
    for row in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append((row.piece, np.frombuffer(row.ids, "<u4").tolist()))
    ids = {i: sum((own for _, own in sorted(parts)), []) for i, parts in pieces.items()}
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in masked.items()}


def test_empty_documents(spark, corpus):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
