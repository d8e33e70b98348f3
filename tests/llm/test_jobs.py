"""The stored-table jobs of the corpus operators against plain Python, and the pipeline from end to end, on made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roster_analytics.llm import byte_pairs, language_model, languages, personal_data, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents, labels and benchmark; every fourth document is toxic, ids from 900 on are copies or hold an item."""
    rnd, folder = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(3, 9))) for _ in range(900)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    rows = [(k, text(60) + (" you stupid idiot" if k % 4 == 0 else ""), "en" if k % 2 else "de") for k in range(400)]
    item = text(40)
    rows += [(900, rows[1][1], "en"), (901, f"{text(30)} {item} {text(30)}", None), (902, f"mail me@example.com {text(30)}", "en"), (903, None, None)]
    spark.createDataFrame([(*row, "s", len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {k: t for k, t, _ in rows}


def left_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_held_out_documents(spark, corpus):
    folder, texts = corpus
    for job, parts, part in ((toxicity.document_toxicity, 5, 0), (language_model.document_scores, 10, 0), (languages.document_languages, 3, 1)):
        assert {r.doc_id: r.held_out for r in job(spark, folder).select("doc_id", "held_out").collect()} == {k: left_out(k, parts, part) for k in texts}
    trained = sum(len(WORD.findall(t or "")) + 1 for k, t in texts.items() if not left_out(k, 10, 0))
    assert {r.train_tokens for r in language_model.document_scores(spark, folder).collect()} == {trained}


def test_digests(spark, corpus):
    folder, texts = corpus
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for r in byte_pairs.token_digests(spark, folder).collect():
        ids = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == sha(b"".join(i.to_bytes(4, "little") for i in ids)) and r.decoded_sha256 == sha((texts[r.doc_id] or "").encode())
    spans = {r.doc_id: r for r in personal_data.document_spans(spark, folder).collect()}
    assert spans[902].base_sha256 == sha(b"email:5:19") and spans[902].spans == "email:5:19" and spans[903].base_sha256 == sha(b"")


def test_toxicity_is_learned_without_collecting_texts(spark, monkeypatch):
    # Made-up texts, each of about 30,000 characters.
    texts = [f"{'plain words about nothing ' * 1200}{'you stupid idiot' if k % 4 == 0 else 'dear reader'}" for k in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)], "doc_id long, toxic int")
    collected = []
    collect = type(documents).collect
    monkeypatch.setattr(type(documents), "collect", lambda df: collected.append(collect(df)) or collected[-1])
    model = toxicity.fit_from_labels(documents, labels)
    assert collected and max(len(value) for rows in collected for row in rows for value in row if isinstance(value, (str, bytes))) < 1000
    local = toxicity.fit_toxicity(texts, [int(k % 4 == 0) for k in range(60)])
    assert model.landmarks == local.landmarks == ["idiot", "stupid"]
    reader = toxicity.TextReader(model.landmarks)
    assert model.scores(reader, texts) == pytest.approx(local.scores(reader, texts))


def test_pipeline_drops_and_blanks_what_it_should(spark, corpus):
    folder, texts = corpus
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(result) == {k for k in texts if k >= 900 or k % 4} - {900, 901}
    assert all(r.intact for r in result.values())
    text = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode(
        [int.from_bytes(result[902].tokens[k:k + 4], "little") for k in range(0, len(result[902].tokens), 4)], skip_special_tokens=False)
    assert text == texts[902].replace("me@example.com", "[EMAIL]")
