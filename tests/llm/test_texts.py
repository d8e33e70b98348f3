"""Operators that judge or change one text at a time."""

from __future__ import annotations

import collections
import cProfile
import hashlib
import os
import pstats
import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roster_analytics.llm import byte_pairs, language_model, languages, personal_data, quality, similar_texts, toxicity, url_rules
from roster_analytics.llm.columns import cut_batch
from roster_analytics.llm.word_hashes import WordHasher


def counted(rows):
    return collections.Counter(map(tuple, rows))


def test_tokens_equal_the_reference_tokenizer_and_decode_to_the_text(spark, odd_documents, no_documents):
    vocabulary = byte_pairs.Vocabulary(byte_pairs.vocabulary_path())
    special = spark.createDataFrame([(1, "a<|endoftext|><|endoftext|> it's \x1c\x85 we'll　 <|endof")], "doc_id long, text string")
    texts = odd_documents.select("doc_id", "text").union(special).withColumn("tokens", F.lit("replaced"))
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(texts, vocabulary), vocabulary).collect()
    at_once = byte_pairs.encode_texts(texts, vocabulary, decoded="decoded").select(*texts.columns, "decoded")
    assert counted((r.doc_id, bytes(r.tokens), r.decoded) for r in at_once.collect()) == counted((r.doc_id, bytes(r.tokens), r.decoded) for r in rows)
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in rows:
        ids = theirs.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == (row.text or "")
    assert byte_pairs.encode_texts(no_documents, vocabulary).count() == 0


def test_many_new_words_are_merged_without_a_python_step_for_each():
    rnd = random.Random(3)
    words = sorted({"".join(rnd.choices("abcdefghij", k=8)) for _ in range(20_000)})  # made up
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(byte_pairs.vocabulary_path()))
    profile = cProfile.Profile()
    profile.enable()
    encoder.encode(pa.array([" ".join(words)]))
    profile.disable()
    assert pstats.Stats(profile).total_calls < len(words)


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(map(str, range(9000)))] * 200)
    tracemalloc.start()
    for _ in similar_texts.gram_sets(texts, WordHasher(lower=True), 5):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80_000_000


def test_a_batch_is_cut_by_the_size_of_its_texts():
    texts = ["ab", None, "", "é" * 50, "abc", "d", "efgh", None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    assert [p.column(0).to_pylist() for p in cut_batch(batch, "text", 5)] == [["ab", None, ""], ["é" * 50], ["abc", "d"], ["efgh", None]]
    assert list(cut_batch(batch.slice(0, 0), "text", 5)) == []


def signals_of(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = {w for w, n in collections.Counter(windows).items() if n > 1}
    repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_signals_equal_a_plain_count(odd_documents):
    got = quality.text_signals(odd_documents).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert counted(got) == collections.Counter(signals_of(r.text) for r in odd_documents.collect())


def test_quality_separates_prose_from_junk_without_labels(spark, odd_documents, no_documents):
    prose = "\n".join(f"On day {k} the small ship left harbour {k} with some grain and a crew of men." for k in range(20))
    junk = "BUY NOW!! ### $$$ " * 60
    documents = spark.createDataFrame([(k, prose + str(k)) for k in range(40)] + [(100 + k, junk + str(k)) for k in range(15)], "doc_id long, text string")
    judged = quality.judge_quality(quality.text_signals(documents)).collect()
    assert all(r.good == (r.doc_id < 100) for r in judged)
    assert quality.judge_quality(quality.text_signals(odd_documents)).where("p_good is null").count() == 0
    assert quality.judge_quality(quality.text_signals(no_documents)).count() == 0


def test_toxicity_finds_insults_with_gaps_and_leaves_clean_texts(spark, odd_documents, no_documents):
    # Made-up texts; every second one holds an insult.
    insults = ["idiot", "moron", "worthless"]
    texts = [f"the {a} sat on the {b} near the {c}" + (f" you {insults[k % 3]}" if k % 2 else "")
             for k, (a, b, c) in enumerate((a, b, c) for a in ("cat", "dog", "bird", "horse") for b in ("mat", "roof", "fence") for c in ("river", "house", "tree", "hill"))]
    model = toxicity.fit_toxicity(texts, [k % 2 for k in range(len(texts))])
    asked = spark.createDataFrame([("so worth-less",), ("what an idioot",), ("the bird near the river",), ("",), (None,)], "text string")
    scores = [r.toxicity for r in toxicity.score_toxicity(asked, model).collect()]
    assert min(scores[:2]) > max(scores[2:]) and scores[2] < 0.5 and scores[3] == scores[4]
    assert toxicity.score_toxicity(odd_documents, model).where("toxicity between 0 and 1").count() == odd_documents.count()
    assert toxicity.score_toxicity(no_documents, model).count() == 0
    assert toxicity.fit_toxicity(["a"], [0]).scores(toxicity.TextReader(["none"]), ["none"])[0] < 1e-9


def test_phrases_and_languages(spark, odd_documents, no_documents):
    samples = {"en": "the ship left the harbour with grain and men on the third day", "de": "das schiff verließ den hafen mit getreide und männern am dritten tag"}
    known, language = languages.letters_of(samples["en"]).encode(), languages.Language(samples["en"])

    def phrases(text):
        n = 0
        while text:
            foreign, k = text[:1] not in known, 1
            while k < len(text) and text[foreign:k + 1] in known:
                k += 1
            n, text = n + 1, text[k:]
        return n

    import numpy as np
    for text in (" the third ship ", " harbours ", " äpfel und the men "):
        block = np.zeros((languages.BLOCK, 1), np.uint8)
        block[:len(text.encode()), 0] = languages.bytes_of(text)
        assert language.phrases(block)[0] == phrases(text.encode())
    asked = spark.createDataFrame([("the men with the ship",), ("den männern und dem schiff",), ("123",), (None,)], "text string")
    assert [r.lang_pred for r in languages.identify_languages(asked, samples).collect()] == ["en", "de", "und", "und"]
    # Scripts with many characters, and with marks that belong to their letters.
    samples |= {"zh": "我们今天去市场买新鲜的蔬菜和水果然后回家做饭", "ja": "私たちは今日市場へ行って新鮮な野菜と果物を買いました",
                "hi": "हम आज बाज़ार जाकर ताज़ी सब्ज़ियाँ और फल खरीदेंगे", "mr": "आम्ही आज बाजारात जाऊन ताज्या भाज्या आणि फळे विकत घेऊ"}
    asked = spark.createDataFrame([("今天买水果",), ("市場へ行って",), ("फल और सब्ज़ियाँ",), ("भाज्या आणि फळे",), ("½ ²",), ("\u0301",)], "text string")
    assert [r.lang_pred for r in languages.identify_languages(asked, samples).collect()] == ["zh", "ja", "hi", "mr", "und", "und"]
    assert languages.identify_languages(odd_documents, samples).count() == odd_documents.count()
    assert languages.identify_languages(no_documents, {}).count() == 0 and languages.sample_languages(no_documents) == {}


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def allowed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": all(int(x) < 256 for x in value.split(".")) if kind == "ip" else True,
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_certain_spans_equal_a_plain_search_and_are_blanked(spark, odd_documents, no_documents):
    # Made-up addresses and numbers.
    texts = ["a@b.c%d@e.f x@y", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "\U0001f600 é +1 (921) 555-8394. +12", "@@ a@b a@b.c."]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    for row in personal_data.find_personal_data(documents).collect():
        want = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, row.text or "") if allowed(kind, m[0])]
        assert [tuple(x) for x in row.certain] == want
    blanked = {r.doc_id: r.text for r in personal_data.redact(documents).collect()}
    assert blanked[1004] == "\U0001f600 é [PHONE]. +12" and blanked[1003] == texts[3] and blanked[900] is None
    assert personal_data.redact(no_documents).count() == 0


def test_url_rules(spark):
    urls = ["https://a.net/x", "http://www.example.net/en/1?q", "http://EXAMPLE.com/de/", "http://example.com/de", "ftp://b.org/fr/#x", "http://c.net",
            "http://m.casino-win.example.com/en/1", "http://casinos.example.com/", "no url", None, "http://a.net/x", "://", "http://notnet/"]
    want = ["net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, "casino", None, None, None, "net/", None, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string").withColumn("verdict", F.lit(1)).withColumn("host", F.lit(1))
    assert [r.matched for r in url_rules.judge_urls(pages).orderBy("id").collect()] == want
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_digest_is_of_the_token_bytes(odd_documents):
    vocabulary = byte_pairs.Vocabulary(byte_pairs.vocabulary_path())
    row = byte_pairs.encode_texts(odd_documents.where("doc_id = 9").limit(1), vocabulary).select("tokens", F.sha2("tokens", 256).alias("sha")).first()
    assert row.sha == hashlib.sha256(bytes(row.tokens)).hexdigest()


def test_loosely_written_personal_data_is_found(spark):
    # Made-up addresses and numbers: most texts hold strict forms to learn from, every tenth a loose one.
    rnd = random.Random(9)
    digits = lambda n: "".join(rnd.choice("123456789") for _ in range(n))

    def card():
        start = digits(15)
        return next(start + c for c in "0123456789" if allowed("card", start + c))

    strict = {"email": lambda: f"ann{digits(3)}@mail{digits(2)}.com", "phone": lambda: f"+{digits(2)} {digits(3)} {digits(3)} {digits(4)}",
              "card": lambda: (lambda c: " ".join(c[k:k + 4] for k in range(0, 16, 4)))(card())}
    loose = {"email": lambda: f"bob{digits(3)} (at) mail{digits(2)} (dot) com", "phone": lambda: f"{digits(2)} {digits(3)} {digits(3)} {digits(4)}",
             "card": lambda: (lambda c: ".".join(c[k:k + 4] for k in range(0, 16, 4)))(card())}
    intro = {"email": "mail me:", "phone": "call", "card": "card"}
    rows, planted = [], {}
    for k in range(1500):
        kind = rnd.choice(list(strict))
        value = (loose if k % 10 == 0 else strict)[kind]()
        before = f"order {digits(rnd.choice([7, 8, 11, 12, 17]))} went out, {intro[kind]} "
        rows.append((k, f"{before}{value} today", "key", "found", 1, 2))
        if k % 10 == 0:
            planted[k] = (kind, len(before), len(before) + len(value))
    documents = spark.createDataFrame(rows, "doc_id int, text string, key string, found string, spans int, row int")
    result = personal_data.find_personal_data(documents).collect()
    hits = sum(planted[r.doc_id] in [tuple(x) for x in r.likely] for r in result if r.doc_id in planted)
    assert hits >= 0.9 * len(planted)
    # Order numbers are no phone numbers.
    assert sum(len(r.likely) for r in result) <= 1.1 * len(planted)
    assert {(r.key, r.found, r.spans, r.row) for r in personal_data.redact(documents).collect()} == {("key", "found", 1, 2)}


def test_columns_named_like_those_made_on_the_way_are_kept(spark):
    names = ["ordered", "Words", "lines", "places", "target", "row", "rare", "more", "kept", "others", "gram", "a.b"]
    rows = spark.createDataFrame([("a b c a b", "http://example.net/en/x"), (None, None)], "text string, url string")
    rows = rows.select("*", *[F.lit(name).alias(name) for name in names])
    model, counts = language_model.fit_model(rows.select("text"))
    for result in (quality.judge_quality(quality.text_signals(rows)), url_rules.judge_urls(rows), language_model.score_texts(rows, model, counts)):
        assert [[row[name] for name in names] for row in result.collect()] == [names, names]
