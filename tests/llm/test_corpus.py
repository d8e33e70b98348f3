"""Operators that compare documents with each other, against brute force on made-up texts."""

from __future__ import annotations

import collections
import math
import random

from roster_analytics.llm import components, contamination, language_model, repeated_passages, similar_texts


def words(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_brute_force(spark, odd_documents, no_documents):
    rnd = random.Random(5)
    pool = [" ".join(rnd.choice("abcdefgh") for _ in range(n)) for n in (12, 13, 14, 20, 60)] + ["z " * 13, "z " * 30]
    rows = [(k, " ".join(rnd.choice(pool) if rnd.random() < .5 else " ".join(str(rnd.randrange(50)) for _ in range(20)) for _ in range(3))) for k in range(1000, 1200)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    first, texts = {}, {r.doc_id: words(r.text) for r in documents.collect() if r.doc_id is not None}
    for k in sorted(texts):
        for at in range(len(texts[k]) - 12):
            first.setdefault(tuple(texts[k][at:at + 13]), k)
    result = repeated_passages.remove_repeats(documents).collect()
    assert len(result) == documents.count()
    for row in result:
        if row.id is None:
            assert row.n_removed == 0
            continue
        own = texts[row.id]
        gone = {at + j for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < row.id for j in range(13)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
    assert repeated_passages.remove_repeats(no_documents).count() == 0


def test_near_duplicates_equal_brute_force_in_one_block_and_in_many(spark, odd_documents, no_documents, monkeypatch):
    rnd = random.Random(3)
    base = [" ".join(rnd.choice("abcdefghij") + rnd.choice("xyz") for _ in range(n)) for n in (5, 12, 25, 60, 120)]
    rows = []
    for k in range(1000, 1250):
        text = rnd.choice(base).split()
        for _ in range(rnd.choice([0, 0, 1, 2, 4])):
            text[rnd.randrange(len(text))] = rnd.choice("pqrst")
        rows.append((k, " ".join(text)))
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets, parent = {}, {}
    for row in documents.where("doc_id is not null").collect():
        own = [w.lower() for w in words(row.text)]
        sets[row.doc_id] = {tuple(own[k:k + 3]) for k in range(max(len(own) - 2, 1))} if own else set()
        parent[row.doc_id] = row.doc_id

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    for group, cluster in ((2000, 2000), (20, 40)):
        monkeypatch.setattr(similar_texts, "GROUP_SETS", group)
        monkeypatch.setattr(similar_texts, "CLUSTER_SETS", cluster)
        result = similar_texts.similar_groups(documents, size=3, threshold=0.9).collect()
        assert len(result) == documents.count()
        assert all((r.n_shingles, r.component_id) == (len(sets[r.id]), find(r.id)) for r in result if r.id is not None)
    assert similar_texts.similar_groups(no_documents).count() == 0


def test_components_take_no_round_more_than_needed(spark, monkeypatch):
    stored = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: stored.append(checkpoint(df)) or stored[-1])
    stars, chain = [(1, 5), (6, 1), (2, 7), (8, 8)], [(k, k + 1) for k in range(10, 30)]
    for links, want in ((stars, {1: 1, 5: 1, 6: 1, 2: 2, 7: 2}), (stars + chain, {1: 1, 5: 1, 6: 1, 2: 2, 7: 2} | dict.fromkeys(range(10, 31), 10)), ([], {})):
        stored.clear()
        found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert sorted((r.node, r.component) for r in found) == sorted(want.items())
        assert len(stored) == 1 or links not in (stars, [])


def test_benchmark_items_are_found_whole_and_slightly_changed(spark, odd_documents, no_documents):
    rnd = random.Random(2)
    text = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    items = [text(n) for n in (14, 36, 60, 60)]
    changed = items[2][:30] + ["other"] + items[2][31:]
    rows = [(k, " ".join(text(50) + part + text(50))) for k, part in enumerate([items[0], [w.upper() + "," for w in items[1]], changed, items[3][:40], []], 1000)]
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(9, None), (10, "too short"), (None, "a b c d e f")], "item_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id, r.start) for r in contamination.find_items(documents, benchmark).collect()}
    assert found == {(1000, 0, 50), (1001, 1, 50), (1002, 2, 50)}
    assert contamination.find_items(no_documents, benchmark).count() == 0
    assert contamination.find_items(documents, benchmark.limit(0)).count() == 0


def test_fingerprints_hold_the_majority_of_each_bit(spark):
    rnd = random.Random(6)
    texts = [[], ["a"], ["a", "b"], ["a", "a", "b"], *[[rnd.choice("abcdefgh") for _ in range(n)] for n in (7, 20, 301)]]
    df = spark.createDataFrame([(t,) for t in texts], "words array<string>")
    for r in df.selectExpr("transform(words, w -> xxhash64(w)) hashes", "words").withColumn("found", contamination.fingerprint("words")).collect():
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in r.hashes) > len(r.hashes))
        assert r.found % 2 ** 64 == want


def test_overlapping_items_of_equal_length_are_each_found(spark):
    passage = [f"w{k}" for k in range(90)]
    items = spark.createDataFrame([(1, " ".join(passage[:50])), (2, " ".join(passage[25:75]))], "item_id long, text string")
    documents = spark.createDataFrame([(1, " ".join(passage[10:75])), (2, " ".join(passage))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in contamination.find_items(documents, items).collect()}
    assert found == {(1, 2, 15), (2, 1, 0), (2, 2, 25)}


def test_word_scores_are_exact_and_pairs_help(spark, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(language_model, "SENT_WORDS", 50)  # the rest takes the join
    documents = odd_documents.select("doc_id", "text")
    model, counts = language_model.fit_model(documents.where("doc_id % 2 = 0"))
    texts = [(r.doc_id, [w.lower() for w in words(r.text)] + [None]) for r in documents.collect()]
    seen = collections.Counter(w for k, t in texts if k is not None and k % 2 == 0 for w in t)
    total = sum(seen.values())
    want = collections.Counter((k, len(t), sum(seen[w] > 0 for w in t), round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in t), 4)) for k, t in texts)
    got = language_model.score_texts(documents, model, counts).collect()
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == total for r in got)
    empty, none = language_model.fit_model(no_documents)
    assert language_model.score_texts(documents, empty, none).where("n_known = 0").count() == documents.count()


def test_every_ngram_counts_however_many_parts_the_filter_has(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [(k, " ".join(f"w{int(rnd.paretovariate(0.5)) % 5000}" for _ in range(60))) for k in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {k: [*text.split(), None] for k, text in rows}
    order = language_model.ORDER
    seen = collections.Counter(tuple(t[at:at + n]) for k, t in texts.items() if k % 2 for n in range(1, order + 1) for at in range(len(t) - n + 1))
    total, distinct = sum(len(t) for k, t in texts.items() if k % 2), sum(len(gram) == 1 for gram in seen)

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        before, shorter = seen[gram[:-1]], chance(gram[1:])
        return 0.6 * seen[gram] / before + 0.4 * shorter if before else shorter

    want = {k: sum(math.log10(chance(tuple(t[max(at - order + 1, 0):at + 1]))) for at in range(len(t))) for k, t in texts.items()}
    monkeypatch.setattr(language_model, "BUCKET_GRAMS", 500)
    for part, parts in ((2 ** 26, 1), (1000, 4)):
        monkeypatch.setattr(language_model, "PART_BYTES", part)
        model, counts = language_model.fit_model(documents.where("doc_id % 2 = 1"))
        assert len(model.filter.parts) >= parts
        got = {r.doc_id: r.score for r in language_model.score_texts(documents, model, counts).collect()}
        # Counts above 3 are kept roughly, and about 1 in 100 absent n-grams seems present.
        assert all(abs(got[k] - want[k]) < 0.05 * abs(want[k]) for k in texts)
