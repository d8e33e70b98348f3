"""Vector search, ranked text search and conversation repair, against brute force on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import heapq
import math
import random
import re

import numpy as np

from roster_analytics.llm import conversations, nearest_vectors, ranked_search


def test_nearest_vectors_are_found_in_one_block_and_in_many(spark, monkeypatch):
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((12, 16))
    points = centres[rnd.integers(0, 12, 3000)] + 0.5 * rnd.standard_normal((3000, 16))
    points[:900] = points[0]  # copies of one vector
    points *= rnd.uniform(0.2, 3, (3000, 1))
    points[:900] = points[0]
    rows = [(k, [float(x) for x in p], "kept out") for k, p in enumerate(points.astype(np.float32))]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [1.0, None] * 8), (9060, [float("nan")] * 16), (9080, [float("inf")] * 16),
           (9100, [1.0]), (None, [1.0] * 16), (9120, [])]
    vectors = spark.createDataFrame(rows + [(k, v, None) for k, v in odd], "vec_id long, embedding array<float>, vector string")
    held = np.array([v for _, v, _ in rows])
    for block, sample in ((8192, 10_000), (200, 500)):
        monkeypatch.setattr(nearest_vectors, "BLOCK", block)
        monkeypatch.setattr(nearest_vectors, "SAMPLE", sample)
        found = collections.defaultdict(list)
        for r in nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
            found[r.query_id].append((r["rank"], r.vec_id, r.score))
        assert sorted(found) == list(range(0, 3000, 20))
        hits = 0
        for query, got in found.items():
            products = np.add.accumulate(held * held[query], axis=1)[:, -1]
            assert [rank for rank, _, _ in got] == list(range(1, 11))
            assert all(score == products[k] and k != query for _, k, score in got)
            assert got == sorted(got, key=lambda r: (-r[2], r[1]))
            products[query] = -np.inf
            hits += len({k for _, k, _ in got} & set(np.lexsort((np.arange(3000), -products))[:10].tolist()))
        assert hits >= 0.95 * 10 * len(found)
    few = vectors.where("vec_id < 3 or vec_id >= 9000")
    assert nearest_vectors.nearest_vectors(few, few).count() == 6
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_ranked_search_equals_scores_of_all_documents(spark, odd_documents, no_documents, monkeypatch):
    rnd = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["Été", "b_c", "x-y", "ÀB"]
    rows = [(1000 + k, " ".join(words[int(rnd.paretovariate(0.7)) % 64] for _ in range(rnd.randrange(40)))) for k in range(400)] + [(2000 + k, "w1 w2 same") for k in range(90)]
    documents = odd_documents.select("doc_id", "text").where("doc_id is not null").distinct().union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = [(1, "w1 W2 w2 same"), (2, "été c Été ÀB"), (3, None), (4, ""), (5, "absent"), (6, "w3"), (6, "w4"), (None, "same")]
    queries = spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, score int")
    counts = {r.doc_id: collections.Counter(terms_of(r.text)) for r in documents.collect()}
    n = sum(bool(c) for c in counts.values())
    total, held = sum(c.total() for c in counts.values()), collections.Counter(t for c in counts.values() for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms_of(text))
    want = set()
    for item, terms in asked.items():
        scores = []
        for doc, c in counts.items():
            m = 100 - 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores += [(-score, doc)] * (score > 0)
        want |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:50], 1)}
    for cells, characters in ((500_000, 20_000_000), (300, 10)):
        monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
        monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", characters)
        got = ranked_search.search_documents(documents, queries).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)
    assert ranked_search.search_documents(no_documents, queries).count() == 0
    assert ranked_search.search_documents(documents, queries.limit(0)).count() == 0


def cheapest(turns):
    """Cost and alphabetically first edits of the cheapest repair of (initial, fault) pairs, by trying edits in order of cost."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        fit = follows[last][-1]
        heapq.heappush(heap, (cost + 3, edits + "I", at, fit))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3, edits + "R", at + 1, fit))
                if initial and initial in follows[last]:
                    heapq.heappush(heap, (cost, edits + "K", at + 1, initial))


def test_conversations_are_repaired_at_the_least_cost(spark, monkeypatch):
    # Made-up chat turns, many of them faulty on purpose.
    rnd = random.Random(6)
    rows = [(conversation, rnd.choice([None, *range(1, 9)]), rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rnd.choice(["Yes.", "No", "Why? \n", " \t", "", None, "Well!", "And so on", "Good."])) for conversation in range(300) for _ in range(rnd.randrange(9))]
    rows += [(1000, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(500)] + [(1001, 1, "user", "Hi."), (1001, 5, "assistant", "Hi.")]
    turns = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn int, role string, text string, digest string")
    monkeypatch.setattr(conversations, "PIECE", 3)
    plans = conversations.plan_repairs(turns)
    repaired = conversations.repair_conversations(turns, plans)
    texts, digests = collections.defaultdict(list), {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    for r in repaired.orderBy("conv_id", "place").collect():
        texts[r.conv_id].append((r.role, r.text))
    stored = collections.defaultdict(list)
    for conversation, turn, role, text in rows:
        stored[conversation].append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).digest(), text or ""))
    planned = plans.collect()
    assert len(planned) == len(stored)
    for plan in planned:
        seen, faults = set(), []
        ordered = sorted(stored[plan.conv_id])
        for _, _, role, _, text in ordered:
            last = text.strip(" \t\n")[-1:]
            faults.append((role[:1], "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""))
            seen.add((role, text))
        numbers = {turn for known, turn, *_ in ordered if known}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [plan.blank, plan.duplicate, plan.truncated] == [sum(f == k for _, f in faults) for k in ("blank", "duplicate", "truncated")]
        assert plan.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(faults, faults[1:]))
        assert (plan.cost, plan.audit) == cheapest(faults)
        result = texts[plan.conv_id]
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in result))
        left = [text for (*_, text), edit in zip(ordered, plan.audit.replace("I", "")) if edit != "D"]
        assert [text for _, text in result if text] == left
        if result:
            assert digests[plan.conv_id] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()
    assert conversations.plan_repairs(turns.limit(0)).count() == 0
    assert conversations.repair_conversations(turns.limit(0), plans.limit(0)).count() == 0
