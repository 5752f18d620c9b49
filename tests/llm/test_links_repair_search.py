"""SimHash links, conversation repair and ranked search against brute force, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quotestream.llm import conversation_repair, lexical_search, simhash

DOCS = "doc_id long, text string, print string, id string, n string, item_id string"
LOWER = {i: i + 32 for i in range(65, 91)}


def _docs(spark, texts):
    """Documents whose other columns clash with names that the operators use."""
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in enumerate(texts)], DOCS)


def _texts():
    rng = random.Random(8)
    words = ["Ähre", "ß", "a", "B7", "the", "THE", "of", "x y", "日本", "don't", "end."] + [f"w{i}" for i in range(60)]
    long = [rng.choice(words) for _ in range(400)]
    texts = ["", None, " \t\n", "the", "The of", "a a a a", "!?.", " ".join(long), " ".join(long), " ".join(long * 40)]
    for _ in range(60):
        near = [w if rng.random() > 0.01 else "new" for w in long]
        texts += [" ".join(near), rng.choice(" \n\v").join(rng.choices(words, k=rng.randint(1, 50)))]
    return texts


# SimHash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    """For each fingerprint, the first place in the list that links lead to."""
    first = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(prints):
            least = min(first[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
            changed |= least < first[i]
            first[i] = least
    return first


def test_similar_documents_match_brute_force(spark):
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    expected = [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, _components(prints)))]
    found = simhash.similar_documents(_docs(spark, texts)).collect()
    assert sorted(map(tuple, found)) == expected
    assert len({c for _, _, c in expected}) < len(set(prints)), "the rows hold links between different fingerprints"
    assert simhash.similar_documents(_docs(spark, ["x"]).limit(0)).count() == 0


def test_large_clusters_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE", 20)
    rng = random.Random(3)
    start, values = rng.getrandbits(64), set()
    while len(values) < 500:
        value = start
        for _ in range(rng.randint(0, 9)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = sorted(values)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = simhash.close_links(spark.createDataFrame([(s,) for s in signed], "print long")).collect()
    place, root = {s: i for i, s in enumerate(signed)}, np.arange(len(values))
    simhash._roots(root, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    expected = _components(values)
    assert root.tolist() == expected and len(set(expected)) < len(values)


def test_parts_add_up_to_the_distance():
    for n in (10, 10**6, 10**10):
        both = np.full((64, 64), n / 4)
        both[:8, :8] = np.diag(both)[0] * 1.9  # bits that are mostly set together
        np.fill_diagonal(both, n / 2)
        parts = simhash.plan_parts(both, n)
        used = [m for m, _ in parts]
        assert sum(m.bit_count() for m in used) == np.bitwise_or.reduce(np.array(used, np.uint64)).item().bit_count()
    assert simhash.allocate([[9.0, 10.0], [1.0, 20.0]], 0) == (10.0, [0, 0])
    assert simhash.allocate([[9.0, 10.0], [1.0, 2.0]], 0) == (2.0, [-1, 1])
    assert simhash.allocate([[9.0, 10.0], [1.0, 2.0]], -1) == (1.0, [-1, 0])


# Conversation repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "other"}


def _repair(turns):
    """Cheapest repair by trying every edit, keeping the best for each last role: cost, audit and turns."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}
    for turn in [*turns, None]:
        for _ in range(2):
            for last, (cost, audit, kept) in list(best.items()):
                role = "assistant" if last == "u" else "user"
                new = (cost + 5, audit + "I", (*kept, (role, "")))
                best[role[0]] = min(best.get(role[0], new), new)
        if turn is None:
            return min(best[last] for last in ("", "a") if last in best)
        role, text, fault = turn
        reached = {}
        for last, (cost, audit, kept) in best.items():
            edits = [(last, (cost + 2, audit + "D", kept))]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                edits += [(role[0], (cost, audit + "K", (*kept, (role, text))))] if role and role[0] in follows[last] else []
                edits += [(r[0], (cost + 1, audit + "R", (*kept, (r, text)))) for r in ("user", "assistant") if r[0] in follows[last]]
            for last_role, new in edits:
                reached[last_role] = min(reached.get(last_role, new), new)
        best = reached


def test_cheapest_edits_match_brute_force():
    rng = random.Random(5)
    for _ in range(4000):
        codes = "".join(rng.choices("suaoSUAO1234uauaua", k=rng.randint(1, 9)))
        turns = [(ROLES["suao"["suaoSUAO1234".index(c) % 4]], "t", "blank" if c.isdigit() else "truncated" if c.isupper() else None) for c in codes]
        cost, outcomes = conversation_repair.cheapest_edits(codes)
        audit = "".join(outcomes).translate(str.maketrans("uaUA", "IIRR"))
        assert (cost, audit) == _repair(turns)[:2], codes
        assert len(outcomes) == len(codes)


def test_conversations_are_repaired(spark):
    rng, rows = random.Random(6), []
    said = ["Yes.", "No", "", " \t", None, "Why? ", "Fine!\n", "so.so", "Yes."]
    for conversation in [*range(60), None]:
        for _ in range(rng.randint(1, 9)):
            rows.append((conversation, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "", None]), rng.choice(said), "x"))
    by_id = {}
    for conversation, turn, role, text, _ in rows:
        by_id.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    expected = {}
    for conversation, turns in by_id.items():
        seen, faults = set(), []
        for _, _, role, text in sorted(turns):
            last = text.strip(" \t\n")[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
            seen.add((role, text))
            faults.append((role, text, fault))
        cost, audit, kept = _repair(faults)
        numbers, count = {t for known, t, _, _ in turns if known}, Counter(f for _, _, f in faults)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
        expected[conversation] = (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit, kept)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    reports, turns = conversation_repair.repair_conversations(table)
    kept = {}
    for r in turns.orderBy("place", "extra").collect():
        kept[r.conv_id] = (*kept.get(r.conv_id, ()), (r.role, r.text))
    assert {r[0]: (*r[1:], kept.get(r[0], ())) for r in reports.collect()} == expected
    digests = {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest() for c, said in kept.items()}
    assert dict(map(tuple, conversation_repair.digest_turns(turns).collect())) == digests
    assert [t.count() for t in conversation_repair.repair_conversations(table.limit(0))] == [0, 0]


# Ranked search


@pytest.mark.parametrize("tile_terms", [4096, 3])
def test_ranks_match_brute_force(spark, monkeypatch, tile_terms):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", tile_terms)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 40)
    texts = _texts()
    items = [(0, "the OF ähre"), (1, None), (2, "..."), (3, "unknown 日本, w1 w2 w3"), (4, "w5"), (4, "w6 w5")]
    items += [(i, " ".join(f"w{j}" for j in range(i))) for i in range(5, 40)]
    split = lambda text: re.findall(lexical_search.TERM, (text or "").translate(LOWER))
    counts = [Counter(split(t)) for t in texts]
    n_docs, n_terms, held = sum(map(bool, counts)), sum(sum(c.values()) for c in counts), Counter(t for c in counts for t in c)
    expected = []
    for item in range(40):
        terms, scored = {t for i, text in items if i == item for t in split(text)}, []
        for doc, c in enumerate(counts):
            length = 10 + 90 * sum(c.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if t in c)
            scored += [(-score, doc)] if score else []
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    found = lexical_search.rank_documents(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_tables_rank_nothing(spark):
    docs, items = _docs(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
