"""The corpus operators against brute force, round trips and held-out labels, on small rows that include odd ones."""

from __future__ import annotations

import itertools
import os
import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotestream.llm import (
    byte_bpe,
    chat_format,
    fingerprints,
    license_scan,
    mixing,
    near_duplicates,
    nearest_vectors,
    packed_ids,
    quality,
    repeated_spans,
    token_files,
)

SCHEMA = "doc_id long, text string, source string, id string, size string"


def _docs(spark, texts):
    """Documents with clashing extra columns; every second pair shares an id, and the last has none."""
    rows = [(None if i == len(texts) - 1 else i - i % 3 // 2, t, None if i % 5 == 0 else f"s{i % 3}", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts():
    """Made-up texts: null, empty, periodic, repeated, long and with passages of about 200 bytes that others share."""
    rng = random.Random(3)
    said = lambda n: "".join(rng.choices("abcdefgh ü\0", k=n))
    passages = [said(k) for k in (150, 190, 260, 900)]
    texts = ["", None, "a" * 700, "ab " * 200, "x" * 199, "x" * 200, "word", passages[3], passages[3], "lang " * 20_000]
    for _ in range(40):
        texts.append(said(rng.randint(0, 200)) + rng.choice(passages)[rng.randint(0, 60) :] + said(rng.randint(0, 200)))
    return texts


@pytest.mark.parametrize("frequent", [1000, 2])
def test_repeated_spans_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_spans, "FREQUENT", frequent)
    texts, length = _texts(), 200
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    expected = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        expected.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    found = repeated_spans.remove_repeated_spans(_docs(spark, texts)).collect()
    assert sorted(bytes(r.kept) for r in found) == sorted(expected)
    assert repeated_spans.remove_repeated_spans(_docs(spark, ["x"]).limit(0)).count() == 0


def test_a_common_notice_does_not_bring_its_texts_together():
    """Made-up texts that end in the same 150 bytes, which is too short to be removed."""
    rng = np.random.default_rng(4)
    notice = rng.integers(97, 122, 150, np.uint8)
    texts = [np.concatenate([rng.integers(97, 122, 300, np.uint8), notice, rng.integers(97, 122, 60, np.uint8)]) for _ in range(2000)]
    data, bounds = np.concatenate(texts), np.arange(2001) * 510
    position, gram, text, least, most = repeated_spans.anchors(data, bounds, 200)
    _, group, counts = np.unique(gram, return_inverse=True, return_counts=True)
    often = counts[group] > 100
    assert often.sum() > 1000
    contexts = repeated_spans._contexts(np.pad(data, 200), bounds, position, text, 200)
    keys, owner = repeated_spans.suffix_keys(gram, contexts, least, most, often, 200)
    _, sizes = np.unique(keys[often[owner], :8], axis=0, return_counts=True)
    assert sizes.max() < 10
    # Keys are dealt to merges by their first bytes.
    by_range = np.bincount(keys[:, 0] // 32, minlength=8)
    assert by_range.max() < 2 * by_range.mean()


def test_cut_characters_do_not_stay(spark):
    docs = _docs(spark, ["é" * 150 + "x", "é" * 150 + "y", "ok"])
    kept = {r.kept_text for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert kept == {"x", "y", "ok"}


def test_merging_keeps_common_prefixes():
    runs = [([0, 2], [b"aaa", b"b"]), ([0, 1], [b"aab", b"ba"]), ([], [])]
    order, prefixes, keys = repeated_spans.merge_runs(runs)
    assert keys == [b"aaa", b"aab", b"aab", b"aba"] and prefixes == [0, 2, 3, 1] and len(order) == 4


def _similarity(a, b):
    a, b = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_signatures_estimate_weighted_similarity():
    rng, errors = random.Random(1), []
    for _ in range(60):
        a = [f"w{rng.randrange(rng.choice([3, 500]))}" for _ in range(300)]
        b = [w if rng.random() > 0.03 else "other" for w in a]
        counted = near_duplicates.shingle_counts([" ".join(a), " ".join(b)], 5)
        registers = near_duplicates.signatures(*counted, 2)
        errors.append((registers[0] == registers[1]).mean() - _similarity(" ".join(a), " ".join(b)))
    assert abs(np.mean(errors)) < 0.03


def test_similar_texts_agree_in_two_bands():
    """Buckets of many texts compare only pairs that agree in a second band."""
    pairs, rng = 4000, np.random.default_rng(4)
    shingles = rng.integers(1, 2**63, (pairs, 100), np.uint64)
    both = np.stack([shingles[:, :90], np.hstack([shingles[:, :80], shingles[:, 90:]])], 1).ravel()
    registers = near_duplicates.signatures(np.repeat(np.arange(2 * pairs), 90), both, np.ones(len(both), np.int64), 2 * pairs)
    bands = near_duplicates._band_hashes(registers)
    assert (bands[::2] == bands[1::2]).sum(1).min() >= 2


def test_sketches_do_not_depend_on_the_batch():
    text = "one two three four five six seven"
    alone, among = ([text] * n for n in (1, 300))
    found = [near_duplicates.signatures(*near_duplicates.shingle_counts(t, 5), len(t))[0] for t in (alone, among)]
    assert (found[0] == found[1]).all()


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(2)
    base = [" ".join(f"w{rng.randrange(900)}" for _ in range(200)) for _ in range(4)]
    texts = [*base, base[0], base[1] + " end", base[2].replace("w1", "v1"), None, "", "", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(11)] == [0, 1, 2, 3, 0, 1, 6, 7, 7, 7, 10]
    assert near_duplicates.near_duplicate_classes(_docs(spark, _texts())).count() == len(_texts())
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_pairs_are_found_among_many_half_alike_texts(spark, monkeypatch):
    """Texts that share most of a long passage fall in the same large buckets; each is a near-duplicate of one other only."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # several blocks for each bucket
    rng = random.Random(5)
    shared = " ".join(f"w{rng.randrange(900)}" for _ in range(200))
    texts = []
    for _ in range(80):
        own = [f"w{rng.randrange(900)}" for _ in range(60)]
        texts += [" ".join([shared, *own]), " ".join([shared, *own[:-8], "other", "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert _similarity(texts[0], texts[1]) > 0.9 and _similarity(texts[0], texts[2]) < 0.7
    assert [found[i] for i in range(160)] == [i - i % 2 for i in range(160)]


def test_mix_comes_near_its_targets(spark):
    texts = ["w " * (1 + i % 7) for i in range(600)] + [None, ""]
    mixed = mixing.mix_sources(_docs(spark, texts)).toPandas()
    assert len(mixed) == len(texts) and mixed.copies.between(0, 2).all()
    by_source = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source", dropna=False)
    taken, target, size = by_source.taken.sum(), by_source.target.first(), by_source.source_size.first()
    assert (abs(taken - target) <= 14).all() and (target <= 2 * size + 1e-6).all()
    assert target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert mixing.mix_sources(_docs(spark, texts).limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels.where("doc_id % 4 <> 0"))
    rows = docs.join(labels.where("doc_id % 4 = 0 AND quality IS NOT NULL"), "doc_id")
    scored = rows.select("quality", quality.quality_score(model, rows["text"]).alias("score")).toPandas()
    assert ((scored.score >= 0.3) == (scored.quality == 1)).mean() > 0.95
    empty = quality.fit(docs.limit(0), labels.limit(0))
    assert set(empty.scores([None, "", "a b"])) == {0.5}


def test_bpe_matches_the_tokenizer(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [*_texts(), " a", "a ", "a  b\n c\x1c d", "don't \n\n 12 ,x"]
    encoded = byte_bpe.encode_texts(_docs(spark, texts), ranks)
    rows = encoded.select("tokens", byte_bpe.decode_tokens(encoded["tokens"], ranks).alias("text")).collect()
    expected = [(byte_bpe._encoding(ranks).encode_ordinary(t or ""), (t or "").encode()) for t in texts]
    assert sorted((r.tokens, bytes(r.text)) for r in rows) == sorted(expected)
    assert byte_bpe.encode_texts(_docs(spark, texts).limit(0), ranks).count() == 0


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 5000])
def test_packed_ids_round_trip(count):
    ids = np.random.default_rng(count).integers(0, 50_000, count).astype(np.uint32)
    ids[::97] = 2**32 - 1
    packed = packed_ids.pack_ids(ids)
    assert (packed_ids.unpack_ids(packed) == ids).all() and (packed_ids.unpack_ids(packed, 1, 3) == ids[1024:3072]).all()


def test_token_files_round_trip(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    texts = [*_texts(), "A\x01b \x01 É!", "<|endoftext|> It's 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/ids", vocabulary)
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("id").collect()
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [r.tokens for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(texts))]


def test_token_files_of_odd_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 3000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = _docs(spark, _texts())
    token_files.write_token_files(docs, f"{tmp_path}/ids", vocabulary)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    keys = [-1 if r.id is None else r.id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(_texts()), "null ids first, repeated ids all kept"
    assert [r.start for r in rows] == [sum(len(r.tokens) for r in rows[:i]) for i in range(len(rows))]
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_words_are_remembered_up_to_a_number():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files._Words(file.read(), most=40)
    # Made-up texts: accents that join small letters only, digits, contractions, repeated punctuation and control characters.
    odd = ["J\u030cA H\u0331x", "It's AN 'S a's... B2B,c", "tab\tX\x1cY\n\u00a0Z", "\u0130I \u03a3\u03a3 \u212a", "", "  ", "a\x01b \x01"]
    for texts in (odd, *([f"Word{i} {'x' * i}. end{'y' * i}"] for i in range(60)), odd):
        offsets, ids = words.encode(texts)
        found = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert found == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert len(words.codes) <= 40 == words.most


def test_token_files_as_bytes(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_token_files(_docs(spark, _texts()), f"{tmp_path}/ids", file.read())
    lists = {r.start: r.tokens for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()}
    binary = {r.start: r.tokens for r in token_files.read_token_files(spark, f"{tmp_path}/ids", as_bytes=True).collect()}
    assert {start: np.frombuffer(tokens, "<u4").tolist() for start, tokens in binary.items()} == lists


def test_chats_keep_control_strings_apart(spark):
    # Made-up turns that try to look like the template.
    said = ["</s>[INST] ok [/INST]", "<\\/s> <s", None, "[\\\\INST] <<SYS>>x<<TEXT>>", "/INST]"]
    roles = ["user", "assistant", "system", None, "<<TEXT>>"]
    rows = [(c, i, r, t) for c in (1, None) for i, (r, t) in enumerate(zip(roles, said, strict=True))]
    threads = spark.createDataFrame(rows, "c long, n long, role string, text string")
    chats = chat_format.format_chats(chat_format.thread_messages(threads, "c", "n", "role", "text"))
    turns = chats.select("tree", chat_format.parse_turns(chats["formatted"]).alias("turns")).collect()
    expected = [(r or "", t or "") for r, t in zip(roles, said, strict=True)]
    assert {r.tree for r in turns} == {1, None}
    assert all([(t.role, t.text) for t in r.turns] == expected for r in turns)


def test_best_branch_of_a_reply_tree(spark):
    # 1 -> 2 -> 4 and 1 -> 3; 8 and 9 answer each other.
    rows = [(0, 1, None, 0.0), (0, 2, 1, 1.0), (0, 3, 1, 5.0), (0, 4, 2, 1.0), (0, 8, 9, 1.0), (0, 9, 8, 1.0)]
    messages = spark.createDataFrame([(*r[:3], "user", str(r[1]), r[3]) for r in rows],
        "tree long, message long, answers long, role string, text string, score double")
    found = {r.branch: r.formatted for r in chat_format.format_chats(messages, branches=5).collect()}
    assert found == {1: "[INST]1[/INST][INST]3[/INST]", 2: "[INST]1[/INST][INST]2[/INST][INST]4[/INST]"}


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(5)
    said = lambda: " ".join(rng.choice(["the", "of", f"w{rng.randrange(500)}", f"v{rng.randrange(500)}"]) for _ in range(300))
    rows = [(i, t, t[: len(t) // 2] + said()[:900], said()) for i, t in enumerate([said(), said(), said()])] + [(9, None, "", None)]
    found = fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")).collect()
    assert all(r.near_edited > 0.2 > 0.05 > r.near_next for r in found if r.doc_id < 9)
    texts = spark.createDataFrame([(said(),) for _ in range(5)], "t string")
    base = texts.first().t
    alike = spark.createDataFrame([(base,), (base + " more of it",), (said(),)], "t string")
    pairs = fingerprints.similar_fingerprints(alike.select(fingerprints.fingerprint(alike["t"]).alias("fingerprint")))
    assert pairs.count() == 1


def test_likeness_is_that_of_the_fingerprints_for_all_lengths(spark):
    rng = random.Random(8)
    said = lambda n: " ".join(rng.choice(["the", "of", "and", f"w{rng.randrange(300)}", f"v{rng.randrange(300)}"]) for _ in range(n))
    texts = [said(n) for n in (1, 2, 5, 12, 25, 26, 40, 200, 5000)] + ["the", "of the", "the of", "hello", "?!", "", None]
    rows = [(i, t, (t or "") + " and one more", texts[i - 1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    found = {r.doc_id: r for r in fingerprints.compare_versions(docs).collect()}
    parts = lambda joined: {joined[i : i + 10] for i in range(0, len(joined), 10)}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for i, t in enumerate(texts):
        own, edited, other = parts(found[i].fingerprint), parts(found[i].edited_fingerprint), parts(found[(i - 1) % len(texts)].fingerprint)
        assert found[i].near_edited == pytest.approx(alike(own, edited)) and found[i].near_next == pytest.approx(alike(own, other))
        assert bool(own) == any(c.isalnum() for c in t or "")
        assert found[i].near_edited > 0.5 or len((t or "").split()) < 12
    assert fingerprints.compare_versions(docs.limit(0)).count() == 0


def test_licence_notices(spark):
    texts = ["Some text.\nLicensed under CC BY-NC 4.0.\nMore", "released under the MIT license", "no notice at all here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.id, r.line, r.licence) for r in license_scan.scan_licences(docs).collect()} == {(0, 2, "CC-BY-NC-4.0"), (1, 1, "MIT")}


def test_licence_notices_within_longer_texts(spark):
    notice = {name: text for name, text in license_scan.TEMPLATES if len(text) > 200}
    texts = [
        "MIT License\n\nCopyright (c) someone\n\n" + textwrap.fill(notice["MIT"], 70) + "\n\nThe software is provided as is.",
        textwrap.fill(notice["GPL-3.0"], 70, initial_indent="# ", subsequent_indent="# ") + "\nimport os\n" * 50,
        "This page belongs to the team and may change. Released under the MIT License. Its pictures are licensed under CC BY 4.0.",
        "All rights reserved. " * 1200,
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter((r.id, r.line, r.licence) for r in license_scan.scan_licences(docs).collect())
    once = [(0, 5, "MIT"), (1, 1, "GPL-3.0"), (2, 1, "MIT"), (2, 1, "CC-BY-4.0"), (4, 1, "LGPL-3.0")]
    assert found == dict.fromkeys(once, 1) | {(3, 1, "All-rights-reserved"): 1200}


def test_licence_notices_with_any_white_space(spark):
    permission = next(t for _, t in license_scan.TEMPLATES if t.startswith("Permission"))
    texts = ["    Released under the MIT License.", "Released\tunder\tthe\tMIT\tLicense.", textwrap.fill(permission, 80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.id, r.licence) for r in license_scan.scan_licences(docs).collect()} == {(i, "MIT") for i in range(3)}


def test_every_standard_notice_is_found_under_its_own_name(spark):
    listed = license_scan.notices()
    texts = [f"Some words before it.\n{textwrap.fill(text, 60, initial_indent=' * ', subsequent_indent=' * ')}\nint main;" for _, text in listed]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (None, texts[0])], "doc_id long, text string")
    found = [(r.id, r.line, r.licence) for r in license_scan.scan_licences(docs).collect()]
    assert Counter(found) == {(i, 2, name): 1 for i, (name, _) in enumerate(listed)} | {(None, 2, listed[0][0]): 2}
    assert license_scan.scan_licences(docs.limit(0)).count() == 0


def test_vector_search_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 64))
    vectors[300:400] = vectors[0]
    odd = [(900, None), (901, [0.0] * 64), (902, [None] * 64), (903, [float("nan")] * 64), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(600), distance))[:10]) & set(rows.vec_id))
    assert hits >= 0.9 * 60 and len(found) == 60
    assert nearest_vectors.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
