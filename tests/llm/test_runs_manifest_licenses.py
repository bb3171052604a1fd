"""Repeating runs, manifests and licence scans against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tierlake.llm import repeating_runs
from tierlake.llm.licenses import find_license_notices, summarize_notices
from tierlake.llm.manifest import build_manifest, verify_documents
from tierlake.llm.repeating_runs import collapse_runs, find_runs, summarize_runs

# Columns named like those the operators add must not get in their way.
DOCS = "doc_id long, text string, source string, lang string, n_chars long, size long, at long, digest string, runs string, word long"


def frame(spark, texts: list[tuple], ddl: str = DOCS):
    """Made-up documents from (doc_id, lang, text)."""
    return spark.createDataFrame([(i, t, "a", lang, None if t is None else len(t), 1, 2, "d", "r", 3) for i, lang, t in texts], ddl)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs, by trying every period at every word."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            long = j + q - i
            if long >= max(6, 4 * q) and not any(words[i : j + q - p] == words[i + p : j + q] for p in range(1, q)):
                found.append((i, long, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods(monkeypatch):
    pick = random.Random(3)
    for case in range(150):
        monkeypatch.setattr(repeating_runs, "AT_ONCE", 50 if case % 2 else 1 << 21)
        texts = []
        for _ in range(pick.randint(0, 6)):
            n, kinds = pick.choice([0, 1, 5, 6, 7, 25, 130]), pick.choice([1, 2, 3, 60])
            words = [pick.randrange(kinds) for _ in range(n)]
            if n > 20 and pick.random() < 0.6:
                a, p = pick.randrange(n), pick.randint(1, 8)
                words = [w if i < a or i < p else words[a - a % p + i % p] for i, w in enumerate(words)]
            texts.append(words)
        found = find_runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts], np.int64))
        got = [[] for _ in texts]
        for text, *run in zip(*(x.tolist() for x in found)):
            got[text].append(tuple(run))
        assert got == [plain_runs(t) for t in texts]


def test_collapsed_texts_keep_one_period(spark):
    texts = [(1, "en", "start go on go on go on go on end"), (2, None, None), (3, "en", " \n"), (4, "en", "no repeats here"), (5, "en", "x " * 30_000), (5, "en", "x " * 30_000), (None, "en", "a a a a a a")]
    rows = {(r.doc_id, r.collapsed): r for r in collapse_runs(frame(spark, texts)).collect()}
    assert sorted(k for k in rows if k[0]) == [(1, "start go on end"), (2, ""), (3, ""), (4, "no repeats here"), (5, "x")]
    assert [tuple(r) for r in rows[1, "start go on end"].runs] == [(1, 8, 2)]
    assert rows[None, "a"].n_words == 6
    summary = {r.doc_id: r for r in summarize_runs(collapse_runs(frame(spark, texts))).collect()}
    assert tuple(summary[1])[:6] == (1, 1, 1, 8, 2, 4000)
    assert summary[1].runs_sha256 == sha256(b"1,8,2\n").hexdigest()
    assert tuple(summary[4])[1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"no repeats here").hexdigest())
    assert collapse_runs(frame(spark, [])).collect() == []


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_siblings(levels: list[list[str]], at: int) -> str:
    found = ""
    for level in levels[:-1]:
        run = at // 8 * 8
        found += "".join(x for i, x in enumerate(level[run : run + 8], run) if i != at)
        at //= 8
    return found


@pytest.fixture(scope="module")
def many(spark):
    """More documents than one block holds, ids far apart, below zero and close together."""
    ids = [*range(-3, 600), *range(10**6, 10**6 + 50)]
    return [(i, None if i % 50 == 7 else "en" if i % 3 else "dé", f"Text {i} \U0001f600" if i % 11 else None) for i in ids]


def test_manifest_equals_plain_trees(spark, many):
    docs = frame(spark, many)
    manifest = build_manifest(docs)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, lang, t in sorted(many):
        leaves.setdefault(lang, {})[i] = digest(part(i) + part("a") + part(lang) + part(t and len(t)) + part(t))
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_levels(list(leaves[lang].values())) for lang in order}
    top = plain_levels([trees[lang][-1][0] for lang in order])
    assert manifest.root == top[-1][0]
    rows = {r.doc_id: r for r in verify_documents(manifest, docs).collect()}
    assert len(rows) == len(many)
    for k, lang in enumerate(order):
        for at, (i, leaf) in enumerate(leaves[lang].items()):
            proof = digest(plain_siblings(trees[lang], at) + plain_siblings(top, k))
            assert tuple(rows[i]) == (i, leaf, trees[lang][-1][0], manifest.root, proof, manifest.root, True)


def test_manifest_tells_changed_new_and_missing_rows(spark):
    before = [(1, "en", "one"), (2, "en", "two"), (2, "en", "two"), (3, None, "three"), (4, "en", "four"), (None, "en", "five")]
    after = [(1, "en", "ONE"), (2, "en", "two"), (2, "en", "two"), (3, "en", "three"), (5, "en", "new"), (None, "en", "five")]
    manifest = build_manifest(frame(spark, before))
    rows = verify_documents(manifest, frame(spark, after)).collect()
    known = sorted((r.doc_id or 0, r.leaf is not None, r.folded_root is not None, r.verified) for r in rows)
    assert known == [
        (0, False, False, False), (1, True, True, False), (2, True, True, True), (2, True, True, True),
        (3, False, False, False), (3, True, False, False), (4, True, False, False), (5, False, False, False),
    ]
    nothing = build_manifest(frame(spark, []))
    assert nothing.root is None
    assert verify_documents(nothing, frame(spark, [])).collect() == []
    assert [r.verified for r in verify_documents(nothing, frame(spark, after[:1])).collect()] == [False]


def test_license_phrases_equal_a_plain_search(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    parts = ["GNU General", "Public License", "Apache", "License,", "CC", "BY", "cc-by", "MIT", "license\n", "é", "mité license", "x"]
    pick = random.Random(8)
    texts = [(i, "en", " ".join(pick.choice(parts) for _ in range(pick.randint(0, 60)))) for i in range(300)] + [(300, "en", None), (301, "en", "-,;")]
    for row in summarize_notices(find_license_notices(frame(spark, texts))).collect():
        text = (texts[row.doc_id][2] or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert tuple(row)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert 0 <= row.score <= 1


def test_license_notices_need_their_words_and_key_phrase(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    filler = "plain words about other things " * 20
    texts = [
        (1, "en", filler + grant + filler), (2, "en", filler + "Licensed under CC BY-NC 4.0."), (3, "en", "the license was granted to the person"),
        (4, "en", "Licensed under the Apache License, Version 2.0. Released under the MIT License."), (5, "en", filler), (5, "en", filler),
        (6, "en", grant.replace("free of charge", "for a fee")), (7, "en", "Licensed under CC"), (8, "en", "BY-NC 4.0"),
    ]
    found = [(r.doc_id, r.labels) for r in find_license_notices(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(1, ["mit"]), (2, ["cc-by-nc-4.0"]), (3, []), (4, ["apache-2.0", "mit"]), (5, []), (5, []), (6, []), (7, []), (8, [])]
    assert find_license_notices(frame(spark, [])).collect() == []
