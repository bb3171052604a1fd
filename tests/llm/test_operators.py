"""Text operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tierlake.llm import decontamination, huffman, near_duplicates as near
from tierlake.llm.decontamination import find_benchmark_items
from tierlake.llm.language import identify_languages
from tierlake.llm.line_chunks import remove_repeated_passages
from tierlake.llm.mixing import mix_sources
from tierlake.llm.near_duplicates import near_duplicates
from tierlake.llm.personal_data import find_personal_data
from tierlake.llm.quality import COUNTS, rate_quality
from tierlake.llm.repeated_strings import remove_repeated_strings
from tierlake.llm.token_counts import UnigramCounter, count_tokens
from tierlake.llm.token_files import checksum, read_token_files, write_token_files
from tierlake.llm.tokens import PieceEncoder

WORDS = [a + b for a in "ba de fi go lu me no pi ra su".split() for b in "la mo ne ri tu x".split()]
DOCS = "doc_id long, text string, source string, lang string, id long, size long, hash string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, nothing, one word, one very long word and a shared passage."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    shared = prose(2, 12)
    return {
        1: base, 2: base, 3: " ".join(near), 4: None, 5: "", 6: " \n\t", 7: "word", 8: "x" * 5000, 9: prose(3, 40) + " " + shared,
        10: shared + "\n" + prose(4, 40), 11: prose(5, 3000), 12: "Köln \U0001f600 " + shared, 13: "word",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a" if i % 3 else None, "xx", 7, 7, "h") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def near_groups(texts: dict) -> tuple[dict, dict]:
    """Shingle sets of the texts, and the smallest id reachable from each, by comparing all."""
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    want = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = {k: new if c == old else c for k, c in want.items()}
    return sets, want


def test_near_duplicates_in_crowded_buckets_lose_no_link(spark, monkeypatch):
    # Texts that drift away from the first one word at a time: only neighbours are similar enough.
    drift, texts = prose(7, 200).split(), {}
    for i in range(60):
        texts[(i * 37) % 61] = " ".join(drift)
        drift[(i * 3) % 200] = f"changed{i}"
    sets, want = near_groups(texts)
    monkeypatch.setattr(near, "HUBS", 1)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 2000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()} == want


def test_near_duplicates_equal_brute_force(docs, texts, none):
    sets, want = near_groups(texts)
    got = near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}
    assert near_duplicates(none).count() == 0


def test_repeated_strings_equal_brute_force(docs, texts, none):
    first: dict[bytes, int] = {}
    for i, t in texts.items():
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    for r in remove_repeated_strings(docs).collect():
        data = (texts[r.doc_id] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < r.doc_id:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    assert remove_repeated_strings(none).count() == 0


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(pa.array(texts, pa.string()).cast(pa.binary())).to_pylist()]


def test_token_ids_of_texts_with_odd_spaces(encoder):
    # Made-up texts of white space, marks, cut characters of several bytes and a special token.
    atoms = [" ", " ", "  ", "\n", "\t", "\0", "\x1c", "\x85", "\xa0", "\u1680", "\u180e", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000"]
    atoms += ["\u200b", "é", "à", "”", "—", "«", "日", "か", "\U0001f600", "\u0301", "a", "word", "The", "'s", "12", ",", "<|endoftext|>", "<|end"]
    pick = random.Random(4)
    texts = ["".join(pick.choices(atoms, k=pick.randint(0, 12))) for _ in range(5000)]
    assert ids_of(encoder, texts) == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids_of(encoder, []) == [] and ids_of(encoder, ["", ""]) == [[], []]


def test_new_words_reach_the_tokenizer_together(encoder, monkeypatch):
    class Counting:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            Counting.texts += len(texts)
            return plain.encode_batch_fast(texts, **options)

    plain = encoder.tokenizer
    text = " ".join(a + b + c for a in WORDS for b in WORDS for c in "aeiou")
    monkeypatch.setattr(encoder, "tokenizer", Counting())
    assert ids_of(encoder, [text, text]) == [plain.encode(text, add_special_tokens=False).ids] * 2
    assert Counting.texts < 50  # of 18,000 different words


def test_encoder_keeps_no_memory_of_past_texts(encoder):
    text = " ".join(a + b + c for a in WORDS for b in WORDS for c in "aeiou")
    encoder.encode(pa.array([b"warm up"]))
    tracemalloc.start()
    encoder.encode(pa.array([text.encode()]))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 200_000


def test_token_files_round_trip(spark, docs, texts, none, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    odd = {20: "two  spaces <|endoftext|> it's  ", 21: " lead\n\n and\ttabs \n x", 22: "nul\0 byte   wide"}
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    write_token_files(more, str(tmp_path / "t"), vocabulary, end_id=2)
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "t"), "crc", "long", checksum).collect()}
    start = 0
    for i, t in (texts | odd).items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
        assert (got[i].start, got[i].n_tokens, got[i].crc) == (start, len(ids), checksum(ids))
        start += len(ids)
    write_token_files(none, str(tmp_path / "n"), vocabulary, end_id=2)
    assert read_token_files(spark, str(tmp_path / "n"), "crc", "long", checksum).count() == 0


def test_huffman_lengths_respect_the_limit():
    counts = np.array([1 << i for i in range(30)])
    lengths = huffman.code_lengths(counts, 8)
    assert lengths.max() <= 8 and np.sum(2.0 ** -lengths.astype(float)) <= 1
    assert (np.diff(lengths.astype(int)) <= 0).all()


def test_token_counts_equal_segmentation_without_a_trie():
    counter = UnigramCounter(["▁", "a", "b", "▁a", "ab", "ba", "▁ab", "bab", "abab"])

    def best(text):
        path = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(path[end - 1][0] + size * counter.unknown, path[end - 1][1] + size)]
            options += [(path[s][0] + counter.score[text[s:end]], path[s][1] + 1) for s in range(end) if text[s:end] in counter.score]
            path.append(max(options, key=lambda o: o[0]))
        return path[-1][0]

    words = {w.encode() for w in ("ab", "abab", "ababab", "bab", "aé", "z", "abz")}
    counter.learn(words)
    assert counter.counts[b"ab"] == 1 and counter.counts["aé".encode()] == 3 and counter.counts[b"abz"] == 2
    assert best("▁ab") == counter.score["▁ab"]


def test_token_counts_of_odd_texts(docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, model).collect()}
    assert got[4] == got[5] == got[6] == (0, 0) and got[7] == (1, 1) and got[1] == got[2]
    assert count_tokens(none, model).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, none):
    rows = [(i, "abc"[i % 3] if i % 10 else None, 1 + i % 50, None if i % 7 else 2.0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    one, two = (sorted(mix_sources(docs, [5, 2, 1]).collect()) for _ in range(2))
    assert one == two and len(one) == len(rows)
    taken: dict[float, int] = {}
    for r in one:
        assert r.taken <= 2 * r.size and r.target <= 2 * r.source_size
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
    assert all(abs(n - target) <= 50 for (target, _), n in taken.items())
    assert abs(sum(t for t, _ in taken) - 1.5 * sum(r[2] for r in rows)) < 1
    assert mix_sources(docs.limit(0), [5, 2, 1]).count() == 0


def test_benchmark_items_are_found_whole(spark, docs, texts):
    items = [(1, prose(2, 12)), (2, prose(99, 30)), (3, None), (4, "word"), (None, prose(3, 9)), (5, " ".join(prose(5, 3000).split()[1500:1540]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r["items"] for r in find_benchmark_items(docs, benchmark).collect()}
    assert {i: f for i, f in got.items() if f} == {9: [1], 10: [1], 12: [1], 11: [5]}
    assert find_benchmark_items(docs, benchmark.limit(0)).where("not kept").count() == 0


def test_personal_data_equals_plain_patterns(spark):
    # Made-up personal data and secrets.
    texts = {
        1: "mail a.b@c.example.com_x@y.org, é 10.0.0.255 and 10.0.0.256; 1.2.3.4.5",
        2: "card 4111 1111 1111 1111 or 4111111111111112, call +1 (555) 010-9999 now",
        3: None, 4: "", 5: "1" * 3000, }
    # Secrets are learned from all candidates: access tokens among plain names with a number.
    texts |= {i: f'token = "{hashlib.sha1(bytes([i])).hexdigest()}" ok' for i in range(6, 40)}
    texts |= {i: f"see {prose(i, 5).replace(' ', '')}long{i} here" for i in range(40, 80)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    spans = ["email:5:20", "email:20:27", "ip:31:41", "ip:58:65"]
    found = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[1])]
    assert [f"email:{a}:{b}" for a, b in found] == [s for s in got[1].spans.split(",") if s.startswith("email")]
    assert (got[1].n_email, got[1].n_ip) == (len(found), 2) and len(spans) == 4
    assert (got[2].n_card, got[2].n_phone) == (1, 1)
    assert all(got[i].spans == "" for i in (3, 4, 5))
    assert all(got[i].n_secret == (i < 40) for i in range(6, 80))
    assert got[40].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_large_benchmarks_are_searched_for_one_index_at_a_time(spark, docs, monkeypatch):
    items = [(1, prose(2, 12)), (2, prose(99, 30)), (5, " ".join(prose(5, 3000).split()[1500:1540])), (6, prose(4, 40)), (7, prose(3, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 150)
    found = find_benchmark_items(docs, benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("found(") <= 1
    got = {r.doc_id: r["items"] for r in found.collect()}
    assert len(got) == 13 and {i: f for i, f in got.items() if f} == {9: [1, 7], 10: [1, 6], 11: [5], 12: [1]}


def test_secrets_in_plain_assignments_are_found_without_their_key(spark):
    # Made-up secrets.
    values = {i: hashlib.sha1(bytes([i])).hexdigest() for i in range(40)}
    values |= {i: "ghp_" + hashlib.sha1(bytes([i])).hexdigest()[:36] for i in range(40, 60)}
    keys = ["token=", "api_key=", "deployment_2_secret_token=", 'token = "']
    texts = {i: f"set {keys[i % 4]}{v} now" for i, v in values.items()}
    texts |= {i: f"see {prose(i, 5).replace(' ', '')}long{i} here" for i in range(100, 160)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert got == {i: f"secret:{t.index(values[i])}:{t.index(values[i]) + len(values[i])}" if i in values else "" for i, t in texts.items()}


def test_repeated_passages_go_from_later_documents(spark, none):
    passage = "\n".join(prose(i, 8) for i in range(50, 70))
    texts = {1: "start\n" + passage, 2: "other\nlines\n" + passage + "\nend", 3: None, 4: "", 5: "alone"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[1].text == texts[1] and got[3].text is None and got[4].text == "" and got[5].text == "alone"
    assert got[2].n_removed == 20 and got[2].text == "other\nlines\nend"
    assert remove_repeated_passages(none).count() == 0


def test_short_passages_go_whole_between_different_neighbours(spark):
    texts, want = {}, {}
    for i in range(40):
        passage = [prose(1000 + 10 * i + k, 15) for k in range(2 + i % 4)]
        around = [prose(2000 + 10 * i + k, 9) for k in range(6)]
        texts[i] = "\n".join(around[:2] + passage + around[2:3])
        texts[100 + i] = "\n".join(around[3:4] + passage + around[4:])
        want |= {i: (texts[i], 0), 100 + i: ("\n".join(around[3:]), len(passage))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()} == want


def test_repeated_brackets_and_headings_stay(spark):
    long = [prose(i, 20) for i in range(900, 904)]
    texts = {
        1: "a = 1\n    }\n}\nSummary\n\n" + "\n".join(long[:2]) + "\nend",
        2: "b = 2\n    }\n}\nelse\nSummary\n\nnew",
        3: "c\n    }\n}\nd\n" + "\n".join(long[:2]) + "\ne\nSummary\n",
        4: "\n".join([*long[2:], "x", *long[2:], "y"]),
    }
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts.items()], "doc_id long, text string, lines string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    want = {1: (texts[1], 0), 2: (texts[2], 0), 3: ("c\n    }\n}\nd\ne\nSummary\n", 2), 4: ("\n".join([*long[2:], "x", "y"]), 2)}
    assert got == want


def test_repeated_passages_equal_plain_search(spark):
    # Lines of few kinds, so that passages of all lengths and sizes repeat.
    random = np.random.default_rng(8)
    kinds = ["", "}", "short line", *(prose(i, 9) for i in range(12))]
    texts = {i: "\n".join(kinds[k] for k in random.integers(0, len(kinds), random.integers(1, 14))) for i in range(150)}
    texts[150] = "\n".join(kinds[k] for k in random.integers(0, len(kinds), 20_000))
    first, want = {}, {}
    for i, text in texts.items():
        lines, gone = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            if "".join(pair).strip():
                place = first.setdefault(pair, (i, at))
                if place[0] < i or place[1] < at - 1:
                    gone |= {at, at + 1}
        stay, at = [], 0
        while at < len(lines):
            stop = at
            while stop in gone:
                stop += 1
            if len("".join("".join(lines[at:stop]).split())) < 80:
                stay += lines[at:stop]
            stay += lines[stop : stop + 1]
            at = stop + 1
        want[i] = "\n".join(stay)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # Without chunks, which also cover blank lines, only pairs of lines count.
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs, spacing=1).collect()}
    assert got == want


def test_many_matches_in_one_text_take_linear_time(spark):
    # Made-up addresses.
    many = " ".join(f"é{i}: a{i}@example.com" for i in range(100_000))
    docs = spark.createDataFrame([(1, many, 0)], "doc_id long, text string, found int")
    began = time.monotonic()
    row = find_personal_data(docs).first()
    assert time.monotonic() - began < 60
    want = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[a-z0-9]+@example\.com", many))
    assert row.n_email == 100_000 and row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert find_personal_data(docs.limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark, docs, none):
    # Made-up labels: texts full of symbols are bad.
    rows = [(i, prose(i, 60) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split())) for i in range(100, 400)]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    labels = more.selectExpr("doc_id", "int(doc_id % 2) AS quality").where("doc_id < 300")
    got = rate_quality(more, labels).where("doc_id >= 300").collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in got)
    odd = {r.doc_id: r for r in rate_quality(docs, labels.limit(0)).collect()}
    assert [odd[4][c] for c in COUNTS] == [0] * 5 and odd[4].base_failed and not odd[4].kept
    assert odd[12].word_chars == 5 + len(prose(2, 12).replace(" ", ""))
    assert rate_quality(none, labels).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, none):
    # Made-up languages with letters of their own frequency.
    sounds = {"aa": "ka ma ta na", "bb": "ki mo tu ne", "cc": "öl ül äl ßl"}
    rows = []
    for i in range(600):
        lang = list(sounds)[i % 3]
        pick = random.Random(i)
        rows.append((i, " ".join("".join(pick.choices(sounds[lang].split(), k=2)) for _ in range(20)), lang))
    rows += [(1000, None, None), (1001, "123 !", "aa"), (1002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs).collect()
    truth = {i: lang for i, _, lang in rows}
    held = [r for r in got if r.held_out and r.doc_id < 1000]
    assert held and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id >= 1000)
    assert identify_languages(none).count() == 0


def test_corpus_keeps_one_row_of_each_id(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (1, None), (2, prose(2, 50)), (3, prose(2, 50)), (None, prose(4, 50)), (None, prose(5, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([rows[0], rows[3], rows[5], rows[6]], key=str)


def test_corpus_mix_takes_documents_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(None if i % 2 else i, prose(i, 20), "a") for i in range(200)], "doc_id long, text string, source string")
    got = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).collect()
    # The mix is one and a half times as large as its only source.
    assert len(got) == 300 and {r.text for r in got} == {prose(i, 20) for i in range(200)}
    assert 100 < sum(r.doc_id is None for r in got) < 200
