"""Operators on documents against brute-force versions, round trips and held-out accuracy, over small rows made here."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from tallystar.llm import language_id, mixing, packing, secret_scan, simhash, token_files, tokens
from tallystar.session import run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, ids=None):
    rows = [(ids[i] if ids else i, t, "en", sources[i] if sources else "a", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return path, lambda text: [*plain.encode(text or "", add_special_tokens=False).ids, 2]


ODD_TEXTS = [None, "", " ", "a", "one two  three\n\nfour", "x\x01y z", "tab\there \r\n now", "<|endoftext|> no mark",
             "É é ÀÉ 漢字 かな", "word " * 9000, "same text", "same text"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_word_equals_encoding_whole_texts(name):
    import pyarrow as pa
    path, plain = tokenizer(name)
    found = tokens.TextEncoder(path, 2, cached_bytes=1200).encode(pa.array(ODD_TEXTS, pa.string()))
    assert [ids.tolist() for ids in found] == [plain(t) for t in ODD_TEXTS]


def test_packing_places_every_id_once(spark):
    path, plain = tokenizer("word_bpe_49k.json")
    docs = documents(spark, ODD_TEXTS).withColumn("sequence_id", F.lit("clash"))
    rows = packing.pack(docs, path, 2, capacity=64).collect()
    whole = {i: plain(t) for i, t in enumerate(ODD_TEXTS)}
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(whole[r.doc_id])
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in pieces.items()} == whole
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(docs.limit(0), path, 2).count() == 0


def test_pipeline_ends_with_the_token_ids(spark):
    _, plain = tokenizer("word_bpe_49k.json")
    rows = corpus_pipeline.pack_sequences(spark, documents(spark, ODD_TEXTS), "").collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.ids_crc32 == zlib.crc32(r.ids)
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: plain(t) for i, t in enumerate(ODD_TEXTS)}


def test_differencing_balances_and_adds_windows_when_one_overflows():
    sizes = [int(x) for x in np.random.default_rng(3).integers(1, 1000, 400)]
    packed = packing.pack_group(sizes, 1000)
    sums = [sum(sizes[i] for i in items) for items in packed]
    assert sorted(i for items in packed for i in items) == list(range(400))
    assert max(sums) <= 1000 and len(packed) <= 1.06 * sum(sizes) / 1000
    assert [len(p) for p in packing.pack_group([60, 60, 60], 100)] == [1, 1, 1]
    halves = packing.differencing([8, 7, 6, 5, 4], 2)
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in items) for items in halves) == [14, 16]


def test_token_files_give_back_all_and_single_documents(spark):
    path, plain = tokenizer("byte_bpe_50k.json")
    ids = [50 - i for i in range(len(ODD_TEXTS))]
    folder = run_dir(spark, "test")
    manifest = token_files.write_token_files(documents(spark, ODD_TEXTS, ids=ids), folder, path, 2, shard_bytes=9000)
    assert manifest.count() > 1
    rows = sorted(token_files.read_token_files(manifest, folder).collect())
    expected, start = [], 0
    for doc_id, text in sorted(zip(ids, ODD_TEXTS)):
        expected.append((doc_id, start, np.array(plain(text), "<u4").tobytes()))
        start += len(plain(text))
    assert [tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r)) for r in rows] == expected
    assert [r.doc_id for r in token_files.read_token_files(manifest, folder, {47}).collect()] == [47]


def test_damaged_token_file_is_noticed(tmp_path):
    with open(tmp_path / "t.zst", "wb") as f:
        writer = token_files.TokenFileWriter(f)
        writer.add(None, np.arange(5, dtype=np.uint32))
        writer.finish()
    with open(tmp_path / "t.zst", "rb") as f:
        assert [(d, s, i.tolist()) for d, s, i in token_files.read_token_file(f)] == [(None, 0, [0, 1, 2, 3, 4])]
    data = bytearray((tmp_path / "t.zst").read_bytes())
    data[-5 - 4 - 12 - 12 + 8] ^= 1  # the first frame's checksum
    (tmp_path / "bad.zst").write_bytes(data)
    with open(tmp_path / "bad.zst", "rb") as f, pytest.raises(ValueError):
        list(token_files.read_token_file(f))


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    h = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "One two", "one TWO", "ÄB c"]
    for _ in range(12):
        base = list(rng.choice(words, 300))
        for _ in range(rng.integers(1, 6)):
            copy = list(base)
            copy[rng.integers(300)] = "changed"
            texts.append(" ".join(copy))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if bin(prints[i] ^ prints[j]).count("1") <= 3) for i in range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts)
    kept = simhash.drop_near_duplicates(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_are_dropped_row_by_row(spark):
    own = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    rows = [(1, own[0]), (None, own[0]), (None, own[1]), (None, own[2]), (None, own[2]),
            (2, own[0]), (2, own[3]), (3, own[4]), (3, own[4])]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(own, [1, None, None, 2, 3]))
    assert kept.columns == docs.columns


def test_large_bucket_yields_a_spanning_tree_of_its_near_fingerprints():
    rng = np.random.default_rng(2)
    near = np.unique(np.uint64(1 << 40) ^ (np.uint64(1) << rng.integers(0, 30, 200).astype(np.uint64)))
    prints = np.concatenate([near, rng.integers(0, 1 << 63, 60, dtype=np.uint64)])
    a, b = simhash.bucket_links(np.zeros(len(prints), np.int64), prints, 3)
    assert len(a) == len(near) - 1 and max(a.max(), b.max()) < len(near)


def test_languages_are_told_apart_on_texts_not_learnt_from(spark):
    rng = np.random.default_rng(1)
    parts = {"xa": ["ka", "to", "mi", "ru", "sen"], "xb": ["bla", "sch", "ung", "ver", "ö"]}

    def text(lang):
        return " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(120) for lang in parts]
    train = spark.createDataFrame([*rows, (1, None, "xa"), (2, "ka", None), (3, "", "xb")], "doc_id long, text string, lang string")
    model = language_id.fit(train)
    tests = [(i, text(lang), lang) for i in range(20) for lang in parts]
    odd = [(100, None, "und"), (101, "", "und"), (102, "123 !?", "und"), (103, "漢字 " * 200, "?")]
    found = language_id.identify(spark.createDataFrame([*tests, *odd], "doc_id long, text string, want string"), model, ["doc_id", "want"]).collect()
    assert all(r.lang_pred == r.want and r.accepted for r in found if r.want.startswith("x"))
    assert all(r.lang_pred == "und" and r.score == 0 and not r.accepted for r in found if r.want == "und")
    assert [r.accepted for r in found if r.want == "?"] == [False] and all(0 <= r.score <= 1 for r in found)
    kept = language_id.keep_identified(train.union(spark.createDataFrame([(103, "漢字 " * 200, None)], train.schema)))
    assert kept.count() == len(rows) + 1 and kept.columns == train.columns
    assert not language_id.fit(train.limit(0)).models


def test_each_language_has_its_own_limit():
    import pandas as pd
    usual, others = {"common": 2.0, "rare": 5.0}, {"common": 9.0, "rare": 9.0}
    rng = np.random.default_rng(6)
    rows = [(lang, 400, [(usual if lang == name else others)[name] + rng.normal(0, 0.05) for name in usual])
            for lang, n in (("common", 5000), ("rare", 2)) for _ in range(n)]
    model = language_id.LanguageModel({"common": [], "rare": [], "unseen": []})
    checked = pd.DataFrame([(lang, letters, [*bits, 12.0]) for lang, letters, bits in rows], columns=["lang", "letters", "bits"])
    language_id.calibrate(model, checked, 0.0005)
    assert np.allclose(model.usual, [2, 5, 5], atol=0.1) and np.allclose(model.excess, 30)


# made-up credentials for the test
SECRET_TEXTS = [
    None, "", "no secret here", 'é token = "0123456789abcdef0123456789abcdef" end', "password=abc password=abcdef7 Secret : 'Zz9+/_.=-q'",
    "secret=token: abcdefgh", "AKIA" + "Q7" * 8 + " AKIASHORT", "f" * 23 + " " + "e" * 24 + "g", "api_key=" + "k9" * 12, "API-KEY=" + "k9" * 12,
    "x " * 700 + "token=abcdef1 " * 600, "token=abc\ntoken=abcdef"]


def brute_base(text):
    found = []
    for m in re.finditer(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text or ""):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
    return sorted(found)


def test_secret_spans_equal_python_matches(spark):
    found = {r.doc_id: [tuple(s) for s in r.base] for r in secret_scan.scan(documents(spark, SECRET_TEXTS)).collect()}
    assert found == {i: brute_base(t) for i, t in enumerate(SECRET_TEXTS)}
    assert secret_scan.scan(documents(spark, [])).count() == 0


def test_widely_shared_credentials_are_examples(spark):
    # made-up credentials for the test
    own, shared = "q1w2e3r4t5y6u7i8o9p0", "exampleexample0000exampleexample"
    texts = [f"key {own} and {shared}."] + [f"see {shared}"] * 6
    docs = documents(spark, texts, sources=[None, *"abcdef"])
    live = {r.doc_id: [(s.start, s.end) for s in r.live] for r in secret_scan.scan(docs).collect()}
    assert live == {0: [(4, 24)], **{i: [] for i in range(1, 7)}}
    masked = {r.doc_id: r for r in secret_scan.mask_live_secrets(docs).collect()}
    assert masked[0].text == f"key [secret] and {shared}." and masked[0].n_chars == len(masked[0].text)
    assert [masked[i].text for i in range(1, 7)] == texts[1:]


def test_named_values_of_few_owners_are_masked(spark):
    # made-up credentials for the test
    texts = ["é😀 password: hunter22. Then token = correcthorsebattery", "AKIA" + "Q" * 16 + " or " + "f" * 24,
             'x secret="a1b2c3d4e5f6a7b8c9d0.e1f2==" y', *["password: changeme."] * 4]
    masked = secret_scan.mask_live_secrets(documents(spark, texts, sources=[*"aaabcde"])).collect()
    assert [r.text for r in sorted(masked, key=lambda r: r.doc_id)] == [
        "é😀 password: [secret]. Then token = [secret]", "[secret] or [secret]", 'x secret="[secret]" y', *texts[3:]]


def test_examples_of_one_source_and_paths_are_not_live(spark):
    # made-up credentials for the test
    own, copied = "q1w2e3r4t5y6u7i8o9p0", "exampleexample0000exampleexample"
    paths = "https://example.org/blog/2021/summer-news and img/IMG2021_640x480-NewsLetter"
    docs = documents(spark, [f"{own} {copied}", *[f"see {copied}"] * 30, paths])
    live = {r.doc_id: [(s.start, s.end) for s in r.live] for r in secret_scan.scan(docs).collect()}
    assert live == {0: [(0, 20)], **{i: [] for i in range(1, 32)}}


def brute_targets(sizes, weights, share, epochs):
    held, total = {}, share * sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        rest = total - sum(held.values())
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: epochs * sizes[s] for s, x in shares.items() if x > epochs * sizes[s]}
        if not above:
            return held | shares
        held |= above


def test_mix_meets_capped_targets(spark):
    rng = np.random.default_rng(4)
    sources = [None if s == "n" else s for s in rng.choice(list("aaaaaaabcdn"), 400)]
    texts = [None if i == 7 else "w\t" * int(n) for i, n in enumerate(rng.integers(0, 60, 400))]
    docs = documents(spark, texts, sources=sources).withColumn("size", F.lit("clash"))
    weights = mixing.cycled_weights(docs)
    names = [*"abcd", None]
    assert dict(map(tuple, weights.collect())) == dict(zip(names, (3, 1, 2, 3, 1)))
    rows = mixing.mix(docs, weights).collect()
    sizes = {s: sum((t or "").count("w") for t, x in zip(texts, sources) if x == s) for s in names}
    targets = brute_targets(sizes, dict(zip(names, (3, 1, 2, 3, 1))), 1.5, 2)
    taken = dict.fromkeys(names, 0)
    for r in rows:
        assert r.size == (r.row.text or "").count("w") and r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(targets[r.row.source]) and 0 <= r.taken <= 2 * r.size and r.row.size == "clash"
        taken[r.row.source] += r.taken
    assert len(rows) == 400 and all(abs(taken[s] - targets[s]) <= 2 for s in names)
    again = mixing.mix(docs.repartition(7), weights).collect()
    assert sorted((r.row.doc_id, r.taken) for r in again) == sorted((r.row.doc_id, r.taken) for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
