"""Merge replay, token alignment and phrase mining against plain versions, on invented rows and on the odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tallystar.llm import alignment, byte_pairs, phrases
from tallystar.llm.pair_hash import PairHash

PARTS = [*"aabbc  \n\t'st!1é—’", "the", "ing", "  ", "\r\n", "中", "😀", "\x1c", "\x85", "\xa0", "<|endoftext|>", "<s>"]
ODD_TEXTS = [None, "", " ", "\n", "a" * 3000, " " * 3000, "aaa aaaa", "same", "same", "down▁line", "nul\x00l"]


def invented_texts(n: int) -> list[str | None]:
    """Random strings of letters, blanks and marks, made up for these tests."""
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 50))) for _ in range(n)] + ODD_TEXTS


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows_of(spark, texts, lang=None):
    rows = [(i, t, lang, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string")


@pytest.fixture(scope="module")
def plain_encoding():
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, special_tokens={},
                             mergeable_ranks=byte_pairs.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))


def test_merge_replay_equals_encoding_text_by_text(plain_encoding):
    texts = invented_texts(3000)
    replay = byte_pairs.MergeReplay(byte_pairs.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    found = replay.encode(pa.array(texts))
    for text, start, stop in zip(texts, found.starts[:-1], found.starts[1:]):
        ids = found.values[start:stop]
        assert ids.tolist() == plain_encoding.encode_ordinary(text or "")
        assert replay.decode(ids) == (text or "").encode()


def test_encoded_texts_decode_to_themselves(spark):
    path, texts = vocabulary("byte_bpe_50k.tiktoken"), invented_texts(50)
    encoded = byte_pairs.encode_texts(rows_of(spark, texts), path)
    assert {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.encode_texts(rows_of(spark, texts).limit(0), path).count() == 0


def test_digests_of_byte_level_ids(spark, data_root, plain_encoding):
    table = pq.read_table(os.path.join(data_root, "odd", "documents.parquet"), columns=["doc_id", "text"])
    want = Counter()
    for doc_id, text in zip(*(table[c].to_pylist() for c in ("doc_id", "text"))):
        ids = np.array(plain_encoding.encode_ordinary(text or ""), "<u4")
        want[doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_pairs.document_round_trips(spark, os.path.join(data_root, "odd")).collect())) == want


def test_a_perfect_hash_numbers_keys_and_knows_no_others():
    keys = np.random.default_rng(3).choice(1 << 40, 20_000, replace=False)
    found = PairHash(keys).find(np.concatenate([keys, keys + (1 << 41)]))
    assert sorted(found[:len(keys)]) == list(range(len(keys))) and (found[len(keys):] == -1).all()
    assert PairHash(keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def plain_alignment(texts):
    """For each text its tokens of both sides and its groups, or None, found one token at a time."""
    tools = alignment.aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    for text in texts:
        sides = [tools.first.tokenizer.encode(f" {text}", add_special_tokens=False).ids, tools.second.model.encode(text)] if text else []
        tokens = [[side.tokens[i] for i in ids] for side, ids in zip((tools.first, tools.second), sides)]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            yield None
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in tokens]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [bisect_right(at, end) for at in ends]
            groups.append([ids[i:j] for ids, i, j in zip(sides, start, stop)])
            start = stop
        yield len(sides[0]), len(sides[1]), groups


def expected_alignments(texts):
    aligned = list(plain_alignment(texts))
    counts = Counter((a[-1], b[-1]) for one in aligned if one for a, b in one[2])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for one in aligned:
        if one is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        links = [(a[-1], b[-1]) for a, b in one[2]]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in one[2])
        yield (one[0], one[1], len(links), len(links), sum(counts[p] == best[p[1]] for p in links),
               sum(counts[p] for p in links), text)


def test_aligned_tokens_and_their_counts(spark):
    texts = invented_texts(400)
    found = alignment.align_tokens(rows_of(spark, texts).repartition(20), vocabulary("byte_bpe_50k.json"),
                                   vocabulary("piece_bpe_32k.model"))
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(expected_alignments(texts))]


def test_alignment_of_an_empty_table(spark):
    none = rows_of(spark, ["a"]).limit(0)
    assert alignment.align_tokens(none, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


def test_alignments_of_the_odd_documents(spark, data_root):
    table = pq.read_table(os.path.join(data_root, "odd", "documents.parquet"), columns=["doc_id", "text"])
    want = Counter((doc_id, *row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest()) for doc_id, row in zip(
        table["doc_id"].to_pylist(), expected_alignments(table["text"].to_pylist())))
    assert Counter(map(tuple, alignment.document_alignments(spark, os.path.join(data_root, "odd")).collect())) == want


def plain_collocations(rows, least, contained=80, most=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in range(1, 5):
                counts[lang].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    around[phrase[i:i + size]] = max(around[phrase[i:i + size]], a)
        scored = []
        for phrase, a in candidates.items():
            if not around[phrase] or 100 * around[phrase] < contained * a:
                score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("budget", [400_000, 40])
def test_collocations_equal_plain_counts(spark, budget):
    pick = random.Random(8)  # invented word salad in which some words follow each other often
    texts = [" ".join(pick.choice(["new York", "new York city hall", "a b", "É", "b", "a", "hall.", "city\tnew", "x,y"])
                      for _ in range(60)) for _ in range(40)] + [None, "", "...", "lone", "a " * 500]
    rows = [(lang, t) for t in texts for lang in ("en", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    found = sorted(map(tuple, phrases.collocations(docs, least=5, budget=budget).collect()))
    assert found == sorted(plain_collocations(rows, 5)) and len(found) > 20


def test_no_texts_hold_no_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, "")], "lang string, text string")
    assert phrases.collocations(docs).count() == 0 and phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_of_the_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(path, "documents.parquet"), columns=["lang", "text"])
    found = phrases.document_phrases(spark, path)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(zip(*(table[c].to_pylist() for c in ("lang", "text"))), 30))
