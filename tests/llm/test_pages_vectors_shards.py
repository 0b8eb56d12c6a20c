"""Archives, vector search, embedding groups, components and shard tables against plain versions of themselves."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm import components, embedding_dedup, hnsw, sharding, top_k, warc
from tallystar.llm.storage import open_folder
from tallystar.session import run_dir


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/ b\r\n", "same"), (2, None, "other é"), (3, "u", "same"), (4, "u", None), (5, "u", ""),
            (6, "u", "x" * 200_000), (None, "u", "same"), (7, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("print", F.lit(1))
    folders = [run_dir(spark, "test") for _ in range(2)]
    manifests = [warc.write_archives(p, f, shard_bytes=60_000, file_bytes=200)
                 for p, f in zip((pages, pages.repartition(5)), folders)]
    found = {r.page_id: r for r in warc.read_archives(manifests[0], folders[0]).collect()}
    last = {"same": 3, "": 5}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        other = last.get(html or "")
        other = None if other == page_id else other
        assert (r.payload_bytes, r.refers_to, r.record_type) == (len(data), other, "revisit" if other else "response")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload == (None if other else data)

    def files(manifest, folder):
        store, root = open_folder(folder)
        return {r.name: store.open_input_stream(f"{root}/{r.name}").read() for r in manifest.collect()}
    one, two = (files(m, f) for m, f in zip(manifests, folders))
    assert one == two and len(one) > 2  # the same bytes in the same files, however the input was partitioned
    all_ = warc.write_archives(pages, run_dir(spark, "test"), least_bytes=5)
    assert all_.agg(F.sum("records")).first()[0] == len(rows)
    assert warc.write_archives(pages.limit(0), run_dir(spark, "test")).count() == 0


def test_top_k_equals_full_sort(spark):
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(300, 8)), 1)
    x[100:160] = x[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (510, [None] * 8), (520, [float("nan")] * 8), (530, [1.0])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5),
                        lambda i: i % 10 == 0, k=5, query_block=11).collect()
    q = np.floor(np.float32(x).astype(float) * 256).astype(int)
    expected = set()
    for i in range(0, 300, 10):
        best = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:5]
        expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert top_k.top_k(few, lambda i: i == 0).count() == 2
    assert top_k.top_k(few.limit(0), lambda i: i == 0).count() == 0


def test_embedding_groups_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", 300)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([rng.normal(size=(300, 16)), centres.repeat(5, 0) + rng.normal(size=(200, 16)) * 0.05,
                        centres[:1] + rng.normal(size=(150, 16)) * 0.02, centres[:1].repeat(50, 0)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("inf")] * 16)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([label[row].min() for row in near])
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == label.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (900, 901, 902))
    assert len(found) == len(rows)


def test_graph_search_finds_near_neighbours():
    x = np.random.default_rng(8).normal(size=(3000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    graph = hnsw.build(x)
    found, _ = hnsw.search(graph, x[:400], 64)
    true = np.argsort(-(x[:400] @ x.T), axis=1)[:, :5]
    assert np.mean([len(set(f) & set(t)) / 5 for f, t in zip(found.tolist(), true.tolist())]) > 0.9


def test_audit_looks_for_neighbours_other_than_the_vector_itself():
    x = np.random.default_rng(8).normal(size=(3000, 16)).astype(np.float32)
    x[1::600] = x[::600] + 0.01  # five pairs
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = hnsw.build(x)
    hnsw.audit(graph, 0.99, 0.99)
    assert graph.beam >= hnsw.BUILD_BEAM
    graph = hnsw.Graph(x, [np.full((len(x), 2 * hnsw.LINKS), -1)])  # without links nothing can be reached
    hnsw.audit(graph, 0.99, 0.99)
    assert graph.beam == 0


def test_shard_that_fails_its_audit_is_compared_exactly(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "audit", lambda graph, least, recall: setattr(graph, "beam", 0))
    x = np.random.default_rng(9).normal(size=(60, 8))
    x[30:] = x[:30] + 0.001
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    unit = rows.select("id", F.transform("vector", lambda v: v / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, y: s + y * y))).alias("vector"))
    graph = bytes(embedding_dedup.shard_graphs(unit, 0.999, 0.99).first().graph)
    links = {(r.a, r.b) for r in embedding_dedup.shard_links(unit, graph, 0.999).collect()}
    assert {(i + 30, i) for i in range(30)} <= {(max(p), min(p)) for p in links}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shard_table_is_even_and_changes_little():
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    counts = Counter(table)
    assert len(counts) == 10 and max(counts.values()) - min(counts.values()) <= 1
    less = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, less) if a != 9)
    assert moved < 0.15 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad, 1009)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_rows_are_placed_by_key(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (2, "w")], "k long, slot string")
    found = sharding.place(rows, "k", ["a,b", "c"], 101).collect()
    assert len(found) == 4 and {r.shard for r in found} <= {"a,b", "c"}
    assert len({(r.slot, r.shard) for r in found if r.k == 1}) == 1
