"""Near-duplicate embeddings by cosine, found through one navigable graph per shard."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.components import components, smallest_labels
from tallystar.llm.hnsw import Graph, audit, build, search
from tallystar.llm.storage import materialise
from tallystar.llm.vectors import matrix, usable_vectors

SHARD_ROWS = 65_536
BLOCK_ROWS = 2_048
SCAN_ROWS = 128
ROUNDING = 1e-4  # what single precision may lose on a cosine


def shard_graphs(vectors: DataFrame, least: float, recall: float) -> DataFrame:
    """``(shard, graph)``: for each shard of about ``SHARD_ROWS`` vectors its pickled ids, unit vectors and audited graph."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        exact = np.stack(pdf["vector"])
        graph = build(exact.astype(np.float32))
        audit(graph, least, recall)
        layers = [layer.astype(np.int32) for layer in graph.layers]
        return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "graph": [pickle.dumps(
            (pdf["id"].to_numpy(), exact, layers, graph.beam))]})

    shards = -(-vectors.count() // SHARD_ROWS) or 1
    place = F.xxhash64(F.lit("shard"), "id")
    return vectors.select("id", "vector", place.alias("place"), F.pmod(place, F.lit(shards)).alias("shard")).groupBy(
        "shard").applyInPandas(fit, "shard long, graph binary")


def spanning_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that connect the same ids as ``a[i]``-``b[i]`` do, at most one per id."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = smallest_labels(place[:len(a)], place[len(a):], len(nodes))
    other = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(nodes[root[other]])], ["a", "b"])


def shard_links(vectors: DataFrame, graph: bytes, least: float) -> DataFrame:
    """Links between all ``vectors`` and those of one shard, as ``(a, b)``.

    Every vector searches the shard's graph. What it finds is verified in double
    precision. A beam that holds nothing but near duplicates may not be wide
    enough; such a vector is compared with the whole shard instead, as are all
    if the shard's graph failed its audit.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def link(batches):
        ids, exact, layers, beam = pickle.loads(shared.value)
        index = Graph(exact.astype(np.float32), layers, beam)
        for batch in batches:
            own, queries = batch["id"].to_numpy(), matrix(batch["vector"])
            found, sims = search(index, queries.astype(np.float32), beam or 1)
            full = np.ones(len(own), bool) if not beam else (sims >= least - ROUNDING).all(axis=1) & (beam < len(ids))
            q, place = np.nonzero((sims >= least - ROUNDING) & ~full[:, None])
            v = found[q, place]
            true = np.einsum("ij,ij->i", queries[q], exact[v]) >= least
            yield spanning_links(own[q[true]], ids[v[true]])
            full = np.flatnonzero(full)
            for at in range(0, len(full), SCAN_ROWS):
                part = full[at:at + SCAN_ROWS]
                q, v = np.nonzero(queries[part] @ exact.T >= least)
                yield spanning_links(own[part[q]], ids[v])

    return vectors.select("id", "vector").mapInArrow(link, "a long, b long")


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``(id, n)``: how many rows lie within ``least`` cosine of each of ``members(id, component, copies, vector)``.

    All links of a vector lie in its component, so only members of one are
    compared. Small components share a task; a large one is cut into blocks
    and each pair of blocks is a task of its own that returns counts.
    """
    sizes = members.groupBy("component").count()
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    units = -(-members.count() // BLOCK_ROWS) or 1
    placed = members.join(sizes, "component").withColumns({
        "large": blocks > 1, "own": F.pmod(F.xxhash64("id"), blocks), "other": F.explode(F.sequence(F.lit(0), blocks - 1)),
        "unit": F.when(blocks > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(units)))})
    def side(i: str, j: str, value: str) -> DataFrame:
        names = {"large": "large", "unit": "unit", i: "i", j: "j", "component": "component", value: value, "vector": "vector"}
        return placed.select(*(F.col(old).alias(new) for old, new in names.items()))

    left, right = side("own", "other", "id"), side("other", "own", "copies")

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found, others = [], dict(list(right.groupby("component")))
        for component, rows in left.groupby("component"):
            if component in others:
                near = np.stack(rows["vector"]) @ np.stack(others[component]["vector"]).T >= least
                found.append(pd.DataFrame({"id": rows["id"], "n": near @ others[component]["copies"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "n": []})

    keys = ["large", "unit", "i", "j"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n"))


def near_duplicate_vectors(rows: DataFrame, least: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Links and group of every row of ``rows(vec_id, embedding)`` at a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links`` (other rows within ``least``),
    ``component_id`` (the smallest ``vec_id`` that links lead to) and ``kept``
    (whether it is that one). Equal vectors are compared once, however many rows
    hold them. Vectors that are null, zero, of another length than most, or hold
    null or non-finite components link with nothing and stand alone, as do rows
    without a ``vec_id``. Graph searches find nearly all links between groups
    (each graph's beam is widened until an audit finds a share of ``recall``);
    links within a group are then counted exactly.

    One shard's graph at a time is broadcast; its size is bounded by
    ``SHARD_ROWS``.
    """
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, p: s + p)

    usable = usable_vectors(rows, "vec_id", "embedding").withColumn("length", F.sqrt(dot("vector", "vector"))).where(
        "length > 0 and length < double('infinity')")
    unit = materialise(usable.select("id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")), "vectors")
    vectors = materialise(unit.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    graphs = materialise(shard_graphs(vectors, least, recall), "graphs")
    links = None
    for shard in [r.shard for r in graphs.select("shard").collect()]:
        graph = bytes(graphs.where(F.col("shard") == shard).first().graph)
        found = materialise(shard_links(vectors, graph, least), "links")
        links = found if links is None else links.union(found)
    groups = vectors.withColumns({"component": F.col("id")})
    if links is not None:
        found = components(links)
        members = materialise(vectors.join(found, F.col("id") == F.col("node")).drop("node"), "members")
        counted = count_links(members, least).withColumnRenamed("id", "counted")
        members = members.join(counted, F.col("id") == F.col("counted")).select("vector", "id", "component", "n")
        single = vectors.join(members.select("id"), "id", "left_anti").select(
            "vector", "id", F.col("id").alias("component"), F.col("copies").alias("n"))
        groups = members.union(single)
    linked = unit.join(groups.select("vector", "component", "n"), "vector").select("id", "component", "n")
    alone = rows.select("vec_id").join(unit.select(F.col("id").alias("vec_id")), "vec_id", "left_anti")
    return linked.select(F.col("id").alias("vec_id"), (F.col("n") - 1).alias("n_links"), F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept")).union(
        alone.select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding at a cosine of 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
