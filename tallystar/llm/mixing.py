"""Mixing document sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.storage import materialise
from tallystar.operators.numbering import with_row_number

WORDS = r"[^\x20\x09-\x0D]+"
PLACE_BITS, BUCKET_BITS = 48, 12


def fill(sources: DataFrame, total: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``: shares of ``total`` in proportion to the weights.

    A source whose share exceeds ``most_epochs`` times its size is held there
    and the others share the rest by weight, until none is above its limit. Only
    the level that all free sources share reaches the driver. If all sources
    together can't give ``total``, each ends at its limit.
    """
    limit = F.col("source_size") * float(most_epochs)
    level = 0.0
    while True:
        above = F.col("weight") * level > limit
        held, free = sources.agg(F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
                                 F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)).cast("double")).first()
        new = (total - held) / free if free else float("inf")
        if new <= level or not free:
            break
        level = new
    return sources.withColumn("target", F.least(F.col("weight") * level, limit) if free else limit)


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Say how many words of each row of ``docs(doc_id, text, source)`` a mix takes.

    Returns ``row`` (the row as it came, whatever its columns are called),
    ``size`` (its words), ``source_size``, ``target`` (its source's words in the
    mix) and ``taken``. ``weights(source, weight)`` has one row per source, a
    null one included; sources without a weight are left out of the mix. The mix
    has ``share`` times all words, and no source is repeated more than
    ``most_epochs`` times.

    Every document is taken whole as often as its source's target allows. What
    is missing then comes from documents in the order of a seeded hash of
    ``doc_id``; the last of them is taken in part, so each source meets its
    target to a few words. Rows that share a ``doc_id`` are taken alike. Texts
    that are null or have no words have size 0 and nothing to take, and a source
    of such texts alone has target 0.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id")), F.lit(1 << PLACE_BITS))
    size = F.coalesce(F.regexp_count(F.col("row.text"), F.lit(WORDS)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row")).withColumns(
        {"size": size, "place": place, "origin": F.col("row.source")})
    sizes = materialise(rows.groupBy("origin", F.shiftright("place", PLACE_BITS - BUCKET_BITS).alias("bucket")).agg(
        F.sum("size").alias("size")), "mix")
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    totals = materialise(totals.join(weights, totals.origin.eqNullSafe(weights.source)).select(
        "origin", "source_size", "weight"), "mix")
    total = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    rate = F.floor(F.try_divide("target", "source_size"))
    targets = fill(totals, total, most_epochs).withColumn("epochs", F.coalesce(rate, F.lit(0))).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    # the bucket of the hash order in which a source's rest runs out, and the words of the buckets before it
    running = Window.partitionBy("origin").orderBy("bucket")
    before = F.coalesce(F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sizes.withColumn("before", before).join(
        targets.select(F.col("origin").alias("o"), "rest"), F.expr("origin <=> o")).where(
        "before < rest and before + size >= rest").select(F.col("origin").alias("o"), F.col("bucket").alias("last"), "before")
    targets = materialise(targets.join(last, F.expr("origin <=> o"), "left").select(
        F.col("origin").alias("o"), "source_size", "target", "epochs", "rest",
        F.coalesce("last", F.lit(-1)).alias("last"), F.coalesce("before", F.lit(0)).alias("before")), "mix")

    bucket = F.shiftright("place", PLACE_BITS - BUCKET_BITS)
    placed = rows.join(targets, F.expr("origin <=> o"))
    order = Window.partitionBy("o").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    edge = materialise(placed.where(bucket == F.col("last")).groupBy("o", F.col("place").alias("p"), "rest", "before").agg(
        F.sum("size").alias("words")).select("o", "p", "words", F.greatest(F.lit(0), F.least(
            "words", F.col("rest") - F.col("before") - F.coalesce(F.sum("words").over(order), F.lit(0)))).alias("part")), "mix")
    part = F.floor(F.col("size") * F.col("part") / F.col("words"))
    more = F.when(bucket < F.col("last"), F.col("size")).when(F.col("words") > 0, part).otherwise(0)
    return placed.join(edge.withColumnRenamed("o", "edge_source"), F.expr("place = p and o <=> edge_source"), "left").select(
        "row", "size", "source_size", "target", (F.col("epochs") * F.col("size") + more).cast("long").alias("taken"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``(source, weight)``: the sources in code point order, null last, with the weights of ``cycle`` in turn."""
    named = with_row_number(docs.where("source is not null").select("source").distinct(), [F.col("source")], "place")
    count = docs.select("source").where("source is not null").distinct().count()
    every = named.select("source", "place").union(
        docs.where("source is null").select("source", F.lit(count + 1).cast("long")).limit(1))
    turn = (F.pmod(F.col("place") - 1, F.lit(len(cycle))) + 1).cast("int")
    return every.select("source", F.element_at(F.array(*map(F.lit, cycle)), turn).alias("weight"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    A document of which the mix takes a part is repeated whole if that is at
    least half of it. Texts without words go, as the mix takes nothing of them.
    """
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return (mix(docs, cycled_weights(docs)).where("taken > 0").withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs, cycled_weights(docs)).select("row.doc_id", "size", "source_size", "target", "taken")
