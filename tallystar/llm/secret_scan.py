"""Secret scans with SQL functions only, told apart from examples by who else holds the value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.storage import materialise

ASSIGNED = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
PATTERNS = {  # kind: (pattern of a hit, fewest characters of what follows the name or of the hit)
    "assign": (ASSIGNED, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
}
CREDENTIAL = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
WORD = (r"^([a-z]*([A-Z][a-z]+){0,8}|[A-Z]+)[0-9]{0,4}$"  # summer, NewsLetter, IMG2021
        r"|^[0-9]+([A-Za-z]{0,2}|x[0-9]+)$|^.{0,3}$")  # 2021, 20px, 640x480, b2b
MASK = "[secret]"
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sum before each element of an array of numbers, in blocks so that long arrays stay cheap."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda s, x: s + x)

    blocks = F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int"))
    starts = F.aggregate(
        F.transform(blocks, lambda b: total(F.slice(numbers, b * BLOCK + 1, BLOCK))),
        F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
    return let(starts, lambda starts: F.transform(numbers, lambda _, i: F.get(starts, F.floor(i / BLOCK).cast("int")) + total(
        F.slice(numbers, i - i % BLOCK + 1, i % BLOCK))))


def hits(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` as an array of ``(value, start, end)`` in characters, end exclusive."""
    def placed(found: Column, steps: Column) -> Column:
        return F.transform(
            F.arrays_zip(found.alias("value"), running_sums(steps).alias("at"), steps.alias("step")),
            lambda s: F.struct(s["value"].alias("value"), (s["at"] + s["step"] - F.length(s["value"])).alias("start"),
                               (s["at"] + s["step"]).alias("end")))

    def steps(found: Column, gaps: Column) -> Column:
        return F.transform(found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long"))

    none = F.array().cast("array<struct<value:string,start:bigint,end:bigint>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, let(
        F.split(text, pattern, -1), lambda gaps: let(steps(found, gaps), lambda each: placed(found, each)))).otherwise(none))


def base_hits(text: Column) -> Column:
    """Hits of all patterns that are long enough, as ``(start, place, kind, end, value, value_start)`` in that order.

    The value is what follows the name, without full stops at its end, or else the whole hit.
    """
    def of(place: int, kind: str) -> Column:
        pattern, least = PATTERNS[kind]
        found = hits(text, pattern)
        value = (lambda s: F.regexp_extract(s["value"], pattern, 2)) if kind == "assign" else (lambda s: s["value"])
        if kind == "assign":
            found = F.filter(found, lambda s: F.length(value(s)) >= least)
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            F.rtrim(value(s), F.lit(".")).alias("value"), (s["end"] - F.length(value(s))).alias("value_start")))

    return F.array_sort(F.concat(*(of(i, kind) for i, kind in enumerate(PATTERNS))))


def credentials(text: Column) -> Column:
    """Long runs that mix letters and digits, as credentials do, and aren't just words and numbers, as paths are."""
    return F.filter(hits(text, CREDENTIAL), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & F.exists(
        F.split(s["value"], "[+/_-]"), lambda part: ~part.rlike(WORD)))


def held_by_few(found: DataFrame, most_owners: int, most_repositories: int) -> DataFrame:
    """Values of ``found(doc_id, text_key, owner, values)`` that few owners hold, in few repositories.

    One row per place: ``doc_id, text_key, start, end``. Values are compared by
    hash; repeats are counted down to one row per value and holder first, so
    that a value in very many documents is no burden.
    """
    places = found.select("doc_id", "text_key", "owner", F.explode("values").alias("v")).select(
        "doc_id", "text_key", "owner", F.sha2("v.value", 256).alias("print"), "v.start", "v.end")
    owners = places.select("print", "owner").distinct().groupBy("print").agg(F.count("*").alias("owners"))
    repositories = places.select("print", "doc_id").distinct().groupBy("print").agg(F.count("*").alias("repositories"))
    few = owners.where(F.col("owners") <= most_owners).join(
        repositories.where(F.col("repositories") <= most_repositories), "print").select("print")
    return places.drop("owner").distinct().join(few, "print").drop("print")


def merged(places: DataFrame) -> DataFrame:
    """``places(doc_id, text_key, start, end)`` with those of a text that overlap made one."""
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = places.withColumn("apart", F.when(F.col("start") < reached, 0).otherwise(1))
    return apart.withColumn("part", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "doc_id", "text_key", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def scan(docs: DataFrame, most_owners: int = 3, most_repositories: int = 10) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text, source)``.

    ``base`` holds the hits of the patterns. ``live`` holds the values of these
    hits and other credentials, if at most ``most_owners`` sources and
    ``most_repositories`` documents of the corpus hold them: a value that more
    sources share, or that one source repeats in more documents, is taken for a
    copied example. Both are arrays of ``(start, place, kind, end)`` in order;
    live places that overlap are one. Each document counts as a repository
    and its source as the owner; a missing source is an owner too. A null or
    empty text has no secrets. Repeated rows each come back with the same
    result; rows that share a ``doc_id`` but not the text are kept apart.
    """
    text = F.coalesce("text", F.lit(""))
    found = materialise(docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.col("source").alias("owner"),
                                    base_hits(text).alias("base"), credentials(text).alias("credentials")), "secrets")
    named = F.transform("base", lambda s: F.struct(
        s["value"].alias("value"), s["value_start"].alias("start"), (s["value_start"] + F.length(s["value"])).alias("end")))
    values = F.filter(F.concat(named, "credentials"), lambda v: v["value"] != "")
    few = held_by_few(found.select("doc_id", "text_key", "owner", values.alias("values")), most_owners, most_repositories)
    live = merged(few).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.lit(len(PATTERNS)).alias("place"), F.lit("live").alias("kind"), "end"))).alias("live"))
    live = live.withColumnsRenamed({"doc_id": "d", "text_key": "k"})
    base = F.transform("base", lambda s: F.struct(*(s[c].alias(c) for c in ("start", "place", "kind", "end"))))
    return found.join(live, F.expr("doc_id <=> d and text_key = k"), "left").select(
        "doc_id", "text_key", base.alias("base"), F.coalesce("live", F.array().cast(live.schema["live"].dataType)).alias("live"))


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` in place of each of ``spans(start, end)``, which are in order and don't overlap."""
    def part(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def end_before(i: Column) -> Column:
        return F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0).cast("long"))

    return F.concat(F.array_join(F.transform(spans, lambda s, i: F.concat(part(end_before(i), s["start"]), F.lit(MASK))), ""),
                    part(end_before(F.size(spans)), F.length(text)))


def mask_live_secrets(docs: DataFrame, most_owners: int = 3, most_repositories: int = 10) -> DataFrame:
    """``docs`` with every live value replaced by ``[secret]``; all rows and columns stay.

    A column ``n_chars`` follows the new length. Copied examples, and texts
    without credentials, stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"))
    live = scan(docs, most_owners, most_repositories).where(F.size("live") > 0).select("doc_id", "text_key", "live").distinct()
    text = F.col("row.text")
    masked = rows.join(live, F.expr("row.doc_id <=> doc_id and xxhash64(row.text) = text_key"), "left").withColumn(
        "new", F.when(F.col("live").isNotNull(), masked_text(text, F.col("live"))).otherwise(text))
    changed = {"text": F.col("new")} | ({"n_chars": F.when(F.col("live").isNull(), F.col("row.n_chars")).otherwise(
        F.length("new")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return masked.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: hits per pattern, a digest of their places, and all places."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in PATTERNS]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("base", "live"))).alias("spans"))
