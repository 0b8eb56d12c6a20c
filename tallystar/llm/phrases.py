"""Phrases whose words stand together more often than apart, mined with a suffix tree that no task holds whole.

The tree's branches are grouped by the words they start with, so that each group
fits a memory budget and is built on its own. Only suffixes that can hold a
frequent phrase get into it: a phrase is no more frequent than its pairs of
neighbouring words, so a suffix ends where a rare pair begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallystar.llm.pair_hash import mix
from tallystar.llm.storage import materialise
from tallystar.llm.tokens import small_batches
from tallystar.llm.words import Ragged, bytes_of, spans

BLOCK_BYTES = 4 << 20
ROWS_AT_ONCE = 1 << 16
LONGEST = 4
FILTER_BITS = 27
WORD, BLANK, PIECE_END = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = PIECE_END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lower-case words of all texts in a row as codes, whether each has a follower in its piece, and what codes mean."""
    texts = bytes_of(pa.array(["\n".join(pc.fill_null(texts, "").to_pylist())], pa.large_string()))
    data = LOWER[texts.values]
    kinds = KINDS[data]
    starts = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool), pa.array([], pa.large_string())
    coded = spans(data, starts).dictionary_encode()  # words and what lies between them, in turn
    ends_piece = np.maximum.reduceat(kinds, starts[:-1])[1::2] == PIECE_END
    words, back = np.unique(coded.indices.to_numpy()[::2], return_inverse=True)
    return back, np.r_[~ends_piece, False], coded.dictionary.take(pa.array(words))


def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxh64_intdigest(lang)
    return np.fromiter((xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def pair_keys(hashes: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word and its follower in the piece, alike in every task; ``hashes`` has one for each word."""
    at = np.flatnonzero(follows)
    return mix(hashes[at], 0) + hashes[at + 1]


def each_block(docs: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work(lang, codes, follows, words)`` to blocks of texts of one language; rows get its name as ``lang``."""
    def run(batches):
        for whole in batches:
            for lang in pc.unique(whole["lang"]):
                own = whole.filter(pc.equal(whole["lang"], lang))
                for batch in small_batches(own, "text", BLOCK_BYTES):
                    for columns in work(lang.as_py(), *coded_words(batch["text"])):
                        n = len(columns["n"])
                        rows = pa.RecordBatch.from_pydict({"lang": pa.repeat(lang.as_py(), n), **columns})
                        for start in range(0, n, ROWS_AT_ONCE):
                            yield rows.slice(start, ROWS_AT_ONCE)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, f"lang string, {schema}")


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """Words and pairs of neighbours that occur ``least`` times or more, and each language's words in all.

    Columns ``lang``, ``word``, ``pair`` and ``n``: a pair has its key and no
    ``word``, a language's total has neither.
    """
    def count(lang, codes, follows, words):
        yield {"word": words.cast(pa.string()), "pair": pa.nulls(len(words), pa.int64()),
               "n": np.bincount(codes, minlength=len(words))}
        pairs, n = np.unique(pair_keys(word_hashes(lang, words)[codes], follows), return_counts=True)
        pairs, n = np.append(pairs, np.uint64(0)).view(np.int64), np.append(n, len(codes))
        yield {"word": pa.nulls(len(pairs), pa.string()), "pair": pa.array(pairs, mask=np.arange(len(pairs)) == len(pairs) - 1),
               "n": n}

    return each_block(docs, count, "word string, pair long, n long").groupBy("lang", "word", "pair").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull() & F.col("pair").isNull())


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair key's last ``FILTER_BITS`` bits; its size is fixed, whatever the number of pairs."""
    place = F.col("pair").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = pairs.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for row in parts:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def long_starts(counts: DataFrame, most: int) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Words, by language, and keys of pairs that start more than ``most`` suffixes, which bounds how many there are."""
    words, many = {}, counts.where(F.col("n") > most)
    for lang, word in many.where("word is not null").select("lang", "word").collect():
        words.setdefault(lang, []).append(word)
    pairs = [row[0] for row in many.where("pair is not null").select("pair").collect()]
    return ({lang: pa.array(found, pa.large_string()) for lang, found in words.items()},
            np.sort(np.array(pairs, np.int64).view(np.uint64)))


def frequent_suffixes(docs: DataFrame, counts: DataFrame, budget: int) -> DataFrame:
    """``(lang, suffix, place, depth, n)``: up to ``LONGEST`` words from each position on, cut where a rare pair begins.

    ``place`` is the group whose task builds the suffix's branch of the tree. It
    follows from the suffix's first word alone, from two words if that one starts
    more than an eighth of ``budget`` suffixes, and from three if these two do as
    well; ``depth`` says how many. Three words start at most one suffix for each
    word that follows them.
    """
    pairs = counts.where("pair is not null")
    groups = 1 + 2 * (pairs.agg(F.sum("n")).first()[0] or 0) // budget
    shared = docs.sparkSession.sparkContext.broadcast((pair_filter(pairs), *long_starts(counts, budget // 8)))

    def suffixes(lang, codes, follows, words):
        bits, long_words, long_pairs = shared.value
        hashes = np.concatenate([word_hashes(lang, words)[codes], np.zeros(LONGEST, np.uint64)])
        keys = pair_keys(hashes, follows)
        place = keys & np.uint64((1 << FILTER_BITS) - 1)
        frequent = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
        at, keys = np.flatnonzero(follows)[frequent], keys[frequent]
        goes_on = np.zeros(len(hashes), bool)
        goes_on[at] = True

        codes, reach = np.concatenate([codes, np.zeros(LONGEST, codes.dtype)]), np.ones(len(at), bool)
        known, columns = np.zeros(len(at), np.int64), []
        for k in range(LONGEST):
            columns.append(np.where(reach, codes[at + k], -1))
            known = np.unique(known * (len(words) + 1) + columns[-1] + 1, return_inverse=True)[1]
            reach = reach & goes_on[at + k]
        _, first, n = np.unique(known, return_index=True, return_counts=True)
        columns, at, keys = [c[first] for c in columns], at[first], keys[first]

        is_long = np.zeros(len(words), bool)
        if lang in long_words:
            is_long = pc.is_in(words, long_words[lang]).to_numpy(zero_copy_only=False)
        depth = 1 + is_long[columns[0]] + (is_long[columns[0]] & np.isin(keys, long_pairs))
        third = np.where(columns[2] >= 0, hashes[at + 2], np.uint64(0))
        start = np.where(depth == 1, hashes[at], np.where(depth == 2, keys, mix(keys, 1) + third))
        texts = [words.take(pa.array(c, mask=c < 0)) for c in columns]
        joined = pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string()), null_handling="skip")
        yield {"suffix": joined.cast(pa.string()), "place": (mix(start, 2) % np.uint64(groups)).astype(np.int64),
               "depth": depth, "n": n}

    return each_block(docs, suffixes, "suffix string, place long, depth long, n long").groupBy(
        "lang", "suffix", "place", "depth").agg(F.sum("n").alias("n"))


def subtree(group: pa.Table, least: int) -> pa.Table:
    """The phrases of a group's subtrees with ``least`` occurrences or more, each counted from the leaves below it.

    Sorted by their words, the suffixes are the leaves from left to right, and
    the node of a phrase covers the run of leaves that start with it. Phrases
    shorter than the ``depth`` that their suffixes were dealt by have leaves in
    other groups as well; what this group adds to them comes back however small.
    """
    words = pc.split_pattern(group["suffix"].combine_chunks(), " ")
    coded = words.flatten().dictionary_encode().indices.to_numpy()
    starts = words.offsets.to_numpy()
    lengths = np.diff(starts)
    table = np.full((LONGEST + 1, len(lengths)), -1)
    table[0] = group["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    for k in range(LONGEST):
        table[k + 1, lengths > k] = coded[starts[:-1][lengths > k] + k]
    order = np.lexsort(table[::-1])
    table, n, depth = table[:, order], group["n"].to_numpy()[order], group["depth"].to_numpy()[order]
    new, found = np.zeros(len(order), bool), []
    new[:1] = True
    for k, column in enumerate(table):
        new[1:] |= column[1:] != column[:-1]
        if k > 1:
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            kept = ((total >= least) | (depth[first] > k)) & (column[first] >= 0)
            place = pa.array(order[first[kept]])
            phrase = pc.binary_join(pc.list_slice(words.take(place), 0, k), " ")
            found.append(pa.table({"lang": group["lang"].take(place), "phrase": phrase, "words": pa.repeat(k, len(place)),
                                   "n": total[kept]}))
    return pa.concat_tables(found)


def count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, words, n)`` of all phrases of two words or more that occur ``least`` times or more."""
    found = suffixes.groupBy("place").applyInArrow(lambda group: subtree(group, least),
                                                   "lang string, phrase string, words long, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 30, contained: int = 80, most: int = 2000, budget: int = 200_000) -> DataFrame:
    """The ``most`` best phrases of two to four words for each language of ``docs(lang, text)``.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line
    ends, and these into words at blanks and tabs. A phrase that occurs ``a``
    times, ``least`` at least, is cut in two where 2,000,000 a / (l + r),
    rounded down, is lowest, l and r being how often its parts occur; that is
    its ``score``. A phrase goes if a longer one that holds it has ``contained``
    percent of its occurrences. Equal scores are ranked by ``a``, then by the
    phrase's bytes. ``n`` is the number of words in the language. A null
    language is ``und``, a null text has no words, and an empty table has no
    phrases. ``budget`` is about the number of suffixes one task may hold; raise it for
    large corpora, as the starts that take more are broadcast.
    """
    counts = materialise(count_words(docs, least), "word-counts")
    suffixes = materialise(frequent_suffixes(docs, counts, budget), "suffixes")
    single = counts.where("word is not null").select("lang", F.col("word").alias("phrase"), F.lit(1).cast("long").alias("words"), "n")
    phrases = materialise(single.union(count_phrases(suffixes, least)), "phrases")

    longer = phrases.where("words > 1")
    right = F.expr("substring(phrase, length(left) + 2)")
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, int(words) - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", right)
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""explode(flatten(transform(sequence(2, int(words) - 1), size -> transform(
        sequence(1, int(words) - size + 1), i -> array_join(slice(split(phrase, ' '), i, size), ' ')))))""")
    around = longer.where("words > 2").select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        f"longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {contained}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("word is null and pair is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
