"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.tokens import small_batches
from tallystar.llm.worker import keep

ORDER = 5
BLANK, EDGE = 32, 1
FACTORS = np.random.default_rng(11).integers(1 << 40, 1 << 63, ORDER, dtype=np.uint64) | np.uint64(1)
TEXT_BYTES = 512 << 10
UNDECIDED = "und"
FEW_TEXTS = 20


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a blank for what is no letter."""
    table = np.full(0x110000, BLANK, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def slices(texts: pa.Array, most: int = TEXT_BYTES) -> list[pa.Array]:
    """``texts`` as they are, or a long one that stands alone in parts of ``most`` characters, to bound memory."""
    if len(texts) != 1 or (pc.binary_length(texts)[0].as_py() or 0) <= most:
        return [texts]
    text = texts[0].as_py()
    return [pa.array([text[i:i + most]]) for i in range(0, len(text), most)]


def letters_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one row of letters and single blanks, and the position after each text's last one.

    Every text starts with ``ORDER - 1`` edge marks, so that no n-gram spans two texts.
    """
    plain = pc.fill_null(texts, "").to_pylist()
    edge = "\n" * (ORDER - 1)
    codes = np.frombuffer((edge + edge.join(plain)).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum(np.fromiter((len(t) + ORDER - 1 for t in plain), np.int64, len(plain)))
    marks = ((ends - np.diff(ends, prepend=0))[:, None] + np.arange(ORDER - 1)).ravel()
    letters = letter_table()[codes]
    letters[marks] = EDGE
    keep = np.r_[True, (letters[1:] != BLANK) | (letters[:-1] > BLANK)]
    return letters[keep], np.cumsum(keep)[ends - 1]


def rolling_hashes(letters: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ``ORDER`` the hash of the n letters that end at each position."""
    out, total = [], np.zeros(len(letters), np.uint64)
    for n in range(ORDER):
        total = total.copy()
        total[n:] += (letters[:len(letters) - n].astype(np.uint64) + np.uint64(7)) * FACTORS[n]
        out.append(total)
    return out


@dataclass
class Level:
    """One n-gram length: sorted hashes of n-grams with probabilities, and of their contexts with back-off weights."""
    grams: np.ndarray
    probability: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def probabilities(levels: list[Level], grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
    """Interpolated probability of each n-gram's last letter; one hash array for each n in both lists."""
    p = np.full(len(grams[0]), 1 / 4096)
    for level, gram, context in zip(levels, grams, contexts):
        p = look_up(level.grams, level.probability, gram, look_up(level.contexts, level.backoff, context, 1.0) * p)
    return p


def fit_levels(text: list[str], counts: np.ndarray, max_grams: int | None = None) -> list[Level]:
    """A Kneser-Ney model from distinct n-grams of full length with their counts.

    The longest n-grams use their counts; a shorter one counts the distinct
    letters seen before it. Each level subtracts one discount, estimated from
    how many n-grams were seen once and twice, and hands it to the level below.
    All n-grams take part in this; only then those of full length are cut down
    to the ``max_grams`` most frequent, if it is given.
    """
    codes = np.array(text, f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)

    def hashes(part: np.ndarray) -> np.ndarray:
        total = np.zeros(len(part), np.uint64)
        for i in range(part.shape[1]):
            total += (part[:, -1 - i].astype(np.uint64) + np.uint64(7)) * FACTORS[i]
        return total

    tables = []
    for n in range(ORDER, 0, -1):
        gram = hashes(codes[:, ORDER - n:])
        if n == ORDER:
            first, seen = np.argsort(gram), None
            gram, seen = gram[first], counts[first].astype(float)
        else:
            longer = np.unique(np.stack([hashes(codes[:, ORDER - n - 1:]), gram]), axis=1)[1]
            gram, first, seen = *np.unique(gram, return_index=True), np.unique(longer, return_counts=True)[1].astype(float)
        tables.append((gram, codes[first], seen, n))
    levels: list[Level] = []
    for gram, part, seen, n in reversed(tables):
        once, twice = (seen == 1).sum(), (seen == 2).sum()
        discount = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5
        contexts, group = np.unique(hashes(part[:, ORDER - n:-1]), return_inverse=True)
        total, kinds = np.bincount(group, seen), np.bincount(group)
        backoff = discount * kinds / total
        lower = probabilities(levels, [hashes(part[:, ORDER - k:]) for k in range(1, n)] or [gram],
                              [hashes(part[:, ORDER - k:-1]) for k in range(1, n)] or [gram])
        levels.append(Level(gram, (seen - discount) / total[group] + backoff[group] * lower, contexts, backoff))
    if max_grams is not None:
        top, seen = levels[-1], tables[0][2]
        kept = np.sort(np.argsort(-seen, kind="stable")[:max_grams])
        levels[-1] = Level(top.grams[kept], top.probability[kept], top.contexts, top.backoff)
    return levels


@dataclass
class LanguageModel:
    """Models per language and what calibration found.

    That is the sharpness of the score and, for each language in order, the
    usual entropy of its texts and the largest excess over it.
    """
    models: dict[str, list[Level]]
    sharpness: float = 1.0
    usual: list[float] = field(default_factory=list)
    excess: list[float] = field(default_factory=list)

    def __post_init__(self):
        self.usual = self.usual or [0.0] * len(self.models)
        self.excess = self.excess or [float("inf")] * len(self.models)


def excesses(bits: np.ndarray, letters: np.ndarray, usual: np.ndarray | float) -> np.ndarray:
    """How far entropies lie above the usual one; short texts, whose entropies vary more, count less."""
    return (bits - usual) * np.sqrt(np.minimum(letters, 400))


class Scorer:
    """Cross-entropies of texts under every language; remembers scored n-grams in up to ``kept_bytes``."""

    def __init__(self, model: LanguageModel, kept_bytes: int = 24 << 20):
        self.model, self.most = model, kept_bytes // (8 + 4 * max(len(model.models), 1))
        self._forget()

    def _forget(self) -> None:
        self.seen = np.zeros(1, np.uint64)
        self.bits = np.zeros((1, len(self.model.models)), np.float32)

    def _bits_of(self, letters: np.ndarray) -> np.ndarray:
        """Bits of each letter after those before it, one column per language."""
        grams = rolling_hashes(letters)
        wanted, first, back = np.unique(grams[-1], return_index=True, return_inverse=True)
        new = np.flatnonzero(self.seen[np.minimum(np.searchsorted(self.seen, wanted), len(self.seen) - 1)] != wanted)
        if len(self.seen) + len(new) > self.most:
            self._forget()
            new = np.arange(len(wanted))
        if len(new):
            place = first[new]
            here = [g[place] for g in grams]
            before = [np.zeros(len(new), np.uint64)] + [g[place - 1] for g in grams[:-1]]
            p = np.stack([probabilities(m, here, before) for m in self.model.models.values()], axis=1)
            known = np.concatenate([self.seen, wanted[new]])
            order = np.argsort(known)
            self.seen = known[order]
            self.bits = np.concatenate([self.bits, -np.log2(p).astype(np.float32)])[order]
        return self.bits[np.searchsorted(self.seen, wanted)][back]

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each language, and its number of letters and blanks between them."""
        bits, n, real = (sum(part) for part in zip(*map(self._sums, slices(texts))))
        return bits / np.maximum(n, 1)[:, None], np.where(real > 0, n, 0)

    def _sums(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its bits under each language, its letters and blanks between them, and its letters."""
        letters, ends = letters_of(texts)
        bits = self._bits_of(letters)
        bits[letters == EDGE] = 0
        starts = np.r_[0, ends[:-1]]
        n = ends - starts - (ORDER - 1)
        total = np.add.reduceat(bits, starts, axis=0, dtype=np.float64)
        real = np.add.reduceat(letters > BLANK, starts, dtype=np.int64)
        return total, n, real

    def accepts(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has letters and reads like one of the languages."""
        bits, letters = self.entropies(texts)
        nearest = bits.argmin(axis=1)
        far = excesses(bits.min(axis=1), letters, np.array(self.model.usual)[nearest])
        return (letters > 0) & (far <= np.array(self.model.excess)[nearest])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over whole texts of ``docs(lang, text)``; each batch is counted before it is shuffled."""
    def run(batches):
        for whole in batches:
            for lang in pc.unique(whole["lang"]):
                own = whole.filter(pc.equal(whole["lang"], lang))
                for texts in (part for batch in small_batches(own, "text", TEXT_BYTES) for part in slices(batch["text"])):
                    letters, _ = letters_of(texts)
                    grams = rolling_hashes(letters)[-1]
                    grams, first, counts = np.unique(grams[letters != EDGE], return_index=True, return_counts=True)
                    last = np.flatnonzero(letters != EDGE)[first]
                    text = letters[last[:, None] + np.arange(1 - ORDER, 1)].astype(np.uint32)
                    text = np.ascontiguousarray(text).view(f"<U{ORDER}").ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(text), pa.string()), pa.array(text.tolist(), pa.string()),
                         pa.array(counts)], ["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram string, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit(docs: DataFrame, max_grams: int | None = None, max_rows: int = 1_000_000,
        calibration_rows: int = 10_000, false_rejects: float = 0.0005) -> LanguageModel:
    """Learn one model per value of ``lang`` from ``docs(text, lang)``; rows with a null in either are skipped.

    The classifier learns from at most about ``max_rows`` labelled texts, chosen
    by a hash of the text. ``max_grams`` bounds the longest n-grams that a
    language's model keeps, after it has been estimated from all. One text in sixteen of each language is not learnt from but sets
    how sharply entropies turn into scores, and how far an entropy may exceed
    the usual one of its language: half as far again as all but
    ``false_rejects`` of these texts do. These are up to about
    ``calibration_rows`` in all, shared equally by the languages; a language
    with few texts gives up to a quarter of them.
    """
    spark = docs.sparkSession
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = dict(map(tuple, labelled.groupBy("lang").count().collect()))
    if not sizes:
        return LanguageModel({})
    rows, each = sum(sizes.values()), max(calibration_rows / len(sizes), FEW_TEXTS)
    shares = {lang: max(min(1 / 16, each / n), min(1 / 4, FEW_TEXTS / n)) for lang, n in sizes.items()}
    held = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / (1 << 32)
    counts = count_ngrams(labelled.where((place >= held) & (place < held + max_rows / rows)))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        levels = fit_levels(pdf["gram"].tolist(), pdf["n"].to_numpy(), max_grams)
        return pd.DataFrame([(pdf["lang"].iloc[0], i, level.grams.tobytes(), level.probability.tobytes(),
                              level.contexts.tobytes(), level.backoff.tobytes()) for i, level in enumerate(levels)])

    fitted = counts.groupBy("lang").applyInPandas(
        fit_group, "lang string, n int, grams binary, probability binary, contexts binary, backoff binary").collect()
    models: dict[str, list[Level]] = {}
    for r in sorted(fitted):
        models.setdefault(r.lang, []).append(Level(
            np.frombuffer(r.grams, np.uint64), np.frombuffer(r.probability),
            np.frombuffer(r.contexts, np.uint64), np.frombuffer(r.backoff)))
    model = LanguageModel(models)
    if models:
        checked = entropies(spark, labelled.where(place < held), model, ["lang"]).where("letters > 0").toPandas()
        calibrate(model, checked[checked["lang"].isin(list(models))], false_rejects)
    return model


def calibrate(model: LanguageModel, checked: pd.DataFrame, false_rejects: float) -> None:
    """Set the sharpness of ``model`` and each language's limits from texts that were not learnt from.

    A language's limits come from its own texts that are also nearest to it; one
    without such texts takes the widest limits of the others.
    """
    if checked.empty:
        return
    bits, names = np.stack(checked["bits"]), list(model.models)
    right = checked["lang"].map(names.index).to_numpy()

    def loss(sharpness: float) -> float:
        odds = np.exp(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
        return -np.log(np.maximum(odds[np.arange(len(right)), right] / odds.sum(axis=1), 1e-9)).mean()

    model.sharpness = min((2.0 ** k for k in range(-3, 8)), key=loss)
    letters, clear = checked["letters"].to_numpy(), bits.argmin(axis=1) == right
    limits = {}
    for i in np.unique(right[clear]):
        own = clear & (right == i)
        usual = float(np.median(bits[own, i]))
        far = excesses(bits[own, i], letters[own], usual)
        limits[i] = usual, 1.5 * max(float(np.quantile(far, 1 - false_rejects)), 20.0)
    if limits:
        widest = tuple(map(max, zip(*limits.values())))
        model.usual, model.excess = map(list, zip(*(limits.get(i, widest) for i in range(len(names)))))


def entropies(spark: SparkSession, docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, the number of letters of ``text``, and its ``bits`` per letter under each language."""
    shared, key = spark.sparkContext.broadcast(model), uuid4().hex

    def run(batches):
        scorer = keep(key, lambda: Scorer(shared.value))
        for whole in batches:
            for batch in small_batches(whole, "text", TEXT_BYTES):
                bits, letters = scorer.entropies(batch["text"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in columns), pa.array(letters), pa.array(list(bits), pa.list_(pa.float64()))],
                    [*columns, "letters", "bits"])

    picked = docs.select(*columns, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema if f.name in columns)
    return picked.mapInArrow(run, f"{schema}, letters long, bits array<double>")


def identify(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``lang_pred``, ``score`` and ``accepted``, from ``text`` alone.

    The language with the fewest bits per letter wins; ties go to the first
    name. ``score`` is its calibrated share against the others. A text whose
    bits exceed that language's limit, which is wider for short texts, keeps its
    nearest language but isn't ``accepted``. A null text, one without letters,
    or any text when the model knows no language is ``und`` with score 0.
    """
    names = list(model.models)
    if not names:
        return docs.select(*columns, F.lit(UNDECIDED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))
    best = F.array_min("bits")
    odds = F.aggregate("bits", F.lit(0.0), lambda s, b: s + F.exp((best - b) * model.sharpness))
    some = F.col("letters") > 0

    def of_nearest(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.array_position("bits", best).cast("int"))

    name = of_nearest(names)
    far = (best - of_nearest(model.usual)) * F.sqrt(F.least("letters", F.lit(400)))
    return entropies(docs.sparkSession, docs, model, columns).select(
        *columns, F.when(some, name).otherwise(UNDECIDED).alias("lang_pred"),
        F.when(some, 1 / odds).otherwise(0.0).alias("score"), (some & (far <= of_nearest(model.excess))).alias("accepted"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages in its own column ``lang``.

    Rows come back whole. Texts that are null or hold no letter go, and so do
    those unlike every language. If no row has a language, none can be judged
    and every text with a letter stays.
    """
    model = fit(docs)
    if not model.models:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    def run(batches):
        scorer = keep(key, lambda: Scorer(shared.value))
        for whole in batches:
            for batch in small_batches(whole, "text", TEXT_BYTES):
                yield batch.filter(pa.array(scorer.accepts(batch["text"])))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return identify(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
