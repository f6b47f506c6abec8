"""Score documents for toxicity by their highest-scoring passages.

Words of labelled documents are counted by label.  A word's score is the
log-odds that its label is toxic, against that of any word.  Dirichlet priors
hold the scores of rare words near those of words with the same beginning,
and these near the average, so inflected forms of a known word count too.

A linear scan finds every maximal scoring passage of a text.  The best score
of a clean text follows an extreme-value distribution that grows with the
text's length; how far a text's best passage lies beyond it is its evidence,
which a logistic curve turns into a probability.

The classifier is fitted on all labelled documents up to ``LEARN_ROWS`` and on
a sample of about that many beyond, drawn by a hash of their ids.  So the
labels can be sent to the texts, which stay where they are.  The two curves are
fitted on at most about ``CURVE_ROWS`` of them that the counts don't use.

The table of words grows with the labelled documents up to ``LEARN_ROWS``, so
that many vocabularies side by side don't share bins.

Defined results: texts of any length are scored whole; extra columns are
ignored, and those named in ``carry`` may not be called ``score``,
``predicted`` or ``passages``; a null or empty text has no evidence and gets a low score;
rows without a label, or with a null one, teach nothing; a document labelled
twice is toxic if one label says so; without any toxic label all scores are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.llm.words import ALPHANUMERIC, LOWER, hash_words, utf8

# Bins of the table of word beginnings, and of words for few labelled documents.
BINS = 1 << 19

# Word bins for each labelled document: more documents bring more different words.
BINS_PER_DOCUMENT = 16

# Bytes of a word's beginning.
STEM_BYTES = 4

# Weight of the priors, in words; what every word costs a passage.
WORD_PRIOR, STEM_PRIOR, COST = 5.0, 10.0, 1.0

# Labelled documents that fit the classifier, at most about.
LEARN_ROWS = 200_000

# Documents that fit the curves; about one labelled text in four is set aside for them.
CURVE_ROWS = 20_000

THRESHOLD = 0.7

# A passage is significant if clean texts have one like it this rarely.
SIGNIFICANT = 0.001

# The quartiles and the median of the standard extreme-value distribution.
_QUARTILES, _MEDIAN = 1.5725, 0.3665


def bins_for(documents: int) -> int:
    """Bins of the word table that this many labelled documents need, a power of two."""
    return max(BINS, 1 << (BINS_PER_DOCUMENT * min(documents, LEARN_ROWS) - 1).bit_length())


def word_bins(texts: pa.Array, bins: int = BINS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of the word, bin of its beginning, first word of each text) for runs of texts."""
    data, offsets = utf8(texts)
    start, end, words, owner = hash_words(data, offsets, ALPHANUMERIC)
    stem = np.zeros(len(start), np.uint64)
    for k in range(STEM_BYTES):
        at = np.minimum(start + k, max(len(data) - 1, 0))
        byte = np.where(start + k < end, LOWER[data[at]], 0) if len(start) else stem
        stem = stem * np.uint64(257) + byte.astype(np.uint64)
    stem = (stem * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return (words % np.uint64(bins)).astype(np.int64), (stem % np.uint64(BINS)).astype(np.int64), bounds


@dataclass
class Toxicity:
    """Toxic texts and all texts that use each word bin, the toxic share of each beginning, and the two curves."""

    toxic: np.ndarray
    uses: np.ndarray
    stems: np.ndarray
    share: float
    rate: float = 1.0
    place: float = 0.0
    slope: float = 1.0
    offset: float = -5.0

    def scores(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        p = (self.toxic[words] + WORD_PRIOR * self.stems[stems]) / (self.uses[words] + WORD_PRIOR)
        return np.log(p / (1 - p)) - np.log(self.share / (1 - self.share)) - COST

    def evidence(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How much rarer the best passage is than clean texts of this length explain.

        This is minus the log of how many passages as good such a text has, on
        a scale that grows slower with its distance from 0 but never ends: of
        two texts with strong evidence the stronger one still stands out, and
        a few wrong labels far out don't bend the curve fitted on it.
        """
        rare = self.rate * (best - self.place) - np.log(np.maximum(words, 1))
        return np.sign(rare) * np.log1p(np.abs(rare))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """(score, start, end) of all maximal scoring passages, in linear time.

    None can be made better by a longer or a shorter one, and they don't overlap.
    """
    if not len(scores):
        return []
    positive = scores > 0
    runs = np.flatnonzero(np.concatenate([[True], positive[1:] != positive[:-1]]))
    sums = np.add.reduceat(scores, runs).tolist()
    ends = np.append(runs[1:], len(scores)).tolist()
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, nearest with a lower start
    total = 0.0
    for start, end, value in zip(runs.tolist(), ends, sums):
        if value > 0:
            low, high = total, total + value
            j = len(found) - 1
            while True:
                while j >= 0 and found[j][0] >= low:
                    j = found[j][4]
                if j < 0 or found[j][1] >= high:
                    found.append((low, high, start, end, j))
                    break
                low, _, start, _, back = found[j]
                del found[j:]
                j = back
        total += value
    return [(high - low, start, end) for low, high, start, end, _ in found]


def _count_words(labelled: DataFrame, bins: int) -> DataFrame:
    """(bin, toxic, uses): texts of (text, toxic) that use each bin; beginnings follow the words."""
    size = bins + BINS

    def count(batches):
        # One table for each task; its size doesn't depend on the rows.
        sums = np.zeros((2, size), np.int32)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for i in range(0, len(batch), 500):
                words, stems, bounds = word_bins(batch.column(0).slice(i, 500), bins)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for at in (words, stems + bins):
                    # A word counts once for each text.
                    text_and_bin = np.unique(text * size + at)
                    toxic = label[i + text_and_bin // size]
                    for row in (0, 1):
                        used, times = np.unique(text_and_bin[toxic == row] % size, return_counts=True)
                        sums[row, used] += times.astype(np.int32)
        used = np.flatnonzero(sums.sum(axis=0))
        for i in range(0, len(used), 100_000):
            at = used[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[1, at].astype(np.int64)), pa.array(sums[:, at].sum(axis=0))], ["bin", "toxic", "uses"])

    parts = labelled.select("text", "toxic").mapInArrow(count, "bin long, toxic long, uses long")
    return parts.groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))


def _best(docs: DataFrame, model, carry: list[str]) -> DataFrame:
    def begin():
        known = model.value

        def compute(texts: pa.Array) -> list[list]:
            words, stems, bounds = word_bins(texts, len(known.uses))
            scores = known.scores(words, stems)
            found = [passages(scores[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            best = np.array([max((s for s, _, _ in f), default=0.0) for f in found])
            n = np.diff(bounds)
            chance = known.probability(known.evidence(best, n)) if known.share > 1e-9 else np.zeros(len(n))
            least = (known.place + (np.log(np.maximum(n, 1)) - np.log(SIGNIFICANT)) / known.rate).tolist()
            toxic = [[{"start": a, "end": b, "score": s} for s, a, b in f if s >= low] for f, low in zip(found, least)]
            return [best, n, chance, toxic]

        return compute

    fields = "best double, n_words long, score double, passages array<struct<start: int, end: int, score: double>>"
    return map_texts(docs, "text", carry, fields, begin)


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column) -> Toxicity:
    """Fit a model on the labelled documents for which ``may_learn`` holds.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1).
    """
    spark = docs.sparkSession
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = marks.count()
    share_used = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(known)) < LEARN_ROWS if known > LEARN_ROWS else F.lit(True)
    marks = F.broadcast(marks.where(share_used))
    texts = docs.where(may_learn & F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64(F.lit(3), "text").alias("draw"))
    # Copies of a text stay on one side of the split.
    counted = texts.where("pmod(draw, 4) != 0").join(marks, "doc_id")
    bins = bins_for(known)
    # As Arrow columns: row by row, a million bins take hundreds of megabytes here.
    table = _count_words(counted, bins).toArrow()
    toxic, uses = np.zeros(bins + BINS, np.float32), np.zeros(bins + BINS, np.float32)
    at = table["bin"].to_numpy()
    toxic[at], uses[at] = table["toxic"].to_numpy(), table["uses"].to_numpy()
    share = float(toxic[:bins].sum(dtype=np.float64) / max(uses[:bins].sum(dtype=np.float64), 1))
    if not 0 < share < 1:
        return Toxicity(toxic[:bins], uses[:bins], toxic[bins:], share=1e-9 if share <= 0 else 0.5)
    stems = (toxic[bins:] + STEM_PRIOR * share) / (uses[bins:] + STEM_PRIOR)
    model = Toxicity(toxic[:bins], uses[:bins], stems.astype(np.float32), share)

    aside = max(1, -(-min(known, LEARN_ROWS) // (4 * CURVE_ROWS)))
    sample = texts.where(F.pmod("draw", F.lit(4 * aside)) == 0).join(marks, "doc_id")
    fit = _best(sample, spark.sparkContext.broadcast(model), ["toxic"]).select("toxic", "best", "n_words").toPandas()
    clean = fit[fit["toxic"] == 0]
    if len(clean):
        # The extreme-value curve of clean texts; a few mislabelled ones don't move the quartiles.
        low, high = clean["best"].quantile([0.25, 0.75])
        model.rate = float(_QUARTILES / max(high - low, 0.25))
        model.place = float((clean["best"] - np.log(clean["n_words"].clip(1)) / model.rate).median() - _MEDIAN / model.rate)
    x, y = model.evidence(fit["best"].to_numpy(), fit["n_words"].to_numpy()), fit["toxic"].to_numpy(dtype=float)
    if 0 < y.sum() < len(y):
        model.slope, model.offset = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's steps on standardised values."""
    middle, width = x.mean(), x.std() or 1.0
    rows = np.stack([(x - middle) / width, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -500, 500)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2), rows.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / width), float(w[1] - w[0] * middle / width)


def toxicity(docs: DataFrame, model: Toxicity, carry: list[str]) -> DataFrame:
    """The columns ``carry`` with ``score``, ``predicted`` and the toxic ``passages`` (in words) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _best(docs, shared, carry).select(
        *carry, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )


def fold(id_col: str = "doc_id") -> Column:
    """0, 1 or 2 for each document; documents of fold 1 are held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3, F.lit(1))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), fold() != 1)
    return toxicity(docs, model, ["doc_id"]).select("doc_id", (fold() == 1).alias("held_out"), "score", "predicted")
