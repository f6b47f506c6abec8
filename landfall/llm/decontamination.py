"""Find benchmark passages in a corpus with FM-indexes.

The phrases to search are all windows of 13 consecutive words of the
benchmark items.  Each run of documents that a task reads becomes a shard
with an FM-index of its own: the suffixes of its words are sorted, the words
before them form the transform, and a wavelet matrix answers how often a word
occurs before a row.  All phrases are searched backwards at once, word by
word, and the rows found are traced to places in the text by the suffix
positions that the index samples.  Overlapping occurrences are merged to
spans.

Words that no phrase uses can't be part of an occurrence, so an index holds
only stretches of words that phrases use and that are as long as the shortest
phrase; all else is a separator.  Nothing that could match is left out.

Defined results: a null or wordless text has no words and no hits; an item
without words is never found; rows that repeat an id are searched each; items
with the same phrase are all found with it; an empty benchmark finds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.llm.words import ALPHANUMERIC, hash_words, utf8

WINDOW_WORDS = 13

# Text of the benchmark that is searched at a time; a larger one takes several passes.
PHRASE_BYTES = 64_000_000

# Every 8th position is sampled, and the first one after each separator.
SAMPLE = 8


class WaveletMatrix:
    """How often a symbol occurs before a position, for many of both at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.zeros, self.bits = [], bits
        for level in range(bits - 1, -1, -1):
            one = (symbols >> level & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]).astype(np.int32))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(ends), np.int64), ends.astype(np.int64)
        for level, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            one = (symbols >> level & 1).astype(bool)
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
            high = np.where(one, zeros[-1] + high - zeros[high], zeros[high])
        return high - low


class FmIndex:
    """Index of a text of symbols from 1 to ``top``; 0 separates stretches."""

    def __init__(self, text: np.ndarray, top: int):
        text = np.append(text, 0)
        n = len(text)
        separator = text == 0
        # Each separator is a symbol of its own, so that no two suffixes are equal.
        rank = np.where(separator, np.cumsum(separator) - 1, text.astype(np.int64) + int(separator.sum()))
        step = 1
        while True:
            _, rank = np.unique(rank, return_inverse=True)
            if rank.max() == n - 1:
                break
            ahead = np.concatenate([rank[step:], np.full(min(step, n), -1)])[:n]
            rank = rank * np.int64(n + 1) + ahead + 1
            step *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.before = text[suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.before, max(1, int(top).bit_length()))
        sampled = (suffixes % SAMPLE == 0) | (self.before == 0)
        self.samples = np.where(sampled, suffixes, -1)

    def step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.first[symbols] + self.ranks.rank(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first row, row after the last) of the phrases that occur; the last word stands in column 0."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        done = []
        for k in range(phrases.shape[1]):
            over = lengths[alive] == k
            done.append((alive[over], low[over], high[over]))
            alive, low, high = alive[~over], low[~over], high[~over]
            symbols = phrases[alive, k]
            low, high = self.step_back(symbols, low), self.step_back(symbols, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        done.append((alive, low, high))
        return tuple(np.concatenate(x) for x in zip(*done))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text of the suffixes in ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (open_ := np.flatnonzero(self.samples[rows] < 0)).size:
            rows[open_] = self.step_back(self.before[rows[open_]], rows[open_])
            steps[open_] += 1
        return self.samples[rows] + steps


@dataclass
class Phrases:
    """Distinct windows of the items; ``items[starts[p]:starts[p + 1]]`` have phrase p."""

    vocabulary: np.ndarray
    words: np.ndarray  # last word first, as vocabulary numbers from 1, then 0
    lengths: np.ndarray
    starts: np.ndarray
    items: np.ndarray


def phrases_of(items: list, texts: list[str | None], window: int = WINDOW_WORDS) -> Phrases:
    data, offsets = utf8(pa.array(texts, pa.large_string()))
    _, _, hashes, owner = hash_words(data, offsets, ALPHANUMERIC)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    count = np.diff(bounds)
    windows = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), windows)
    begin = np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    lengths = np.minimum(count[item], window)
    at = begin[:, None] + lengths[:, None] - 1 - np.arange(window)[None, :]
    table = np.where(at >= begin[:, None], np.append(words, 0)[np.maximum(at, 0)] + 1, 0) if len(item) else np.zeros((0, window), np.int64)
    distinct, inverse = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([inverse.ravel(), item], axis=1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    names = np.array(items, dtype=object)
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), starts, names[pairs[:, 1]])


def occurrences(words: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, place of its first word) of every occurrence in the shard's words."""
    none = np.empty(0, np.int64)
    if not len(words) or not len(phrases.words):
        return none, none
    symbol = np.searchsorted(phrases.vocabulary, words)
    symbol[symbol == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[symbol] == words
    # Stretches of words that phrases use, within one text.
    broken = np.concatenate([[True], (owner[1:] != owner[:-1]) | ~known[:-1] | ~known[1:]])
    first = np.flatnonzero(broken)
    length = np.diff(np.append(first, len(words)))
    use = known[first] & (length >= phrases.lengths.min())
    first, length = first[use], length[use]
    if not len(first):
        return none, none
    places = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    gaps = np.arange(len(first)).repeat(length)
    text = np.zeros(len(places) + len(first), np.int64)
    slots = np.arange(len(places)) + gaps
    text[slots] = symbol[places] + 1
    back = np.zeros(len(text), np.int64)
    back[slots] = places
    index = FmIndex(text, len(phrases.vocabulary))
    phrase, low, high = index.search(phrases.words, phrases.lengths)
    n = high - low
    rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.repeat(phrase, n), back[index.locate(rows)]


FOUND = "n_words long, items array<string>, spans array<struct<start: int, end: int>>, words array<struct<start: int, end: int>>"


def _merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    return list(zip(start[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)].tolist()))


def _search(docs: DataFrame, phrases, text_col: str, carry: list[str]) -> DataFrame:
    def begin():
        known = phrases.value

        def compute(texts: pa.Array) -> list[list]:
            data, offsets = utf8(texts)
            start, end, words, owner = hash_words(data, offsets, ALPHANUMERIC)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            phrase, place = occurrences(words, owner, known)
            order = np.argsort(place, kind="stable")
            phrase, place = phrase[order], place[order]
            cuts = np.searchsorted(place, bounds)
            items, spans, hits = ([[] for _ in range(len(texts))] for _ in range(3))
            for i in np.flatnonzero(np.diff(cuts)):
                mine = slice(cuts[i], cuts[i + 1])
                own = np.unique(phrase[mine])
                items[i] = sorted({str(x) for p in own for x in known.items[known.starts[p] : known.starts[p + 1]]})
                merged = _merged(place[mine], place[mine] + known.lengths[phrase[mine]])
                hits[i] = [{"start": int(a - bounds[i]), "end": int(b - bounds[i])} for a, b in merged]
                letters = np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)
                spans[i] = [
                    {"start": int(letters[start[a] - offsets[i]]) - 1, "end": int(letters[end[b - 1] - 1 - offsets[i]])}
                    for a, b in merged
                ]
            return [np.diff(bounds), items, spans, hits]

        return compute

    return map_texts(docs, text_col, carry, FOUND, begin)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, carry: list[str], text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The columns ``carry`` of every row with the benchmark passages in its text.

    ``items`` are the items found, as sorted strings; ``spans`` are the merged
    passages in code points, ``words`` the same in words; ``n_hit`` counts the
    words in them.  Adds ``contaminated``: at least a twentieth of the
    text's words stand in such passages.
    """
    spark = docs.sparkSession
    sized = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    size = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PHRASE_BYTES) or 1
    found = docs
    part = F.pmod(F.xxhash64("item"), F.lit(passes))
    names = []
    for i in range(passes):
        rows = sized.where(part == i).collect()  # at most about PHRASE_BYTES of text
        phrases = spark.sparkContext.broadcast(phrases_of([r.item for r in rows], [r.text for r in rows]))
        name = f"_found{i}"
        found = _search(found, phrases, text_col, [*carry, *names] + ([text_col] if i + 1 < passes and text_col not in carry else []))
        found = found.withColumn(name, F.struct("n_words", "items", "spans", "words")).drop("n_words", "items", "spans", "words")
        names.append(name)
    if passes == 1:
        one = F.col("_found0")
        items, spans, words = one["items"], one["spans"], one["words"]
    else:
        every = F.array(*names)
        items = F.array_sort(F.array_distinct(F.flatten(F.transform(every, lambda x: x["items"]))))
        spans = _union(F.flatten(F.transform(every, lambda x: x["spans"])))
        words = _union(F.flatten(F.transform(every, lambda x: x["words"])))
    n_hit = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + w["end"] - w["start"])
    return found.select(
        *carry, F.col("_found0")["n_words"].alias("n_words"), n_hit.alias("n_hit"), items.alias("items"), spans.alias("spans"), words.alias("words")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _union(spans):
    """Merge sorted spans that overlap or touch."""
    kind = "array<struct<start: int, end: int>>"

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))),
        )
        return F.when((F.size(done) == 0) | (span["start"] > last["end"]), F.concat(done, F.array(span))).otherwise(joined)

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
