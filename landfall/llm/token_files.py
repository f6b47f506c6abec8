"""Encode a corpus to token ids and keep them in word-aligned packed files.

Ids are packed with Simple-8b: each 64-bit word has a 4-bit selector and as
many ids as fit into the other 60 bits at the width that the selector names,
from 60 ids of one bit to one id of 60 bits.  Values of more than 60 bits are
escapes: they stand in a list of their own, with a 0 in their place.  The ids
are cut into blocks, and the offset of each block's first word allows reading
any part, with a few numpy operations for all of its words.

A corpus is written as Parquet files of packed runs of whole documents, in
the order of their ids: Spark's writer commits them, so a lost task leaves
nothing behind, and any store that Spark writes to will do.

Defined results: a null text is an empty one and has only the end id; rows
without an id come first; an empty table gives an empty corpus.
"""

from __future__ import annotations

import os
import struct
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.store import checkpoint_root

#: Ids per word for each selector, and the bits of each id.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

BLOCK_IDS = 16384
_HEADER = struct.Struct("<4sQIII")  # name, ids, ids in a block, blocks, escapes
_NAME = b"S8B1"

# A packed run holds whole documents of about so many ids.
RUN_IDS = 500_000


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most ids from there on."""
    n = len(widths)
    best = np.full(n, len(COUNTS) - 1, np.uint8)
    padded = np.concatenate([widths, np.zeros(int(COUNTS[0]), widths.dtype)])
    # The widest id of the next 1, 2, 3 ... ids, for each position.
    widest, seen = padded[:n].copy(), 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        for k in range(seen, int(COUNTS[selector])):
            np.maximum(widest, padded[k : k + n], out=widest)
        seen = int(COUNTS[selector])
        best[widest <= WIDTHS[selector]] = selector
        if selector < 7 and not (widest <= WIDTHS[selector]).any():
            break
    return best


def _pack_block(values: np.ndarray) -> np.ndarray:
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    selectors = _selectors(np.maximum(bits, 1))
    steps = COUNTS[selectors].tolist()
    starts, i = [], 0
    while i < len(values):
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, dtype=np.int64)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(int(COUNTS[0]), np.uint64)])
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        for k in range(int(COUNTS[selector])):
            words[mine] |= padded[starts[mine] + k] << np.uint64(k * int(WIDTHS[selector]))
    return words


def pack(values: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Pack unsigned integers of up to 64 bits."""
    values = np.asarray(values).astype(np.uint64)
    large = np.flatnonzero(values >> np.uint64(60))
    escaped = values[large]
    if len(large):
        values = values.copy()
        values[large] = 0
    blocks = [_pack_block(values[i : i + block_ids]) for i in range(0, len(values), block_ids)]
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype("<u4")
    header = _HEADER.pack(_NAME, len(values), block_ids, len(blocks), len(large))
    parts = [header, offsets.tobytes(), large.astype("<u8").tobytes(), escaped.astype("<u8").tobytes()]
    return b"".join(parts + [b.astype("<u8").tobytes() for b in blocks])


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The values from ``start`` to ``stop``, reading only the blocks that hold them."""
    name, n, block_ids, blocks, escapes = _HEADER.unpack_from(data)
    if name != _NAME:
        raise ValueError("not a packed run of ids")
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint64)
    at = _HEADER.size
    offsets = np.frombuffer(data, "<u4", blocks + 1, at)
    at += 4 * (blocks + 1)
    large, escaped = np.frombuffer(data, "<u8", 2 * escapes, at).reshape(2, -1)
    at += 16 * escapes
    first, last = start // block_ids, -(-stop // block_ids)
    words = np.frombuffer(data, "<u8", int(offsets[last] - offsets[first]), at + 8 * int(offsets[first]))
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    # The last word of a block may have room that its block doesn't use.
    ends = (offsets[first + 1 : last + 1] - offsets[first]).astype(np.int64) - 1
    places = np.cumsum(counts) - counts
    sizes = np.minimum(block_ids, n - np.arange(first, last) * block_ids)
    room = places[ends] + counts[ends] - np.concatenate([[0], places[ends[:-1] + 1]]) - sizes
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        mask = np.uint64((1 << width) - 1)
        for k in range(int(COUNTS[selector])):
            out[places[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    if room.any():
        keep = np.ones(len(out), bool)
        for end, extra in zip(places[ends] + counts[ends], room):
            keep[end - extra : end] = False
        out = out[keep]
    low = first * block_ids
    for i, v in zip(large, escaped):
        if low <= i < low + len(out):
            out[int(i) - low] = v
    return out[start - low : stop - low]


# Stands between words that are encoded together; it always is a token of its own between spaces.
_BETWEEN = "\x01"


class WordCache:
    """Token ids of texts, encoding each run of characters between spaces once.

    The tokenizer splits at white space before anything else, so a text's ids
    are those of its parts in a row.  New parts are encoded many at a time.
    """

    def __init__(self, path: str, limit: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        (self.between,) = self._ids(_BETWEEN)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        ids = self._ids(f" {_BETWEEN} ".join(parts))
        cuts = np.flatnonzero(ids == self.between)
        if len(cuts) != len(parts) - 1:  # a part holds the character itself
            return [self._ids(part).tobytes() for part in parts]
        data, starts, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
        return [data[a:b] for a, b in zip(starts, ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        for i in range(0, len(new), 100):
            some = new[i : i + 100]
            self.known.update(zip(some, self._encode_parts(some)))
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """One cache for all tasks that run in the same Python worker."""
    return WordCache(path)


RUNS = "part int, run int, ids_before long, ids array<long>, lengths array<long>, packed binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to ``path`` in ascending order of their ids.

    ``part`` and ``run`` give the order of the runs; ``ids_before`` counts the
    ids in earlier runs of the same part.
    """
    ordered = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered = ordered.withColumn("part", F.spark_partition_id())

    def encode(batches):
        coder, end = word_cache(tokenizer), np.array([end_id], "<u4").tobytes()
        run, before, part = 0, 0, 0
        ids: list = []
        codes: list[bytes] = []
        held = 0

        def packed():
            data = np.frombuffer(b"".join(codes), "<u4")
            lengths = [len(c) // 4 for c in codes]
            row = [[part], [run], [before], [ids], [lengths], [pack(data)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["part", "run", "ids_before", "ids", "lengths", "packed"])

        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.slice(i, 256)
                part = some.column(2)[0].as_py()
                for doc, code in zip(some.column(0).to_pylist(), coder.encode(some.column(1).to_pylist())):
                    ids.append(doc)
                    codes.append(code + end)
                    held += len(code) // 4 + 1
                    if held >= RUN_IDS:
                        yield packed()
                        run, before, held = run + 1, before + held, 0
                        ids, codes = [], []
        if ids:
            yield packed()

    ordered.mapInArrow(encode, RUNS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, tokens) of each document; ``tokens`` are little-endian 32-bit ids."""
    runs = spark.read.schema(RUNS).parquet(path)
    # One row for each written partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = runs.join(F.broadcast(starts), "part").select((F.col("first") + F.col("ids_before")).alias("first"), "ids", "lengths", "packed")

    def decode(batches):
        for batch in batches:
            for i in range(len(batch)):
                first, ids, lengths, packed = (c[i].as_py() for c in batch.columns)
                tokens = unpack(packed).astype("<u4")
                ends = np.cumsum(lengths)
                parts = [tokens[e - n : e].tobytes() for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(first + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                    [id_col, "start", "n_tokens", "tokens"],
                )

    return placed.mapInArrow(decode, f"{id_col} long, start long, n_tokens long, tokens binary")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(docs: DataFrame, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and give each document's place, length and checksum from them."""
    spark = docs.sparkSession
    path = path or f"{checkpoint_root(spark).rstrip('/')}/landfall/tokens/{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer or tokenizer_file(), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole corpus as token files, read back."""
    return encoded_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
