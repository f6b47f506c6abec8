"""Drop lines that repeat across documents, keeping the texts where they are.

Every line becomes a 64-bit hash with its document and position.  These
records are partitioned by ranges of (hash, document, position) and sorted,
so equal lines stand together, the first occurrence first, and a line that
half of all documents hold is spread over as many partitions as it fills.
One pass over each partition decides its lines with a bounded memory.  Only
lines at the edges of a partition need to know of the next one; they are few
and are settled by a small join.

What comes back is one compressed bitmap for each document that loses lines,
not its text.

Defined results: a null text is an empty one, with one empty line; a text of
any length is read whole; blank lines are never dropped; rows that repeat both id and text count as one
document; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.sources.store import materialize

BLANKS = b" \t\n\x0b\x0c\r"
ORDER = ["line", "id", "version", "position"]


def line_keys(text: bytes) -> list[bytes]:
    """Each line without blanks at both ends and with A-Z in lower case."""
    return [line.strip(BLANKS).lower() for line in text.split(b"\n")]


def _occurrences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def begin():
        def hashed(texts: pa.Array) -> list[list]:
            out = []
            for text in texts.cast(pa.binary()).to_pylist():
                keys = enumerate(line_keys(text or b""))
                out.append([{"line": xxhash.xxh3_64_intdigest(k) - (1 << 63), "position": i} for i, k in keys if k])
            return [out]

        return hashed

    versioned = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = map_texts(versioned, "text", ["id", "version"], "lines array<struct<line: bigint, position: int>>", begin)
    return lines.select("id", "version", F.inline("lines")).select(*ORDER)


def _edges_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _decide(batches, least: int, keep_first: bool):
    """Stream one sorted partition: the lines to drop, and those to settle.

    ``settled`` is false for lines of the first or last run whose number of
    documents may be completed by another partition.  A negative position
    says that the line reached ``least`` documents here; -1 - position is that
    of its first occurrence in this partition.
    """
    schema = pa.schema([("line", pa.int64()), ("id", pa.int64()), ("version", pa.int64()), ("position", pa.int32()), ("settled", pa.bool_())])

    def rows(table: pa.Table, mask: np.ndarray, settled: bool):
        picked = table.filter(pa.array(mask))
        return picked.append_column("settled", pa.array(np.full(len(picked), settled))).cast(schema).to_batches()

    def reached(heads: pa.Table):
        marks = pa.array(-1 - heads["position"].to_numpy())
        marked = heads.set_column(heads.column_names.index("position"), "position", marks)
        return marked.append_column("settled", pa.array(np.zeros(len(heads), bool))).cast(schema).to_batches()

    first_line = open_line = None  # the partition's first line; a line already known to reach ``least``
    held: pa.Table | None = None  # the last run so far, with fewer than ``least`` documents
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        if open_line is not None:
            same = table["line"].to_numpy() == open_line
            yield from rows(table, same, True)
            table = table.filter(pa.array(~same))
            if not len(table):
                continue
            open_line = None
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        line = table["line"].to_numpy()
        ids = table["id"].fill_null(-(1 << 63)).to_numpy()
        if first_line is None:
            first_line = line[0]
        run = np.cumsum(_edges_of_runs(line)) - 1
        documents = np.bincount(run[_edges_of_runs(line, ids, table["version"].to_numpy())])
        many = documents >= least
        last = run == run[-1]
        drop = many[run]
        if keep_first:
            # Whether the first line of the partition has earlier occurrences is settled later.
            starts = _edges_of_runs(line)
            yield from rows(table, drop & starts & (line == first_line), False)
            drop = drop & ~starts
        yield from rows(table, drop, True)
        at_edge = [x for x in (0, len(many) - 1) if many[x] and (x or line[0] == first_line)]
        if at_edge:
            heads = np.searchsorted(run, sorted(set(at_edge)))
            yield from reached(table.take(pa.array(heads)))
        if len(many) > 1 and not many[0] and line[0] == first_line:
            yield from rows(table, run == 0, False)
        held = None
        if many[-1]:
            open_line = line[-1]
        else:
            held = table.filter(pa.array(last))
    if held is not None:
        yield from rows(held, np.ones(len(held), bool), False)


def dropped_lines(
    docs: DataFrame, min_documents: int, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, version, bitmap) of each document that loses lines.

    Lines found in at least ``min_documents`` documents are dropped, all of
    them or, with ``keep_first``, all but the first occurrence by id and
    position.  ``version`` is the text's xxhash64; :func:`kept` reads bitmaps.
    """
    occurrences = materialize(_occurrences(docs, id_col, text_col))
    in_order = occurrences.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    decided = materialize(
        in_order.mapInArrow(
            lambda batches: _decide(batches, min_documents, keep_first),
            "line long, id long, version long, position int, settled boolean",
        )
    )
    # A few rows for each partition.
    edge = decided.where(~F.col("settled"))
    document = F.when(F.col("position") >= 0, F.struct("id", "version"))
    position = F.when(F.col("position") < 0, -1 - F.col("position")).otherwise(F.col("position"))
    place = F.struct("id", "version", position.alias("position"))
    frequent = edge.groupBy("line").agg(
        F.count_distinct(document).alias("documents"), F.max(F.col("position") < 0).alias("reached"), F.min(place).alias("first")
    ).where(F.col("reached") | (F.col("documents") >= min_documents))
    late = edge.where(F.col("position") >= 0).join(frequent, "line")
    if keep_first:
        late = late.where(F.struct("id", "version", "position") != F.col("first"))
    drops = decided.where("settled").select("id", "version", "position").unionByName(late.select("id", "version", "position"))
    by_document = drops.groupBy("id", "version").agg(F.collect_set("position").alias("positions"))

    def pack(batches):
        for b in batches:
            maps = [bitmap(np.array(p, dtype=np.int64)) for p in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(maps, pa.binary())], ["id", "version", "bitmap"])

    return by_document.mapInArrow(pack, "id long, version long, bitmap binary")


def bitmap(positions: np.ndarray) -> bytes:
    """Compressed bits, one for each line up to the byte of the last dropped one: 1 keeps the line."""
    keep = np.ones(int(positions.max()) // 8 * 8 + 8, bool)
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def kept(lines: list, bits: bytes | None) -> list:
    """The lines that a bitmap keeps; lines beyond its end stay."""
    if bits is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(keep) or keep[i]]


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, bitmap) of every row of ``docs``; the bitmap is null where all lines stay."""
    left = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_version"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version"))
    return left.join(bitmaps, same, "left").select(F.col("_id").alias(id_col), F.col("_text").alias(text_col), "bitmap")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, its lines, those found in ten or more documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    marked = with_bitmaps(docs, dropped_lines(docs, min_documents=10))

    def digest(batches):
        for b in batches:
            out = []
            for text, bits in zip(b.column(1).cast(pa.binary()).to_pylist(), b.column(2).to_pylist()):
                lines = (text or b"").split(b"\n")
                stay = kept(lines, bits)
                out.append((len(lines), len(lines) - len(stay), hashlib.sha256(b"\n".join(stay)).hexdigest()))
            n, dropped, sha = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(sha, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    return marked.mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
