"""Run numpy or Python code over the whole texts of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts handled at a time; a longer text is handled alone.
SLICE_BYTES = 2_000_000


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of texts of about ``size`` bytes."""
    lengths = pc.binary_length(texts).fill_null(0).to_pylist()
    first, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield texts.slice(first, i - first)
            first, total = i, 0
        total += n
    if first < len(lengths):
        yield texts.slice(first)


def map_texts(
    docs: DataFrame,
    text_col: str,
    carry: list[str],
    fields: str,
    begin: Callable[[], Callable[[pa.Array], list[list]]],
) -> DataFrame:
    """The columns ``carry`` and, for each text, the columns ``fields``.

    ``begin`` runs once in each task; what it returns is called with runs of
    texts (nulls included) and gives a list of values for each field.
    """
    names = [f"_c{i}" for i in range(len(carry))]
    source = docs.select(*[F.col(c).alias(n) for c, n in zip(carry, names)], F.col(text_col).alias("_text"))
    added = StructType.fromDDL(fields)
    schema = StructType(source.schema.fields[:-1] + added.fields)
    from pyspark.sql.pandas.types import to_arrow_schema

    types = [f.type for f in to_arrow_schema(added)]

    def run(batches):
        compute = begin()
        for batch in batches:
            done = 0
            for texts in slices(batch.column(len(names))):
                rest = [c.slice(done, len(texts)) for c in batch.columns[:-1]]
                values = [pa.array(v, t) for v, t in zip(compute(texts), types)]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(rest + values, schema.names)

    out = source.mapInArrow(run, schema)
    return out.toDF(*carry, *added.names)
