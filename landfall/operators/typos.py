"""Link names that differ by one typo, without comparing names pairwise.

A typo is a letter that is changed, missing or added, two neighbouring letters
that are swapped, or a missing blank.  Digits are never taken for typos, as
numbers tell models apart.  Every name gives one key for each typo it could
have, so that names with a key in common are one typo apart: the work grows
with the length of the names, and no candidates need checking.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.store import materialize

# With fewer letters, one typo away is mostly another word.
MIN_LETTERS = 4

# Names are hashed as polynomials; 127 bits leave no room for chance matches.
_PRIME, _BASE = (1 << 127) - 1, 0x5DEECE66D1B873593CC9E2D51F3A6C85

# Stand for a changed letter and for swapped ones; beyond all characters.
_ANY, _SWAPPED = 1 << 21, 1 << 22

NAME, SHORTER, PATTERN = 0, 1, 2

# Keys handed on at a time.
KEYS_IN_BATCH = 50_000


def _is_digit(char: str) -> bool:
    return char != " " and not char.isalpha()


def typo_keys(name: str) -> list[tuple[int, int]]:
    """(role, key): the name itself, the names it gives with a character less, and patterns.

    Names that share a ``PATTERN`` are one typo apart; so are a name's
    ``SHORTER`` key and the ``NAME`` that equals it.
    """
    codes = [ord(c) + 1 for c in name]
    n = len(codes)
    before, power = [0], [1]
    for c in codes:
        before.append((before[-1] * _BASE + c) % _PRIME)
        power.append(power[-1] * _BASE % _PRIME)

    def replaced(begin: int, end: int, *by: int) -> int:
        """The hash of the name with other codes in place of ``begin`` to ``end``."""
        value = before[begin]
        for c in by:
            value = (value * _BASE + c) % _PRIME
        rest = before[n] - before[end] * power[n - end]
        return (value * power[n - end] + rest) % _PRIME

    keys = {(NAME, before[n])}
    if sum(map(str.isalpha, name)) < MIN_LETTERS:
        return list(keys)
    for i, c in enumerate(name):
        between_digits = 0 < i < n - 1 and _is_digit(name[i - 1]) and _is_digit(name[i + 1])
        if (c.isalpha() or c == " ") and not between_digits:
            keys.add((SHORTER, replaced(i, i + 1)))
        if c.isalpha():
            keys.add((PATTERN, replaced(i, i + 1, _ANY)))
            if name[i + 1 : i + 2].isalpha() and name[i + 1] != c:
                pair = sorted(codes[i : i + 2])
                keys.add((PATTERN, replaced(i, i + 2, _SWAPPED + pair[0], _SWAPPED + pair[1])))
    return list(keys)


def typo_links(names: DataFrame, node: str, name: str) -> DataFrame:
    """(src, dst) links that join all names one typo apart; ``names`` has each name once.

    Names with a pattern in common are linked to the smallest node among them.
    """

    def table(spelt: list, nodes: pa.Array) -> pa.RecordBatch:
        at, roles, keys = zip(*spelt)
        columns = [pa.array(keys, pa.binary()), pa.array(roles, pa.int32()), nodes.take(pa.array(at))]
        return pa.RecordBatch.from_arrays(columns, ["key", "role", "node"])

    def spell(batches):
        for batch in batches:
            spelt: list = []
            for at, text in enumerate(batch["name"].to_pylist()):
                spelt += [(at, role, key.to_bytes(16, "big")) for role, key in typo_keys(text)]
                if len(spelt) >= KEYS_IN_BATCH:
                    yield table(spelt, batch["node"])
                    spelt = []
            if spelt:
                yield table(spelt, batch["node"])

    named = names.select(F.col(node).alias("node"), F.col(name).alias("name"))
    kind = named.schema["node"].dataType.simpleString()
    keys = materialize(named.mapInArrow(spell, f"key binary, role int, node {kind}"))
    hub = F.when(F.min("role") == PATTERN, F.min("node")).otherwise(F.max(F.when(F.col("role") == NAME, F.col("node"))))
    hubs = keys.groupBy("key").agg(hub.alias("dst"), F.count("*").alias("n")).where("n > 1 and dst is not null")
    return keys.join(hubs.select("key", "dst"), "key").where("node != dst").select(F.col("node").alias("src"), "dst")
