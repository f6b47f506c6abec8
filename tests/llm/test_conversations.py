"""Repair of conversations against a search over all edits, on chat turns made up here."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from landfall.llm import conversations

BLANK = "\t\n\v\f\r "
SCHEMA = "conv_id long, turn long, role string, text string, place string, kind string"


def brute_force(turns: list[tuple]) -> tuple:
    """The report on one conversation of (turn, role, text) in order, from its definition."""
    seen, kinds = set(), []
    for _, role, text in turns:
        body = text.strip(BLANK)
        kind = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(kind)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        options = []
        if i == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        new = "u" if last != "u" else "a"
        if inserted < 2:
            cost, audit, out = best(i, new, inserted + 1)
            options.append((cost + 3, "I" + audit, ((new, None),) + out))
        if i < len(turns):
            cost, audit, out = best(i + 1, last, 0)
            options.append((cost + 4, "D" + audit, out))
            if kinds[i] not in ("blank", "duplicate"):
                extra = 3 * (kinds[i] == "truncated")
                cost, audit, out = best(i + 1, new, 0)
                options.append((cost + 3 + extra, "R" + audit, ((new, i),) + out))
                initial = turns[i][1][:1]
                if initial and initial in follows[last]:
                    cost, audit, out = best(i + 1, initial, 0)
                    options.append((cost + extra, "K" + audit, ((None, i),) + out))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    cost, audit, out = best(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    lines = [f"{names.get(role) or turns[i][1]}:{'' if i is None else turns[i][2]}" for role, i in out]
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up_turns(seed: int) -> dict[int, list[tuple]]:
    r = random.Random(seed)
    texts = ["Hello.", "Why?", "no end", "", " \n", "Yes!", "And then  ", "é. ", "A line\nand another."]
    out = {}
    for conv in range(120):
        n = r.choice([1, 2, 3, 5, 8, 40])
        numbers = sorted(r.sample(range(2 * n), n))
        roles = [r.choice(["system", "user", "assistant", "assistant", "user", "tool", " "]) if r.random() < 0.4 else ("user", "assistant")[k % 2] for k in range(n)]
        out[conv] = [(t, role, r.choice(texts) + (str(k) + r.choice([".", ""]) if r.random() < 0.7 else "")) for k, (t, role) in enumerate(zip(numbers, roles))]
    return out


@pytest.mark.parametrize("chunk_bits", [12, 1])
def test_reports_equal_a_search_over_all_edits(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    made_up = made_up_turns(chunk_bits)
    rows = [(conv, *turn, "x", None) for conv, turns in made_up.items() for turn in turns]
    rows += [(None, 1, "user", "Lost.", "x", "y")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.audited(table).collect()}
    assert got == {conv: brute_force(turns) for conv, turns in made_up.items()}


def test_null_and_repeated_turns(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 5, "assistant", "So?"), (2, None, "user", None)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in conversations.audited(table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].cost, got[1].audit) == (1, 1, 1, 8, "DKDK")
    assert (got[2].gaps, got[2].audit) == (0, "D")
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_turns(spark):
    assert conversations.audited(spark.createDataFrame([], SCHEMA)).collect() == []
