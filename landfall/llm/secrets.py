"""Find secrets in texts with one automaton for all rules.

Each rule is a regular expression over characters.  All rules are compiled
together: positions in the expressions become the states of one automaton
(subset construction), states that no text can tell apart are merged, and the
result is a flat array of transitions.  One pass over a text's bytes then
finds where a match of any rule ends.  A second small automaton per rule,
compiled from the expression read backwards, walks from that end to where the
match began.

Matches of a rule are leftmost and don't overlap.  A match ends where its rule
can't go on, so a rule should end in a repeated class, a fixed text, or
a class repeated a fixed number of times.

Defined results: a null text is an empty one; repeated rows are each scanned;
an empty table gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts

_TOKEN = "[A-Za-z0-9+/_.=-]"


@dataclass(frozen=True)
class Rule:
    """``pattern`` knows literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.

    A match must fit ``check``, a regular expression, as a whole; otherwise it
    is dropped, and the search goes on after it.
    """

    kind: str
    pattern: str
    check: str = ""


def _either_case(words: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in words)


#: The first three kinds are counted by the query; the others are found as well.
RULES = (
    Rule(
        "assign",
        f"({_either_case('password|passwd|secret|token|api_?key')})[\"']? *[:=] *[\"']?{_TOKEN}+",
        f"[A-Za-z_]+[\"']? *[:=] *[\"']?{_TOKEN}{{6,}}",
    ),
    Rule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    Rule("hex", "[0-9a-f]{24}[0-9a-f]*"),
    Rule("github", "gh[opsu]_[A-Za-z0-9]+", ".{40,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{20,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class _Positions:
    """An expression as positions that each match one byte, with what can follow each."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0
        self.chars: list[frozenset[int]] = []
        self.after: list[set[int]] = []
        self.optional, self.first, self.last = self._choice()

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _choice(self):
        optional, first, last = self._sequence()
        while self._peek() == "|":
            self.at += 1
            o, f, n = self._sequence()
            optional, first, last = optional or o, first | f, last | n
        return optional, first, last

    def _join(self, a, b):
        for p in a[2]:
            self.after[p] |= b[1]
        return a[0] and b[0], a[1] | b[1] if a[0] else a[1], a[2] | b[2] if b[0] else b[2]

    def _sequence(self):
        done = (True, set(), set())
        while self._peek() not in ("", "|", ")"):
            done = self._join(done, self._repeated())
        return done

    def _repeated(self):
        begin = self.at
        optional, first, last = self._atom()
        end, sign = self.at, self._peek()
        if sign == "{":
            close = self.text.index("}", self.at)
            times, whole = int(self.text[self.at + 1 : close]), (optional, first, last)
            for _ in range(times - 1):
                self.at = begin
                whole = self._join(whole, self._atom())
            self.at = close + 1
            return whole
        if sign and sign in "?*+":
            self.at = end + 1
            if sign != "?":
                for p in last:
                    self.after[p] |= first
            optional = optional or sign != "+"
        return optional, first, last

    def _atom(self):
        c = self._peek()
        self.at += 1
        if c == "(":
            inner = self._choice()
            self.at += 1
            return inner
        chars = {ord(c)}
        if c == "[":
            close = self.text.index("]", self.at + 1)
            body, chars = self.text[self.at : close], set()
            self.at, i = close + 1, 0
            while i < len(body):
                if i + 2 < len(body) and body[i + 1] == "-":
                    chars |= set(range(ord(body[i]), ord(body[i + 2]) + 1))
                    i += 3
                else:
                    chars.add(ord(body[i]))
                    i += 1
        self.chars.append(frozenset(chars))
        self.after.append(set())
        return False, {len(self.chars) - 1}, {len(self.chars) - 1}


@dataclass
class Automaton:
    """``table[state + group]`` is the next state, with states as multiples of the number of groups.

    ``groups`` maps each byte to its group.  States from ``accepting`` on end
    matches of the rules in ``ends``.
    """

    groups: bytes
    table: list[int]
    start: int
    accepting: int
    ends: dict[int, tuple[int, ...]]
    dead: int


def compile_automaton(expressions: list[_Positions], anywhere: bool, backwards: bool = False) -> Automaton:
    """Subset construction over the positions of all expressions, then minimisation."""
    chars, after, begin, final = [], [], set(), {}
    for number, e in enumerate(expressions):
        base = len(chars)
        chars += e.chars
        follow = [set() for _ in e.chars]
        for p, following in enumerate(e.after):
            for q in following:
                follow[q if backwards else p].add(p if backwards else q)
        after += [frozenset(base + q for q in f) for f in follow]
        begin |= {base + p for p in (e.last if backwards else e.first)}
        final |= {base + p: number for p in (e.first if backwards else e.last)}
    # Bytes that no position tells apart form a group.
    kinds: dict[tuple, int] = {}
    groups = bytes(kinds.setdefault(tuple(b in c for c in chars), len(kinds)) for b in range(256))
    sample = [groups.index(g) for g in range(len(kinds))]

    start = frozenset(begin)
    # A state is the set of positions that may match the next byte, with the rules that end here.
    numbers, queue, moves = {(start, ()): 0}, [(start, ())], []
    for ready, _ in queue:
        row = []
        for byte in sample:
            hit = [p for p in ready if byte in chars[p]]
            ahead = frozenset().union(*(after[p] for p in hit), start if anywhere else ())
            state = ahead, tuple(sorted({final[p] for p in hit if p in final}))
            if state not in numbers:
                numbers[state] = len(queue)
                queue.append(state)
            row.append(numbers[state])
        moves.append(row)
    # Merge states that end the same rules and lead to merged states, until nothing splits.
    merged = [hash(ends) for _, ends in queue]
    count = 0
    while True:
        ids: dict[tuple, int] = {}
        merged = [ids.setdefault((merged[i], *(merged[j] for j in row)), len(ids)) for i, row in enumerate(moves)]
        if len(ids) == count:
            break
        count = len(ids)
    first = {m: i for i, m in reversed(list(enumerate(merged)))}
    order = sorted(first, key=lambda m: (bool(queue[first[m]][1]), m))
    width = len(kinds)
    place = {m: i * width for i, m in enumerate(order)}
    table = [place[merged[j]] for m in order for j in moves[first[m]]]
    ends = {place[m]: queue[first[m]][1] for m in order if queue[first[m]][1]}
    dead = next((place[m] for m in order if not queue[first[m]][1] and all(merged[j] == m for j in moves[first[m]])), -1)
    return Automaton(groups, table, place[merged[0]], min(ends, default=len(table)), ends, dead)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        parsed = [_Positions(r.pattern) for r in rules]
        self.forward = compile_automaton(parsed, anywhere=True)
        self.backward = [compile_automaton([p], anywhere=False, backwards=True) for p in parsed]
        self.checks = [re.compile(r.check.encode()) if r.check else None for r in rules]

    def _begin(self, rule: int, data: bytes, end: int, least: int) -> int:
        """Where the longest match of ``rule`` that ends at ``end`` begins, not before ``least``; -1 if none does."""
        a = self.backward[rule]
        state, found = a.start, -1
        for i in range(end - 1, least - 1, -1):
            state = a.table[state + a.groups[data[i]]]
            if state == a.dead:
                break
            if state >= a.accepting:
                found = i
        return found

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) in bytes of all secrets, by start and rule."""
        a = self.forward
        table, accepting = a.table, a.accepting
        ends: list[tuple[int, int]] = []  # where a state that ends a match was entered
        state, i = a.start, 0
        for group in data.translate(a.groups):
            state = table[state + group]
            i += 1
            if state >= accepting:
                ends.append((i, state))
        last_end: dict[int, int] = {}
        runs: dict[int, int] = {}
        found = []
        for at, state in ends + [(len(data) + 2, -1)]:
            here = a.ends.get(state, ())
            for rule, end in list(runs.items()):
                if end < at - 1 or rule not in here:
                    del runs[rule]
                    begin = self._begin(rule, data, end, last_end.get(rule, 0))
                    if begin >= 0:
                        last_end[rule] = end
                        if not self.checks[rule] or self.checks[rule].fullmatch(data, begin, end):
                            found.append((begin, end, rule))
            for rule in here:
                runs[rule] = at
        return sorted(found, key=lambda s: (s[0], s[2]))


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte spans as spans of code points."""
    if data.isascii():
        return spans
    places = {}
    done = count = 0
    for at in sorted({p for s in spans for p in s[:2]}):
        count += len(data[done:at].decode("utf-8", "replace"))
        places[at] = count
        done = at
    return [(places[a], places[b], rule) for a, b, rule in spans]


def find_secrets(docs: DataFrame, carry: list[str], text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns ``carry`` with ``secrets``: kind, start and end (in code points) of each one found."""

    def begin():
        scan = scanner(rules)

        def compute(texts: pa.Array) -> list[list]:
            out = []
            for data in texts.cast(pa.binary()).to_pylist():
                spans = in_characters(data or b"", scan.scan(data or b""))
                out.append([{"kind": rules[r].kind, "start": a, "end": b} for a, b, r in spans])
            return [out]

        return compute

    return map_texts(docs, text_col, carry, "secrets array<struct<kind: string, start: int, end: int>>", begin)


def joined_spans(spans):
    """``kind:start:end`` of each span, joined by commas."""
    each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(each, ",")


def count_of_kind(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of these, and all spans."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"), ["doc_id"])
    basic = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[count_of_kind("secrets", k).alias(f"n_{k}") for k in basic],
        F.sha2(joined_spans(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )
