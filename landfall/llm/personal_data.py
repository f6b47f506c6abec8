"""Find personal data by scoring candidate spans and choosing the best set of them.

The model scores whole candidate spans, not single characters: how a span
looks, how long it is, how many digits it has, whether its check digit or its
parts are right, and which words stand before it.  Candidates may overlap;
dynamic programming over them picks the set of spans and types with the best
total score, jointly choosing boundaries and kinds.  An entity has at most
``MAX_LENGTH`` characters, which bounds the work.

Spans that fit the strict form of an e-mail address, an IP address, a payment
card or a phone number are always reported.  They also teach the model, a
semi-Markov conditional random field: as they stand, and once more written in
a looser way, as a phone number without its country code or an address with
``(at)``.  So it learns to find entities that the strict forms miss.  Fitting
makes the true set of spans likely among all sets of candidates that don't
overlap.  It uses a bounded sample of the texts; every text is searched.

Defined results: a null text is an empty one; a text of any length is searched
whole; repeated rows are each searched; an empty table gives no rows; without
any strict span to learn from, only strict spans are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.llm.secrets import count_of_kind, joined_spans

KINDS = ("email", "ip", "card", "phone")

# Longest entity that the model adds; strict spans may be longer.
MAX_LENGTH = 80

# No kind of number has more digits than a payment card.
MAX_DIGITS = 19

# Texts that the model is fitted on.
SAMPLE_ROWS = 4000

# Groups of overlapping candidates in these texts that the model is fitted on.
SAMPLE_GROUPS = 10_000

# Where fitting cuts a longer group, such as a table of numbers, in characters.
GROUP_LENGTH = 160

# A span is added if its score beats leaving its characters out by this much.
MARGIN = 2.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Longer numbers, and what can stand for the ``@`` of an address, for the model to judge.
_NUMBERS = re.compile(r"[(+]?[0-9][0-9 ().-]*[0-9]")
_PIECE = re.compile(r"[^ ]+")
_AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?")
_NAME_END = re.compile(r"[A-Za-z0-9._%+-]{1,40}\Z")
_HOST = re.compile(r"[A-Za-z0-9.-]{3,40}")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int, str]

#: Overlapping candidates by end: begin, end, true kind or an empty string, and features.
Example = list[tuple[int, int, str, list[str]]]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def emails(text: str) -> list[Span]:
    """Addresses, found from their ``@`` so that long runs of letters cost nothing."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        host = _DOMAIN.match(text, at + 1) if begin < at else None
        if host:
            out.append((begin, host.end(), "email"))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    return out


def addresses(text: str) -> list[Span]:
    """Four runs of digits joined by dots; matches with a part above 255 are dropped."""
    out: list[Span] = []
    parts: list[tuple[int, int]] = []
    for m in _DIGITS.finditer(text) if text.count(".") > 2 else ():
        joined = parts and m.start() == parts[-1][1] + 1 and text[parts[-1][1]] == "."
        parts = [*parts, m.span()] if joined else [m.span()]
        if len(parts) == 4:
            # A part of more digits can still be small, with zeros in front.
            if all(len(p := text[a:b].lstrip("0")) <= 3 and int(p or 0) <= 255 for a, b in parts):
                out.append((parts[0][0], parts[-1][1], "ip"))
            parts = []
    return out


def strict_spans(text: str) -> list[Span]:
    """All spans of the strict forms, leftmost and not overlapping within a kind."""
    out = emails(text) + addresses(text)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append((*m.span(), "card"))
    if "+" in text:
        out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def features(text: str, span: tuple[int, int]) -> list[str]:
    """What a whole span looks like and what stands before it."""
    part = text[span[0] : span[1]]
    digits = _digits(part)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "0", part))
    before = _WORD.findall(text[max(0, span[0] - 30) : span[0]])[-1:]
    return [
        "always",
        f"shape={shape}" if len(shape) <= 12 else "shape=long",
        f"digits={len(digits)}",
        f"groups={len(_DIGITS.findall(part))}",
        f"at={'@' in part}",
        f"dots={min(part.count('.'), 4)}",
        f"luhn={len(digits) > 11 and luhn(digits)}",
        f"opens={part[0] if not part[0].isalnum() else 'a' if part[0].isalpha() else '0'}",
        f"before={before[0].lower() if before else ''}",
        f"left={_class(text[max(0, span[0] - 3) : span[0]].rstrip()[-1:])}",
        f"right={_class(text[span[1] : span[1] + 3].lstrip()[:1])}",
    ]


def _class(char: str) -> str:
    """Letters and digits by kind; other characters stand for themselves."""
    return "0" if char.isdigit() else "a" if char.isalpha() else char


def loosened(text: str, span: Span) -> tuple[str, tuple[int, int]] | None:
    """The text with an entity written in a looser way, and where it stands then."""
    begin, end, kind = span
    part = text[begin:end]
    looser = {
        "phone": re.sub(r"^\+[0-9]+[ -]?", "", part),
        "email": part.replace("@", "(at)"),
        "card": re.sub(r"([0-9]{4})(?=[0-9])", r"\1.", _digits(part)),
    }.get(kind, part)
    if looser == part or len(looser) < 7:
        return None
    return text[:begin] + looser + text[end:], (begin, begin + len(looser))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans for the model to judge: loose matches, and of a run of numbers every part between two blanks."""
    found = set()
    for m in _NUMBERS.finditer(text):
        pieces = [p.span() for p in _PIECE.finditer(text, *m.span())]
        digits = [0, *accumulate(len(_digits(text[a:b])) for a, b in pieces)]
        for i, (begin, _) in enumerate(pieces):
            for j, (_, end) in enumerate(pieces[i : i + MAX_LENGTH], i + 1):
                if end - begin > MAX_LENGTH or digits[j] - digits[i] > MAX_DIGITS:
                    break
                found.add((begin, end))
    for m in _AT.finditer(text):
        name = _NAME_END.search(text[max(0, m.start() - 40) : m.start()])
        host = _HOST.match(text, m.end())
        if name and host:
            found.add((m.start() - len(name[0]), host.end()))
    return sorted(s for s in found if 7 <= s[1] - s[0] <= MAX_LENGTH)


def decode(text: str, weights: dict[tuple[str, str], float], spans: list[tuple[int, int]]) -> list[Span]:
    """The best-scoring set of candidates that don't overlap, with their kinds."""
    scored = []
    for span in spans:
        seen = features(text, span)
        score, kind = max((sum(weights.get((k, f), 0.0) for f in seen), k) for k in KINDS)
        scored.append((span[1], span[0], score - MARGIN, kind))
    scored.sort()
    ends = [s[0] for s in scored]
    best, choice = [0.0], []
    for i, (end, begin, score, _) in enumerate(scored):
        before = int(np.searchsorted(ends[:i], begin, side="right"))
        take = best[before] + score
        choice.append(before if take > best[i] else -1)
        best.append(max(best[i], take))
    out, i = [], len(scored)
    while i:
        if choice[i - 1] >= 0:
            end, begin, _, kind = scored[i - 1]
            out.append((begin, end, kind))
            i = choice[i - 1]
        else:
            i -= 1
    return out[::-1]


def _truth(text: str) -> dict[tuple[int, int], str]:
    """The strict spans that a set of segments can hold: of two that overlap, the first."""
    out, done = {}, 0
    for begin, end, kind in strict_spans(text):
        if begin >= done and end - begin <= MAX_LENGTH:
            out[begin, end] = kind
            done = end
    return out


def _groups(text: str, truth: dict[tuple[int, int], str]) -> list[list[tuple[int, int]]]:
    """Candidates and true spans, by end, in groups that don't overlap each other."""
    groups, done = [], 0
    for span in sorted({*candidates(text), *truth}):
        if span[0] >= done or span[1] - groups[-1][0][0] > GROUP_LENGTH:
            groups.append([])
        groups[-1].append(span)
        done = max(done, span[1])
    return [sorted(g, key=lambda s: (s[1], s[0])) for g in groups]


def examples(text: str) -> list[Example]:
    """What the model learns from a text: groups of overlapping candidates, with the true kind of each.

    Every strict span also gives a group in which it is written in a looser way.
    """
    truth = _truth(text)
    out = [[(*s, truth.get(s, ""), features(text, s)) for s in g] for g in _groups(text, truth)]
    for (a, b), kind in truth.items():
        first = max(0, a - GROUP_LENGTH)
        other = loosened(text[first : b + GROUP_LENGTH], (a - first, b - first, kind))
        if other:
            near, span = other
            known = {s: k for s, k in _truth(near).items() if s[1] <= span[0] or span[1] <= s[0]} | {span: kind}
            out += [[(*s, known.get(s, ""), features(near, s)) for s in g] for g in _groups(near, known) if span in g]
    return out


class Segmentations:
    """All sets of non-overlapping candidates of many groups, summed by dynamic programming.

    ``groups`` lists the (begin, end) of each group's candidates by end.  The
    groups are walked side by side, one candidate of each at a time.
    """

    def __init__(self, groups: list[list[tuple[int, int]]]):
        sizes = np.array([len(g) for g in groups])
        rows, sums = np.cumsum(sizes) - sizes, np.cumsum(sizes + 1) - sizes - 1
        before = np.array([bisect_right([s[1] for s in g[:i]], s[0]) for g in groups for i, s in enumerate(g)])
        self._steps = []
        for i in range(sizes.max()):
            open_groups = np.flatnonzero(sizes > i)
            row = rows[open_groups] + i
            self._steps.append((row, sums[open_groups] + i, sums[open_groups] + before[row]))
        self._last = sums + sizes

    def sum(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log of the summed exponential scores of each group's sets, and how likely each candidate is in one."""
        total = np.zeros(self._last[-1] + 1)
        for row, skip, take in self._steps:
            total[skip + 1] = np.logaddexp(total[skip], total[take] + scores[row])
        flow, chance = np.zeros_like(total), np.empty_like(scores)
        flow[self._last] = 1.0
        for row, skip, take in reversed(self._steps):
            chance[row] = flow[skip + 1] * np.exp(total[take] + scores[row] - total[skip + 1])
            flow[skip] += flow[skip + 1] - chance[row]
            flow[take] += chance[row]
        return total[self._last], chance


def fit(groups: list[Example], rounds: int = 150, rate: float = 0.5, decay: float = 1e-3) -> dict[tuple[str, str], float]:
    """Weights of (kind, feature) that make the true segmentation of every group likely among all of them.

    A segmentation is a set of candidates that don't overlap, each with a
    kind; its score is the sum of theirs, and leaving characters out scores
    nothing.  So candidates compete with all that they overlap.
    """
    counts = Counter(tuple((a - g[0][0], b - g[0][0], kind, tuple(seen)) for a, b, kind, seen in g) for g in groups)
    rows = [row for g in counts for row in g]
    if not any(kind for _, _, kind, _ in rows):
        return {}
    names = sorted({f for *_, seen in rows for f in seen})
    number = {f: i for i, f in enumerate(names)}
    x = np.array([[number[f] for f in seen] for *_, seen in rows])
    true = np.array([[kind == k for k in KINDS] for _, _, kind, _ in rows], dtype=float)
    share = np.repeat(np.array(list(counts.values())) / len(groups), [len(g) for g in counts])
    sets = Segmentations([[row[:2] for row in g] for g in counts])
    w = np.zeros((len(KINDS), len(names)))
    squares = np.full_like(w, 1e-8)
    for _ in range(rounds):
        z = np.stack([v[x].sum(axis=1) for v in w], axis=1)
        best = np.logaddexp.reduce(z, axis=1)
        _, chance = sets.sum(best)
        miss = (chance[:, None] * np.exp(z - best[:, None]) - true) * share[:, None]
        slope = decay * w
        for k, column in enumerate(miss.T):
            slope[k] += np.bincount(x.ravel(), np.repeat(column, x.shape[1]), len(names))
        squares += slope * slope
        w -= rate * slope / np.sqrt(squares)
    return {(k, f): float(w[j, i]) for i, f in enumerate(names) for j, k in enumerate(KINDS)}


def learn(docs: DataFrame, text_col: str = "text", rows: int = SAMPLE_ROWS) -> dict[tuple[str, str], float]:
    """Fit the model on ``SAMPLE_GROUPS`` groups of about ``rows`` texts, both chosen by a hash."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    step = max(1, docs.count() // rows)
    sample = texts.where(F.pmod(F.xxhash64(F.lit(11), "text"), F.lit(step)) == 0)

    def begin():
        def compute(column: pa.Array) -> list[list]:
            names = ("begin", "end", "kind", "seen")
            return [[[[dict(zip(names, s)) for s in g] for g in examples(t)] for t in column.to_pylist()]]

        return compute

    kind = "found array<array<struct<begin: int, end: int, kind: string, seen: array<string>>>>"
    groups = map_texts(sample, "text", [], kind, begin).select(F.explode("found").alias("spans"))
    chosen = groups.orderBy(F.xxhash64("spans"), "spans").limit(SAMPLE_GROUPS)
    return fit([[tuple(s) for s in r.spans] for r in chosen.collect()])


def find_personal_data(docs: DataFrame, weights: dict, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` with ``entities``: kind, start, end and whether the strict form holds."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def begin():
        known = shared.value

        def compute(texts: pa.Array) -> list[list]:
            out = []
            for text in texts.to_pylist():
                text = text or ""
                strict = strict_spans(text)
                free = [s for s in candidates(text) if all(s[1] <= a or b <= s[0] for a, b, _ in strict)] if known else []
                spans = [(*s, True) for s in strict] + [(*s, False) for s in decode(text, known, free)]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"kind": k, "start": a, "end": b, "strict": sure} for a, b, k, sure in spans])
            return [out]

        return compute

    kind = "entities array<struct<kind: string, start: int, end: int, strict: boolean>>"
    return map_texts(docs, text_col, carry, kind, begin)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict spans, a digest of these, and all spans."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = find_personal_data(docs, learn(docs), ["doc_id"])
    strict = F.filter("entities", lambda e: e["strict"])
    return found.select(
        "doc_id",
        *[count_of_kind(strict, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined_spans(strict), 256).alias("base_sha256"),
        joined_spans(F.col("entities")).alias("spans"),
    )
