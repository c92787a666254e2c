"""Personal data: patterns, and a semi-Markov conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The random field then looks at the remaining words with digits or an ``@``.  It
scores whole candidate spans of up to six words by features of the span, and
dynamic programming picks the best boundaries and kinds together.  It learns from
the pattern matches of a sample, so it finds spans that resemble them, such as a
number with unusual separators.  Pattern matches always stay as they are.

Null texts count as empty and have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.training import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # place in KINDS, start, end

MARK = re.compile(r"[0-9@]")
MARKED_WORD = re.compile(r"[0-9@]\S*")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: later starts in it would end the same way.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LONGEST = 6
EDGES = " \t\r\n.,;:!?\"'()[]{}<>|#$%&*"


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The pattern matches, by kind and then by start."""
    if not MARK.search(text):
        return []
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            spans.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return spans


def span_features(span: str, words: int) -> np.ndarray:
    """Features of a whole candidate span."""
    core = span.strip(EDGES)
    digits = digits_of(core)
    others = len(core) - len(digits)
    n = len(digits)
    return np.array([
        1, "@" in core[1:-1], "." in core.partition("@")[2], core[:1] == "+", n >= 13 and passes_luhn(digits),
        core.count(".") == 3 and n == others + n - 3, n < 5, 5 <= n < 9, 9 <= n < 13, 13 <= n < 20, n >= 20,
        any(c.isalpha() for c in core), " " in core or "-" in core, others > n, words > 1, words > 3,
    ], dtype=float)


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an ``@``, as spans of words."""
    out: list[list[tuple[int, int]]] = []
    end = -2
    for match in MARKED_WORD.finditer(text):
        start = match.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        if start - end == 1 and out:
            out[-1].append((start, match.end()))
        else:
            out.append([(start, match.end())])
        end = match.end()
    return out


class SpanField:
    """Weights by kind and feature; words outside any span score 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), len(span_features("", 1))))

    def candidates(self, text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
        return {
            (i, j): span_features(text[words[i][0] : words[j - 1][1]], j - i)
            for i in range(len(words))
            for j in range(i + 1, min(i + LONGEST, len(words)) + 1)
        }

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best division of the words into spans, by dynamic programming."""
        scores = {place: self.weights @ x for place, x in self.candidates(text, words).items()}
        total, back = [0.0] * (len(words) + 1), [(0, -1)] * (len(words) + 1)
        for j in range(1, len(words) + 1):
            total[j], back[j] = total[j - 1], (j - 1, -1)
            for i in range(max(0, j - LONGEST), j):
                kind = int(np.argmax(scores[i, j]))
                if total[i] + scores[i, j][kind] > total[j]:
                    total[j], back[j] = total[i] + scores[i, j][kind], (i, kind)
        spans, j = [], len(words)
        while j:
            i, kind = back[j]
            if kind >= 0:
                start, end = words[i][0], words[j - 1][1]
                core = text[start:end]
                start += len(core) - len(core.lstrip(EDGES))
                spans.append((kind, start, start + len(core.strip(EDGES))))
            j = i
        return spans

    def fit(self, examples: list[tuple[str, list[tuple[int, int]], dict[tuple[int, int], int]]], steps: int = 60) -> None:
        """Raise the likelihood of the given divisions; each maps word ranges to kinds."""
        prepared = [(len(words), self.candidates(text, words), gold) for text, words, gold in examples]
        size = np.zeros_like(self.weights)
        for _ in range(steps if prepared else 0):
            slope = -0.01 * self.weights
            for n, features, gold in prepared:
                scores = {place: self.weights @ x for place, x in features.items()}
                ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i in range(max(0, j - LONGEST), j) for s in scores[i, j])])
                for i in range(n - 1, -1, -1):
                    behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j in range(i + 1, min(i + LONGEST, n) + 1) for s in scores[i, j])])
                for (i, j), x in features.items():
                    expected = -np.exp(ahead[i] + scores[i, j] + behind[j] - ahead[n])
                    if (i, j) in gold:
                        expected[gold[i, j]] += 1
                    slope += expected[:, None] * x
            size += slope**2
            self.weights += 0.5 * slope / np.sqrt(size + 1e-9)


def all_spans(text: str, field: SpanField) -> list[tuple[Span, bool]]:
    """Spans by kind and start, each with whether a pattern found it."""
    base = pattern_spans(text)
    taken = sorted(base, key=lambda s: s[1])
    added: list[Span] = []
    k = 0
    for words in regions(text) if MARK.search(text) else []:
        free: list[list[tuple[int, int]]] = [[]]
        for start, end in words:
            while k < len(taken) and taken[k][2] <= start:
                k += 1
            if any(s < end and e > start for _, s, e in taken[max(k - 2, 0) : k + 3]):
                free.append([])
            else:
                free[-1].append((start, end))
        added += [s for part in free if part for s in field.best(text, part)]
    clear = [s for s in added if s[2] > s[1] and not any(b[1] < s[2] and b[2] > s[1] for b in base)]
    return sorted([(s, True) for s in base] + [(s, False) for s in clear])


def fit_field(docs: DataFrame, text: str = "text", max_rows: int = 4_000, max_examples: int = 300) -> SpanField:
    """Learn from the pattern matches in about ``max_rows`` documents that hold digits or an ``@``.

    Runs of marked words are cut into regions of up to twelve.  At most
    ``max_examples`` regions come to the driver.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                base = pattern_spans(value)
                for words in (region[i : i + 12] for region in regions(value) for i in range(0, len(region), 12)):
                    start, end = words[0][0], words[-1][1]
                    touching = [(k, s, e) for k, s, e in base if s < end and e > start]
                    if end - start <= 300 and all(start <= s and e <= end for _, s, e in touching):
                        inside = [(k, s - start, e - start) for k, s, e in touching]
                        found.append((value[start:end], [v for s in inside for v in s]))
            yield pd.DataFrame(found, columns=["region", "spans"])

    marked = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = bounded_sample(marked, max_rows, "text").mapInPandas(examples, "region string, spans array<int>").dropDuplicates(["region"])
    # Half of the examples have a span, so that the kinds are seen often enough.
    rows = [r for has in (True, False) for r in found.where((F.size("spans") > 0) == has).orderBy(F.xxhash64("region")).limit(max_examples // 2).collect()]
    prepared = []
    for row in rows:
        (words,) = regions(row.region)
        gold: dict[tuple[int, int], int] = {}
        for kind, start, end in zip(row.spans[::3], row.spans[1::3], row.spans[2::3]):
            covered = [i for i, (s, e) in enumerate(words) if s < end and e > start]
            if covered and len(covered) <= LONGEST and not any(i < covered[-1] + 1 and j > covered[0] for i, j in gold):
                gold[covered[0], covered[-1] + 1] = kind
        prepared.append((row.region, words, gold))
    field = SpanField()
    field.fit(prepared)
    return field


def find_personal_data(docs: DataFrame, field: SpanField, text: str = "text", into: str = "personal") -> DataFrame:
    """Add an array of the spans found: ``kind``, ``start``, ``end`` (exclusive, in characters) and ``by_pattern``."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        def rows(value: str | None) -> list[dict]:
            return [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": base} for (k, s, e), base in all_spans(value or "", field)]

        return texts.map(rows)

    return docs.withColumn(into, find(F.col(text)))


def redact(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """Replace each span by its kind in brackets, such as ``[email]``. Null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def without(value: str | None) -> str | None:
            parts, done = [], 0
            for kind, start, end in sorted((s for s, _ in all_spans(value or "", field)), key=lambda s: s[1]):
                if end > done:
                    parts += [value[done:start], f"[{KINDS[kind]}]"]
                    done = end
            return value if not parts else "".join([*parts, value[done:]])

        return texts.map(without)

    return docs.withColumn(text, clean(F.col(text)))
