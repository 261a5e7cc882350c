"""Find personal data with patterns and a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. A semi-Markov model then reads the stretches of words that hold a
digit or an @ sign: it scores whole spans of up to `MOST_WORDS` words by
features of the complete span, and a dynamic program picks the boundaries
and kinds that score best together. It is trained on what the patterns find
and reject, and on the same data written in other ways, and adds the spans
that the patterns miss. Pattern matches always stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fightlake.llm.arrays import slices
from fightlake.session import materialize

KINDS = ("email", "ip", "card", "phone")
MOST_WORDS = 5

Span = tuple[int, int, int]  # start, kind, end

_TRIGGER = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches by start and kind, as code points with the end exclusive."""
    if not _TRIGGER.search(text):
        return []
    found = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            done = match.end()
        else:
            done = max(done, at)
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def stretches(text: str) -> list[tuple[int, str]]:
    """Neighbouring words that each hold a digit or an @ sign: (start, text)."""
    found: list[list[int]] = []
    done = 0
    while match := _TRIGGER.search(text, done):
        start = match.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = _WORD.match(text, start).end()
        if found and start - found[-1][1] == 1 and text[start - 1] == " ":
            found[-1][1] = end
        else:
            found.append([start, end])
        done = end
    return [(a, text[a:b]) for a, b in found]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation of the sentence around it."""
    while end > start and text[end - 1] in ".,;:!?\"')]}>":
        end -= 1
    while start < end and text[start] in "\"'[{<":
        start += 1
    return start, end


def span_features(span: str) -> tuple[bool, ...]:
    """What the model sees of a whole candidate span."""
    digits = "".join(_DIGIT.findall(span))
    plain = all(c in "0123456789+-(). " for c in span)
    parts = span.split(".")
    local, _, domain = span.partition("@")
    return (
        True,
        bool(local) and "." in domain.strip("."),
        span.count("@") == 1,
        "@" in span,
        plain,
        plain and len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts),
        plain and len(parts) == 4,
        plain and 9 <= len(digits) <= 12,
        plain and 9 <= len(digits) <= 15,
        plain and 12 <= len(digits) <= 19,
        plain and 12 <= len(digits) <= 19 and luhn(digits),
        span.startswith("+"),
        plain and "(" in span and ")" in span,
        plain and digits == span,
        len(digits) < 9,
        " " in span,
        any(c.isalpha() for c in span),
    )


def _candidates(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Number of words, and candidate spans (first word, last word + 1, start, end)."""
    words = [m.span() for m in _WORD.finditer(text)]
    spans = []
    for i in range(len(words)):
        for j in range(i + 1, min(i + MOST_WORDS, len(words)) + 1):
            start, end = _trimmed(text, words[i][0], words[j - 1][1])
            if start < end:
                spans.append((i, j, start, end))
    return len(words), spans


@dataclass
class SpanModel:
    """Weights of each kind for each feature; a word outside all spans scores 0."""

    weights: np.ndarray

    def best_spans(self, text: str) -> list[Span]:
        """The best-scoring division of a stretch into spans and other words."""
        n, spans = _candidates(text)
        if not spans:
            return []
        scores = np.array([span_features(text[a:b]) for *_, a, b in spans], float) @ self.weights.T
        kinds, scores = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        best, last = [0.0] * (n + 1), [-1] * (n + 1)
        # Candidates come by first word, so a span's start is settled before it.
        done = 0
        for number, (i, j, *_) in enumerate(spans):
            while done < i:
                done += 1
                if best[done - 1] >= best[done]:
                    best[done], last[done] = best[done - 1], -1
            if best[i] + scores[number] > best[j]:
                best[j], last[j] = best[i] + scores[number], number
        while done < n:
            done += 1
            if best[done - 1] >= best[done]:
                best[done], last[done] = best[done - 1], -1
        found, j = [], n
        while j:
            number = last[j]
            if number < 0:
                j -= 1
            else:
                j, _, start, end = spans[number]
                found.append((start, kinds[number], end))
        return found[::-1]


def _expected(n: int, spans: list, scores: np.ndarray) -> np.ndarray:
    """Probability of each candidate span and kind over all divisions of the words."""
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    by_start = sorted(range(len(spans)), key=lambda k: spans[k][0])
    by_end = sorted(range(len(spans)), key=lambda k: spans[k][1])
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[k][0]] + total[k] for k in by_end if spans[k][1] == j)])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[k][1]] + total[k] for k in by_start if spans[k][0] == i)])
    around = np.array([ahead[i] + behind[j] for i, j, *_ in spans]) - ahead[n]
    return np.exp(scores + around[:, None])


def fit(examples: list[tuple[str, list[Span]]], rounds: int = 150, rate: float = 0.5, decay: float = 1e-3) -> SpanModel:
    """Maximise the likelihood of the spans given for each stretch."""
    alike: Counter = Counter()
    for text, gold in examples:
        n, spans = _candidates(text)
        marked = {(a, b): kind for a, kind, b in gold}
        features = tuple(span_features(text[a:b]) for *_, a, b in spans)
        kinds = tuple(marked.get((a, b), -1) for *_, a, b in spans)
        alike[n, tuple((i, j) for i, j, *_ in spans), features, kinds] += 1
    weights = np.zeros((len(KINDS), len(span_features(""))))
    squares = np.full(weights.shape, 1e-6)
    cases = [(n, spans, np.array(f, float), np.eye(len(KINDS) + 1)[list(k)][:, :-1], np.log1p(c)) for (n, spans, f, k), c in alike.items() if spans]
    for _ in range(rounds if cases else 0):
        slope = -decay * weights * len(cases)
        for n, spans, features, gold, count in cases:
            slope += count * (gold - _expected(n, spans, features @ weights.T)).T @ features
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return SpanModel(weights)


def _rewritten(text: str, gold: list[Span]) -> list[tuple[str, list[Span]]]:
    """A stretch as it is, and with its phone or card written in another way."""
    out = [(text, gold)]
    if len(gold) == 1:
        start, kind, end = gold[0]
        span = text[start:end]
        other = span[1:] if KINDS[kind] == "phone" else ".".join(re.findall(".{1,4}", span)) if KINDS[kind] == "card" and span.isdecimal() else span
        if other != span:
            out.append((text[:start] + other + text[end:], [(start, kind, start + len(other))]))
    return out


_SPANS = "array<struct<start: long, kind: int, end: long>>"
_SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def _scan(docs: DataFrame) -> DataFrame:
    """(doc_id, found, stretches): pattern matches and the stretches that hold a digit or @, each with its own matches."""

    def run(batches):
        piece = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string()), ("found", _SPAN_LIST)]))
        for batch in slices(batches):
            found, pieces = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = sorted(pattern_spans(text))
                starts = [start for start, *_ in spans]
                found.append([_named(span) for span in spans])
                pieces.append([{"start": a, "text": t, "found": _inside(spans, starts, a, a + len(t))} for a, t in stretches(text)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SPAN_LIST), pa.array(pieces, piece)], ["doc_id", "found", "stretches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, found {_SPANS}, stretches array<struct<start: long, text: string, found: {_SPANS}>>"
    )


def _named(span: Span) -> dict[str, int]:
    return dict(zip(("start", "kind", "end"), span))


def _inside(spans: list[Span], starts: list[int], start: int, end: int) -> list[dict[str, int]]:
    """The spans of a stretch, counted from its start; `starts` are those of the sorted spans."""
    near = spans[bisect_left(starts, start) : bisect_left(starts, end)]
    return [_named((a - start, kind, b - start)) for a, kind, b in near if b <= end]


def personal_spans(docs: DataFrame, examples: int = 5000) -> DataFrame:
    """(doc_id, found, added) of every document: spans (start, kind, end).

    `found` has the pattern matches, `added` what the model finds beside
    them; both go by start, then kind, an index into `KINDS`. Offsets are
    code points of the whole text, ends exclusive. The model learns from
    about `examples` stretches, twice as many at most, taken by hash. Null and empty texts have no spans;
    each row is read on its own, so repeated ids do no harm.
    """
    scanned = materialize(_scan(docs), "personal-scan")
    every = scanned.select("doc_id", F.explode("stretches").alias("stretch")).filter(F.length("stretch.text") <= 200)
    one_in = max(1, every.count() // examples)
    sample = every.filter(F.pmod(F.xxhash64("doc_id", "stretch.start"), F.lit(one_in)) == 0).select("stretch.text", "stretch.found").collect()
    cases = []
    for row in sample:
        cases += _rewritten(row.text, [tuple(span) for span in row.found])
    model = docs.sparkSession.sparkContext.broadcast(fit(cases))

    @F.arrow_udf(_SPANS)
    def add(pieces: pa.Array) -> pa.Array:
        out = []
        for parts in pieces.to_pylist():
            new = []
            for part in parts:
                start = part["start"]
                for a, kind, b in model.value.best_spans(part["text"]):
                    if not any(a < span["end"] and span["start"] < b for span in part["found"]):
                        new.append({"start": start + a, "kind": kind, "end": start + b})
            out.append(new)
        return pa.array(out, _SPAN_LIST)

    return scanned.select("doc_id", "found", add("stretches").alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
