"""Personal data by patterns and a skip-chain conditional random field.

Patterns find mail addresses, IP addresses, card numbers and phone numbers.
People also write the same datum again in a spelling that no pattern accepts,
such as a phone number without its plus sign. So the spans of a document, its
runs of the same digits with any blanks and punctuation between them, and its
tokens with the same mail name become nodes of a random field. Skip edges join each repeat, however far apart, to the one before
it and to a span that a pattern found, and loopy message passing lets the found
labels reach them. Tokens that end up with a label are
added; spans found by patterns always stay. Nodes without a repeat cannot
change, so documents without one need no inference.

Defined cases: null and empty texts have no spans; spans of different kinds may
overlap; each repeat is reported once.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.batches import with_text_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9](?:[^\s@]*[A-Za-z0-9])?")
NOT_DIGIT = re.compile("[^0-9]+")
DIGITS = re.compile("(?<![A-Za-z0-9])[0-9]+(?![A-Za-z0-9])")
BETWEEN_DIGITS = re.compile(r"(?:[^\w@]|_)+")

Span = tuple[int, int, int, bool]  # number of the kind, start, end, found by a pattern


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address is sought from its @, so long runs of letters cost one pass."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def pattern_spans(text: str) -> list[Span]:
    found = [(0, a, b, True) for a, b in _emails(text)]
    if not DIGIT.search(text):
        return found
    found += [(1, m.start(), m.end(), True) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end(), True))
    found += [(3, m.start(), m.end(), True) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class SkipChainField:
    """Log-odds: how much a token that no pattern accepts leans to no label, and
    how much two spellings of one datum lean to the same label."""

    none: float = 3.0
    same: float = 5.0

    def label(self, known: np.ndarray, pairs: np.ndarray, rounds: int = 20) -> np.ndarray:
        """Labels of all nodes (0: none) by loopy sum-product messages. `known`
        has the label of each node, 0 for open ones; `pairs` the skip edges."""
        states = len(KINDS) + 1
        own = np.zeros((len(known), states))
        own[:, 0] = self.none
        fixed = known > 0
        own[fixed] = -50.0
        own[fixed, known[fixed]] = 0.0
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(pairs))
        messages, belief = np.zeros((len(source), states)), own
        agree = np.exp(self.same) - 1
        for _ in range(rounds):
            # Found labels are given: no number of repeats outvotes them.
            sent = np.where(fixed[source, None], own[source], belief[source] - messages[back])
            sent = np.exp(sent - sent.max(1, keepdims=True))
            new = np.log(sent.sum(1, keepdims=True) + agree * sent)
            new -= new.max(1, keepdims=True)
            done = np.abs(new - messages).max(initial=0) < 1e-3
            messages = new
            belief = own.copy()
            np.add.at(belief, target, messages)
            if done:
                break
        return belief.argmax(1)


def _names(text: str, span: Span) -> list[str]:
    """What identifies a datum in any spelling: its digits, or its mail name."""
    kind, start, end, _ = span
    if kind == 0:
        name = text[start : text.index("@", start)].lower()
        return [name] if len(name) > 5 and not name.isalpha() else []
    digits = NOT_DIGIT.sub("", text[start:end])
    return [digits] if len(digits) > 6 else []


def _respelled(text: str, names: Collection[str]) -> Iterator[tuple[int, int, str]]:
    """Start, end and name of the places that spell one of `names` in any way."""
    for token in TOKEN.finditer(text):
        name = token[0].lower()
        if name in names and not name.isdigit():
            yield token.start(), token.end(), name
    longest = max((len(n) for n in names if n.isdigit()), default=0)
    if not longest:
        return
    groups, joined = [m.span() for m in DIGITS.finditer(text)], []
    for (_, end), (start, _) in pairwise(groups):
        joined.append(BETWEEN_DIGITS.fullmatch(text, end, start) is not None)
    first = 0
    while first < len(groups):
        digits, last, found = "", first, None
        while len(digits) < longest:
            digits += text[slice(*groups[last])]
            if digits in names:
                found = last, digits
            if last == len(joined) or not joined[last]:
                break
            last += 1
        if found:
            yield groups[first][0], groups[found[0]][1], found[1]
        first = found[0] + 1 if found else first + 1


def find(texts: list[str | None], field: SkipChainField) -> list[list[Span]]:
    """Spans of each text by kind and start. The repeats of all texts are solved
    together, as one graph without edges between texts."""
    spans = [pattern_spans(t) if t else [] for t in texts]
    known, pairs, places = [], [], []
    for number, (text, found) in enumerate(zip(texts, spans, strict=True)):
        last: dict[str, int] = {}
        for span in found:
            for name in _names(text, span):
                node = len(known)
                known.append(span[0] + 1)
                places.append(None)
                if name in last:
                    pairs.append((last[name], node))
                last[name] = node
        if not last:
            continue
        by_pattern = dict(last)
        taken = sorted((s, e) for _, s, e, _ in found)
        starts, until = [s for s, _ in taken], np.maximum.accumulate([e for _, e in taken])
        free = 0
        for start, end, name in sorted(_respelled(text, by_pattern.keys())):
            before = int(np.searchsorted(starts, end)) - 1
            if start < free or (before >= 0 and until[before] > start):
                continue
            free = end
            node = len(known)
            known.append(0)
            places.append((number, start, end))
            pairs += [(other, node) for other in {by_pattern[name], last[name]}]
            last[name] = node
    open_nodes = [k for k, place in enumerate(places) if place]
    if open_nodes:
        labels = field.label(np.array(known), np.array(pairs))
        for k in open_nodes:
            if labels[k]:
                number, start, end = places[k]
                spans[number].append((int(labels[k]) - 1, start, end, False))
    return [sorted(s) for s in spans]


def with_spans(docs: DataFrame, field: SkipChainField | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `spans`: kind, start and end (code points, end exclusive) of
    all personal data, and whether a pattern found it."""
    field = field or SkipChainField()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = find(texts.to_pylist(), field)
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b, "base": base} for k, a, b, base in spans] for spans in found], kind)]

    return with_text_columns(docs, [text], "spans array<struct<kind:string,start:int,end:int,base:boolean>>", compute, keep)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts of pattern matches by kind, a
    checksum of them, and all spans."""
    found = with_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), keep=["doc_id"])
    base = found.withColumn("base", F.filter("spans", lambda s: s["base"]))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return base.select("doc_id", *counts, F.sha2(_digest(F.col("base")), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with personal data replaced by its kind in brackets."""
    field = SkipChainField()

    def compute(texts: pa.Array) -> list[pa.Array]:
        out = texts.to_pylist()
        for number, spans in enumerate(find(out, field)):
            parts, low = [], 0
            for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
                if start >= low:
                    parts += [out[number][low:start], f"[{KINDS[kind]}]"]
                low = max(low, end)
            if spans:
                out[number] = "".join([*parts, out[number][low:]])
        return [pa.array(out, pa.string())]

    masked = with_text_columns(docs, ["text"], f"text {docs.schema['text'].dataType.simpleString()}", compute)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
