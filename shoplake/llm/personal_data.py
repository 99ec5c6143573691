"""Finding personal data: patterns with checks, and a conditional random field for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers in their usual forms. A
linear-chain conditional random field over word shapes then labels the words around digits
and @ signs, so that numbers written in other ways are found by their shape and their
neighbours. Its finds must pass the same checks of digits and parts, and never replace or
overlap what the patterns found.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit or @. It can begin only where a word does, so a long word is read once.
MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
WORDS = re.compile(r"\S+")
WORDS_AROUND = 2
FEATURES = 1 << 12
TRAINING_ROWS = 2000

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether a find of a kind has the digits or parts that the kind asks for."""
    digits = re.sub("[^0-9]", "", text)
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 if KINDS[kind] == "phone" else True


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of all pattern finds, sorted. Leftmost finds count; one that fails its check is dropped."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(spans)


def marked_chains(text: str) -> list[list[tuple[int, int]]]:
    """Words with a digit or @, each with its neighbours, as chains of (start, end); those that touch are one chain."""
    marks = [m.start() for m in MARKED.finditer(text)]
    if not marks:
        return []
    words = [m.span() for m in WORDS.finditer(text)]
    starts, chains, end = [start for start, _ in words], [], 0
    for mark in marks:
        place = bisect_left(starts, mark)
        begin = max(0, place - WORDS_AROUND)
        if not chains or begin >= end:
            chains.append([])
            end = begin
        stop = min(len(words), place + WORDS_AROUND + 1)
        chains[-1] += words[end:stop]
        end = stop
    return chains


def word_shape(word: str) -> str:
    """The whole word with each run of letters as one ``a`` and each digit as ``0``."""
    return re.sub("[0-9]", "0", re.sub(r"[^\W\d_]+", "a", word))


def chain_features(text: str, chain: list[tuple[int, int]]) -> list[list[int]]:
    """Hashed features of each word: its shape, the shape with runs of digits cut, and both neighbours' shapes."""
    shapes = ["^", *(word_shape(text[a:b]) for a, b in chain), "$"]
    short = [re.sub("0+", "0", s) for s in shapes]
    return [[crc32(f"{i}:{s}".encode()) % FEATURES for i, s in enumerate(
        (shapes[k], short[k], short[k - 1], short[k + 1]))] for k in range(1, len(shapes) - 1)]


@dataclass(frozen=True)
class ShapeField:
    """A linear-chain conditional random field: label weights per feature, and per pair of neighbouring labels."""

    features: np.ndarray
    moves: np.ndarray


def _padded(chains: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(c) for c in chains])
    table = np.full((len(chains), lengths.max(), 4), FEATURES)
    for row, chain in zip(table, chains):
        row[:len(chain)] = chain
    return table, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_field(chains: list[list[list[int]]], labels: list[list[int]], rounds: int = 80,
              rate: float = 0.5, decay: float = 1e-3) -> ShapeField:
    """Weights of high likelihood for labelled chains, by AdaGrad on gradients from the forward-backward algorithm."""
    size = len(KINDS) + 1
    weights, moves = np.zeros((FEATURES + 1, size)), np.zeros((size, size))
    if not chains:
        return ShapeField(weights, moves)
    table, lengths = _padded(chains)
    rows, width = table.shape[:2]
    real = np.arange(width) < lengths[:, None]
    truth = np.zeros((rows, width, size))
    for row, own in zip(truth, labels):
        row[np.arange(len(own)), own] = 1
    seen_moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    steps = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        emit = weights[table].sum(axis=2)
        forward, backward = emit.copy(), np.zeros_like(emit)
        for t in range(1, width):
            on = _log_sum(forward[:, t - 1, :, None] + moves, 1) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], on, forward[:, t - 1])
        for t in range(width - 2, -1, -1):
            back = _log_sum(moves + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], back, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        chance = np.exp(forward + backward - total) * real[:, :, None]
        pairs = np.exp(forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :] - total[..., None])
        slopes = np.zeros_like(weights), (pairs * real[:, 1:, None, None]).sum(axis=(0, 1)) - seen_moves
        for k in range(table.shape[2]):
            np.add.at(slopes[0], table[:, :, k], chance - truth)
        for value, slope, step in zip((weights, moves), slopes, steps):
            slope = slope / rows + decay * value
            step += slope * slope
            value -= rate * slope / np.sqrt(step)
        weights[FEATURES] = 0
    return ShapeField(weights, moves)


def best_labels(chains: list[list[list[int]]], field: ShapeField) -> list[np.ndarray]:
    """The likeliest labels of every chain, by Viterbi's algorithm over chains of like length at a time."""
    found: list[np.ndarray] = [np.zeros(0, int)] * len(chains)
    order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
    while order:
        longest = 2 * len(chains[order[0]])
        part = [i for i in order[:4096] if len(chains[i]) <= longest]
        order = order[len(part):]
        table, lengths = _padded([chains[i] for i in part])
        emit = field.features[table].sum(axis=2)
        best, came = emit[:, 0], np.zeros(emit.shape, np.int8)
        for t in range(1, emit.shape[1]):
            options = best[:, :, None] + field.moves
            came[:, t] = np.where((t < lengths)[:, None], options.argmax(axis=1), np.arange(emit.shape[2]))
            best = np.where((t < lengths)[:, None], options.max(axis=1) + emit[:, t], best)
        labels = np.zeros(emit.shape[:2], int)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(emit.shape[1] - 1, 0, -1):
            labels[:, t - 1] = came[np.arange(len(part)), t, labels[:, t]]
        for i, own, length in zip(part, labels, lengths):
            found[i] = own[:length]
    return found


def _overlaps(spans: list[Span], start: int, end: int) -> bool:
    return any(a < end and start < b for a, _, b in spans)


def find_spans(texts: list[str], field: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """(pattern finds, all finds) of every text."""
    base = [pattern_spans(t) for t in texts]
    chains = [(i, chain) for i, text in enumerate(texts) for chain in marked_chains(text)]
    labels = best_labels([chain_features(texts[i], chain) for i, chain in chains], field)
    every = [list(spans) for spans in base]
    for (i, chain), own in zip(chains, labels):
        at = 0
        while at < len(chain):
            stop = at + 1
            while stop < len(chain) and own[stop] == own[at]:
                stop += 1
            if own[at]:
                start, end, kind = chain[at][0], chain[stop - 1][1], int(own[at]) - 1
                inner = re.search(r"[\w+(](?:.*\w)?", texts[i][start:end], re.DOTALL)
                if inner and not _overlaps(every[i], start, end) and is_valid(kind, inner[0]) and _is_written_as(
                        kind, inner[0]):
                    every[i].append((start + inner.start(), kind, start + inner.end()))
            at = stop
    return [(b, sorted(e)) for b, e in zip(base, every)]


def _is_written_as(kind: int, text: str) -> bool:
    """Whether a find of the random field consists of what its kind is written with."""
    return bool(re.fullmatch((r"\S+@\S+\.\S+", r"[0-9]+(?:[^0-9\w]+[0-9]+){3}", r"[0-9][0-9\s./_-]+[0-9]",
                              r"[+(]?[0-9]+(?:[\s()./-]+[0-9]+)+")[kind], text))


def other_form(kind: int, text: str, turn: int) -> str:
    """Personal data written in one of the ways that no pattern covers."""
    digits = re.sub("[^0-9]", "", text)
    groups = [digits[i:i + 4] for i in range(0, len(digits), 4)]
    if KINDS[kind] == "email":
        return re.sub("[aeiou](?=[^@]*$)", "é", text, count=1)
    if KINDS[kind] == "ip":
        return text.replace(".", (" . ", ":", ",")[turn % 3])
    if KINDS[kind] == "card":
        return (".", "/", " - ", "_")[turn % 4].join(groups)
    return (f"00{digits[:1]} {digits[1:4]} {digits[4:7]} {digits[7:]}", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}",
            f"{digits[:3]}/{digits[3:6]}.{digits[6:]}")[turn % 3]


def rewritten(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The text with the finds written in other forms, and where these stand."""
    parts, moved, at, length = [], [], 0, 0
    for start, kind, end in spans:
        if start < at:
            continue
        new = other_form(kind, text[start:end], turn)
        parts += [text[at:start], new]
        length += start - at
        moved.append((length, kind, length + len(new)))
        length, at = length + len(new), end
    return "".join([*parts, text[at:]]), moved


def labelled_chains(texts: list[str]) -> tuple[list[list[list[int]]], list[list[int]]]:
    """Features and labels (0: none) of the words around digits.

    Each text counts as it is, with what the patterns find, and once more with those finds
    written in forms that the patterns miss: from these the random field learns what it adds.
    """
    features, labels = [], []
    known = [(text, pattern_spans(text)) for text in texts]
    for text, spans in known + [rewritten(text, spans, crc32(text.encode("utf-8", "replace"))) for text, spans in known if spans]:
        for chain in marked_chains(text):
            features.append(chain_features(text, chain))
            labels.append([next((k + 1 for a, k, b in spans if a < end and start < b), 0) for start, end in chain])
    return features, labels


def train_field(documents: DataFrame, max_rows: int = TRAINING_ROWS) -> ShapeField:
    """Fit the random field to a small labelled table.

    The table holds at most ``max_rows`` short passages (200 characters around a digit),
    one per document, of those documents that come first in a hashed order; the patterns
    label them.
    """
    passage = F.regexp_extract(F.col("text").cast("string"), r"(?s)(?:^|\s)(.{0,100}[0-9].{0,100})(?:\s|$)", 1)
    # The ids are picked first, so that no whole text leaves its task.
    picked = documents.where(F.col("text").rlike("[0-9]")).select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = documents.join(F.broadcast(picked), "doc_id").select("doc_id", passage.alias("passage")).orderBy(
        "doc_id", "passage").collect()
    return fit_field(*labelled_chains([r.passage for r in rows]))


def personal_data(documents: DataFrame, field: ShapeField) -> DataFrame:
    """Every document's personal data.

    Returns doc_id, the number of pattern finds per kind, base_sha256 (their digest) and
    spans (all finds, those of the random field included) written as kind:start:end in code
    points, joined by commas, in order of start and then of kind. The counts and the digest
    thus depend on the text alone, not on what the field has learnt. Null and empty texts
    have none. One row per input row.
    """
    model = documents.sparkSession.sparkContext.broadcast(field)  # a few thousand weights, whatever the input
    written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                found = find_spans([t or "" for t in part["text"].to_pylist()], model.value)
                counts = [pa.array([sum(k == kind for _, k, _ in base) for base, _ in found], pa.int64())
                          for kind in range(len(KINDS))]
                digests = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *counts, pa.array(digests, pa.string()),
                     pa.array([written(every) for _, every in found], pa.string())],
                    ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, "
                                   "base_sha256 string, spans string")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return personal_data(documents, train_field(documents))
