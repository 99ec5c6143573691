"""SentencePiece encoding and decoding.

A text is split into the pieces whose log scores add up to the most, found by Viterbi's
algorithm over a double-array trie. Characters that no piece covers become one byte piece
per UTF-8 byte. Spaces turn into the piece files' white-space marker, and one more marker
goes in front of each text; decoding turns them back, so every text survives a round trip.

No piece has a marker after another character, so a text's best split is that of its
words, each with the markers before it. Each distinct word of a batch is split once, all
words at a time, in numpy.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.tables import table_path
from .common import text_slices

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for the marker inside the trie: a byte that UTF-8 never uses, so a marker character in a text stays apart.
MARKER = b"\xff"
#: How much less than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Texts encoded at once. More share more words, but a worker's memory grows with them.
BATCH_BYTES = 2 << 20
CELLS = 1 << 20
RANGES = 1 << 12
CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [192, 32, 16, 16])


@dataclass(frozen=True)
class Pieces:
    """The pieces in a double-array trie: the child of node s for byte c is base[s] + c if check there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    spelled: tuple[bytes, ...]

    @property
    def fallback(self) -> float:
        return float(self.scores[self.piece[self.piece >= 0]].min()) - UNKNOWN_PENALTY


def log_scores(scores: list[float]) -> list[float]:
    """Scores as log probabilities. A file that ranks its pieces (0, -1, -2, ...) has none: by Zipf's law rank r gets -log(r + 1)."""
    ranked = all(float(s).is_integer() for s in scores) and min(scores, default=0) < -100
    return [-math.log1p(-s) for s in scores] if ranked else list(scores)


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and value (-1: none) of the trie that holds ``keys``; node 0 is the root."""
    root: dict = {}
    for key, value in keys.items():
        node = root
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = value
    size = 2 * sum(map(len, keys)) + 1024
    base, check, values = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0], first_free, crowded, waiting = 0, 257, 257, [(0, root)]
    for at, node in waiting:  # grows while it is walked
        values[at] = node.get(-1, -1)
        children = sorted(c for c in node if c >= 0)
        if not children:
            continue
        while check[first_free] >= 0:
            first_free += 1
        # Nodes with several children start where the last of them found room, so that full rows are not searched again.
        start = (first_free if len(children) == 1 else max(first_free, crowded)) - children[0]
        slots = np.array(children)
        while (check[start + slots] >= 0).any():
            start += 1
            if start + 256 >= len(check):
                base, values = np.append(base, np.zeros(size, np.int32)), np.append(values, np.full(size, -1, np.int32))
                check = np.append(check, np.full(size, -1, np.int32))
        crowded = start + children[0] if len(children) > 1 else crowded
        base[at] = start
        check[start + slots] = at
        waiting.extend((start + c, node[c]) for c in children)
    room = np.full(256, -1, np.int32)
    return np.append(base, room * 0), np.append(check, room), np.append(values, room)


def load_pieces(model_path: str) -> Pieces:
    """Read a SentencePiece model file (on the driver; its size does not depend on the data)."""
    model = SentencePieceProcessor(model_file=model_path)
    marker = "▁"
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    text = {i: model.id_to_piece(i) for i in normal}
    if any(re.search(f"[^{marker}]{marker}", t) for t in text.values()):
        raise ValueError("pieces that span words are not supported")
    keys = {text[i].encode().replace(marker.encode(), MARKER): i for i in normal}
    scores = np.zeros(size)
    scores[normal] = log_scores([model.get_score(i) for i in normal])
    spelled = [b""] * size
    for key, i in keys.items():
        spelled[i] = key.replace(MARKER, b" ")
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return Pieces(*double_array(keys), scores, byte_ids, tuple(spelled))


def split_words(words: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of every word, one word after another, and the number of pieces of each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    counts, found = np.zeros(len(words), np.int64), []
    begin = 0
    while begin < len(order):
        longest = max(8, int(lengths[order[begin]]) * 5 // 4)
        end = min(int(np.searchsorted(lengths[order], longest, "right")), begin + max(1, CELLS // longest))
        rows = order[begin:end]
        tokens = _split_block([words[i] for i in rows], lengths[rows], pieces)
        counts[rows] = (tokens >= 0).sum(axis=1)
        found.append(tokens[tokens >= 0])
        begin = end
    flat = np.concatenate(found) if found else np.zeros(0, np.int32)
    starts = np.zeros(len(words), np.int64)
    starts[order] = np.cumsum(counts[order]) - counts[order]
    return _gathered(flat, starts, counts), counts


def _split_block(words: list[bytes], lengths: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Viterbi over words of like length; the result holds each piece at the byte where it starts, -1 elsewhere."""
    width = int(lengths.max())
    text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    best = np.full((len(words), width + 1), -np.inf)
    best[:, 0] = 0
    taken = np.zeros((len(words), width + 1), np.int8)
    chosen = np.full((len(words), width + 1), -1, np.int32)
    fallback = pieces.fallback

    def offer(rows: np.ndarray, stop: np.ndarray | int, score: np.ndarray, span: np.ndarray | int,
              piece: np.ndarray | int) -> None:
        better = score > best[rows, stop]
        pick = lambda x: x[better] if isinstance(x, np.ndarray) else x
        at = pick(rows), pick(stop)
        best[at], taken[at], chosen[at] = score[better], pick(span), pick(piece)

    for start in range(width):
        rows = np.flatnonzero((lengths > start) & (best[:, start] > -np.inf))
        if not len(rows):
            continue
        so_far = best[rows, start]
        span = np.minimum(CHARACTER_BYTES[text[rows, start]], lengths[rows] - start)
        span[text[rows, start] == MARKER[0]] = 1
        offer(rows, start + span, so_far + fallback, span, -1)
        node, stop = np.zeros(len(rows), np.int32), start
        while len(rows) and stop < width:
            child = pieces.base[node] + text[rows, stop]
            goes_on = (pieces.check[child] == node) & (lengths[rows] > stop)
            rows, node, so_far = rows[goes_on], child[goes_on], so_far[goes_on]
            stop += 1
            piece = pieces.piece[node]
            ends = piece >= 0
            offer(rows[ends], stop, so_far[ends] + pieces.scores[piece[ends]], stop - start, piece[ends])
    tokens = np.full(text.shape, -1, np.int32)
    rows, stop = np.arange(len(words)), lengths.copy()
    while len(rows):
        start = stop - taken[rows, stop]
        piece = chosen[rows, stop]
        tokens[rows, start] = piece
        for i in range(4):
            byte = (piece < 0) & (start + i < stop)
            tokens[rows[byte], start[byte] + i] = pieces.byte_ids[text[rows[byte], start[byte] + i]]
        rows, stop = rows[start > 0], start[start > 0]
    return tokens


def _gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values from start, start + 1, ... of every range, one range after another.

    Some thousand ranges are copied at a time: the index of a value takes several times its room.
    """
    found = np.empty(counts.sum(), values.dtype)
    filled = 0
    for begin in range(0, len(counts), RANGES):
        count = counts[begin:begin + RANGES]
        ends = np.cumsum(count)
        index = np.repeat(starts[begin:begin + RANGES] - ends + count, count) + np.arange(ends[-1])
        found[filled:filled + ends[-1]] = values[index]
        filled += ends[-1]
    return found


def encode_texts(texts: list[str | None], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts, one after another, and the number of ids of each text."""
    numbers: dict[bytes, int] = {}
    words, per_text = [], []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        own = re.findall(rb"\xff+[^\xff]*", MARKER + data.replace(b" ", MARKER)) if data else []
        words += [numbers.setdefault(w, len(numbers)) for w in own]
        per_text.append(len(own))
    flat, counts = split_words(list(numbers), pieces)
    used = np.array(words, np.int64)
    ids = _gathered(flat, (np.cumsum(counts) - counts)[used], counts[used])
    ends = np.concatenate([[0], np.cumsum(counts[used])])[np.cumsum(per_text, dtype=np.int64)]
    return ids, np.diff(ends, prepend=0)


def decode_ids(ids: np.ndarray, pieces: Pieces) -> bytes:
    """The UTF-8 text of one text's piece ids; control pieces and the marker in front of the text vanish."""
    text = b"".join([pieces.spelled[i] for i in ids.tolist()])
    return text[1:] if text.startswith(b" ") else text


def encode_documents(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id, token_ids, n_tokens and decoded_sha256 (of the text that the ids decode to) per document.

    Null and empty texts have no ids. One row per input row; an empty table gives no rows.
    """
    model = documents.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, whatever the input

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            for part in text_slices(batch, BATCH_BYTES):
                ids, counts = encode_texts(part["text"].to_pylist(), table)
                ends = np.cumsum(counts)
                digests = [hashlib.sha256(decode_ids(ids[e - n:e], table)).hexdigest() for e, n in zip(ends, counts)]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], lists, pa.array(counts), pa.array(digests, pa.string())],
                    ["doc_id", "token_ids", "n_tokens", "decoded_sha256"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, n_tokens long, decoded_sha256 string")


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, token_ids); null ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(np.array(ids or [], np.int64), model.value).decode("utf-8", "replace")
                     for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def run_piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, with a digest of the text that they decode to."""
    return encode_documents(spark.read.parquet(table_path(root, "documents")), load_pieces(default_model_path()))
