"""Formatting reply trees as training conversations.

Messages form trees by their parents. Every path from a root to a leaf is a possible
conversation; paths are found by joins that double the distance covered each time, ranked
by their messages' mean score, and the chosen ones formatted with marked turns. A loss
mask marks what the assistant says. Control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: The template's own marks, and marks of other templates that a model may know.
CONTROL_STRINGS = (TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]")
LEARNT_ROLE = "assistant"

_PLAIN = re.compile("|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash behind the first character of every control string, escaped before or not."""
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where (code points, end exclusive) the assistant's texts stand in it."""
    parts, at, learnt = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{SAYS}", escape(text or "")
        if role == LEARNT_ROLE:
            learnt.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), learnt


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """tree, leaf, node and depth (0 at the leaf) of every message on every path from a leaf to its root.

    ``messages`` has tree, node (unique in its tree) and parent; a parent that is null or
    missing makes a root. Each round joins twice and doubles the distance, so a chain of a
    thousand replies takes ten rounds. Replies in a circle raise an error.
    """
    step = stored(messages.select("tree", "node", "parent"), "replies")
    nodes = step.select("tree", "node")
    same = lambda a, b, left, right: F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree")) & (F.col(left) == F.col(right))
    step = stored(step.alias("m").join(nodes.alias("p"), same("m", "p", "m.parent", "p.node")).select("m.*"), "replies")
    reach = stored(nodes.alias("n").join(step.alias("m"), same("n", "m", "n.node", "m.parent"), "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth")), "reply-paths")
    rounds = nodes.count().bit_length()
    for distance in (1 << k for k in range(rounds + 1)):
        if step.isEmpty():
            return reach
        further = reach.alias("r").join(step.alias("m"), same("r", "m", "r.node", "m.node")).select(
            "r.tree", "leaf", F.col("parent").alias("node"), (F.col("depth") + distance).alias("depth"))
        reach = stored(reach.union(further), "reply-paths")
        step = stored(step.alias("m").join(step.alias("n"), same("m", "n", "m.parent", "n.node")).select(
            "m.tree", "m.node", "n.parent"), "replies")
    raise ValueError("replies form a circle")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` conversations of every tree.

    ``messages`` has tree, node, parent, role, text and score. Branches rank by the mean
    score of their messages (null counts as 0), ties by the smaller leaf. Returns tree,
    branch (from 1), formatted and learnt (the loss mask as start and end positions). Null
    roles and texts are empty. An empty table gives no rows.
    """
    paths = reply_paths(messages)
    same = F.col("p.tree").eqNullSafe(F.col("m.tree")) & (F.col("p.node") == F.col("m.node"))
    said = paths.alias("p").join(messages.alias("m"), same).select(
        "p.tree", "leaf", "depth", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    best = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    chosen = said.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"), F.array_sort(F.collect_list(F.struct(
        (-F.col("depth")).alias("place"), F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text")))).alias("turns")).withColumn(
        "branch", F.row_number().over(best)).where(F.col("branch") <= branches).select("tree", "branch", "turns")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch["turns"]]
            spans = pa.array([[{"start": a, "end": b} for a, b in learnt] for _, learnt in done],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch["tree"], batch["branch"], pa.array([text for text, _ in done], pa.string()), spans],
                ["tree", "branch", "formatted", "learnt"])

    kind = chosen.schema["tree"].dataType.simpleString()
    return chosen.mapInArrow(
        write, f"tree {kind}, branch int, formatted string, learnt array<struct<start: bigint, end: bigint>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Rows of equal turn follow each other by role and text, so repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, learnt text and length, with digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            texts, spans = batch["formatted"].to_pylist(), batch["learnt"].to_pylist()
            turns = [parse_turns(t) for t in texts]
            learnt = ["".join(unescape(t[s["start"]:s["end"]]) for s in own) for t, own in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([
                batch["tree"], pa.array([len(t) for t in turns], pa.int64()),
                pa.array([digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns], pa.string()),
                pa.array([len(t) for t in learnt], pa.int64()), pa.array([digest(t) for t in learnt], pa.string()),
                pa.array([len(t) for t in texts], pa.int64()),
            ], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["tree"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
