"""Format reply trees as training conversations, one per chosen branch, with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplist.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""``<|`` becomes ``<\|``, and so on with one more backslash, so no text contains a control string."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans (start, end; code points) that a model learns from: the assistant's texts."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts.append(f"{head}{body}{END}\n")
        size += len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts back from a formatted conversation."""
    return [(unescape(m[1].replace("%0A", "\n").replace("%25", "%")), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _ancestors(replies: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Summed score from the root to every message, and tables of the ancestors 1, 2, 4, ... replies above.

    Each self-join doubles the distance, so the number of joins grows with the
    logarithm of the longest branch.  Messages whose replies go in a circle never reach a root and are left out.
    """
    state = stored(replies.select("message", F.col("parent").alias("above"), F.col("score").alias("total")), "replies")
    steps, open_before = [], None
    while True:
        open_now = state.where("above is not null").count()
        if not open_now or open_now == open_before:
            return state.where("above is null").select("message", "total"), steps
        open_before = open_now
        steps.append(state.where("above is not null").select("message", "above"))
        upper = state.select(F.col("message").alias("above"), F.col("above").alias("higher"), F.col("total").alias("more"))
        moved = state.where("above is not null").join(upper, "above", "left")
        moved = moved.select("message", F.col("higher").alias("above"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))
        state = stored(state.where("above is null").unionByName(moved), "replies")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every reply tree, each formatted as one conversation.

    ``messages`` has ``tree, message, parent, role, text, score``; ``message`` is unique and ``parent`` is null for a root.
    A message whose parent is missing counts as a root, null roles and texts are
    empty and a null score is zero.  Branches rank by their summed score, ties by the leaf's ``message``.

    Returns ``tree, branch`` (1 is the best), ``formatted`` and ``loss_spans``.
    """
    ids = messages.select(F.col("message").alias("parent"), F.lit(True).alias("there"))
    replies = messages.select("tree", "message", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).join(ids, "parent", "left")
    replies = stored(replies.withColumn("parent", F.when(F.col("there"), F.col("parent"))).drop("there"), "messages")
    totals, steps = _ancestors(replies)
    leaves = replies.join(replies.select(F.col("parent").alias("message")).distinct(), "message", "left_anti").join(totals, "message")
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "message")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    path = stored(chosen.select("tree", "branch", "message", F.lit(0).alias("up")), "paths")
    for k, above in reversed(list(enumerate(steps))):
        higher = path.join(above, "message").select("tree", "branch", F.col("above").alias("message"), (F.col("up") + (1 << k)).alias("up"))
        path = stored(path.unionByName(higher), "paths")  # the next step reads it twice
    said = messages.select("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = path.join(said, "message").groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct(-F.col("up"), "role", "text"))).alias("turns"))
    lists = turns.select("tree", "branch", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform("turns", lambda t: t["text"]).alias("texts"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns(list(zip(r, t))) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            spans = pa.array([[{"start": a, "stop": b} for a, b in s] for _, s in made], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([f for f, _ in made], pa.string()), spans], names=["tree", "branch", "formatted", "loss_spans"])

    kind = messages.schema["tree"].dataType.simpleString()
    return lists.mapInArrow(write, f"tree {kind}, branch int, formatted string, loss_spans array<struct<start:long,stop:long>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations kept as rows by turn (``conv_id, turn, role, text``) as reply trees with a single branch.

    Every row replies to the one before it in its conversation.  Rows without a turn come last; rows that share a turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    name = lambda n: F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), F.lpad(n.cast("string"), 10, "0"))
    return rows.select(F.col("conv_id").alias("tree"), name(F.col("n")).alias("message"), F.when(F.col("n") > 1, name(F.col("n") - 1)).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back: turns, text under the loss mask and their sizes and digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())))],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["tree"].dataType.simpleString()
    return formatted.select("tree", "formatted", "loss_spans").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
