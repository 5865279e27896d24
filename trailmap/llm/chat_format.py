"""Rebuilds conversations from their event logs and renders them for training."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.S)


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: each conversation's messages after all its events.

    ``events`` has ``conv_id, seq, turn, kind, role, text``. In order of
    ``seq``, a ``delta`` adds its text to the turn's message, an ``edit`` puts
    its text in place of the message so far, and a ``regenerate`` does the
    same and voids all that later turns had received. A turn left without
    events is gone. Null text counts as empty, a null role too. Events
    delivered twice (equal in all columns) count once.

    Events are folded per message, so a long conversation is spread over many
    tasks; only the voiding looks at a conversation as a whole, as a running
    maximum over sorted rows.
    """
    events = events.select(
        "conv_id", "seq", "turn", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    earlier = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    restarted = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier)
    valid = events.withColumn("restarted", restarted).where("restarted is null or seq > restarted")
    whole = valid.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("since"),
        F.sort_array(F.collect_list(F.struct("seq", "role", "text"))).alias("events"),
    )
    current = F.filter("events", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    text = F.array_join(F.transform(current, lambda e: e["text"]), "")
    return whole.select("conv_id", "turn", F.col("events")[0]["role"].alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    """``text`` without ``<|``: a backslash is put before the bar, and one more where there are some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: Column) -> Column:
    """``role`` on one line: a line break as backslash and n, a backslash doubled."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end`` for each message.

    A conversation's training text is its rows' ``formatted`` in order of
    ``turn``. Characters from ``loss_start`` up to ``loss_end`` are learnt: the
    text of assistant turns; the two are equal elsewhere. Control strings
    inside texts and roles, and line breaks in roles, are escaped so that
    :func:`read_back` restores them.
    """
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    learnt = F.when(F.col("role") == LEARNT_ROLE, F.length(body)).otherwise(0)
    return messages.select(
        "conv_id",
        "turn",
        F.concat(head, body, F.lit(END)).alias("formatted"),
        F.length(head).alias("loss_start"),
        (F.length(head) + learnt).alias("loss_end"),
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of a sorted partition, holding one message at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, started = None, False
    done: list[tuple] = []

    def finish() -> None:
        done.append((current, turns, all_text.hexdigest(), learnt, learnt_text.hexdigest(), length))

    for batch in batches:
        for row in batch.to_pylist():
            if not started or row["conv_id"] != current:
                if started:
                    finish()
                current, started, turns, learnt, length = row["conv_id"], True, 0, 0, 0
                all_text, learnt_text = hashlib.sha256(), hashlib.sha256()
            formatted = row["formatted"]
            role, text = _TURN.fullmatch(formatted).groups()
            role, text = unescape_role(role), unescape(text)
            loss = unescape(formatted[row["loss_start"] : row["loss_end"]])
            all_text.update(f"{role}\n{text}\n".encode())
            learnt_text.update(loss.encode())
            turns, learnt, length = turns + 1, learnt + len(loss), length + len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)
            done.clear()
    if started:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a training run would read: per conversation its turns and learnt text, as counts and SHA-256 digests.

    ``turns_sha256`` runs over each turn's role, a line break, its text and a
    line break; ``loss_sha256`` over all text under the loss mask. A
    conversation's rows are read in order and never held together.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(
        _digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """The training text of each logged conversation, turn by turn; see :func:`final_messages` and :func:`render`."""
    return render(final_messages(events))
