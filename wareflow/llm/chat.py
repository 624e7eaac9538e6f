"""Chat logs folded into final messages and rendered as training text.

A conversation is logged as events: whole messages, streamed deltas, edits and
regenerations, each naming the message it concerns.  ``fold`` replays them in order;
``render`` writes each final message between control strings and says which characters
the loss counts; ``read_back`` recovers messages and loss text from what was rendered.

A control string starts with ``<|``.  Inside a text, a backslash is put between these two
characters, after any that are there already, so no text can close its own message, and
taking one backslash out gives the text again.

One row stands for one message throughout, so a conversation of any length is spread over
tasks up to the last step, which reads it as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
ASSISTANT = "assistant"


def fold(events: DataFrame) -> DataFrame:
    """Final messages of a log with ``conv_id``, ``seq``, ``message``, ``kind``, ``role``, ``text``.

    Events of one ``message`` apply by ``seq``: ``delta`` appends its text; ``message``, ``edit``
    and ``regenerate`` put theirs (null: empty) in place of what was there; ``delete`` does too,
    and the message is gone unless a later event writes it anew.  Events of equal ``seq`` apply
    by kind, role and text.  Null and unknown kinds count as ``message``.  Returns ``conv_id``, ``position`` (the
    first ``seq``), ``message``, ``role`` (the last one given, or empty) and ``text``.
    """
    kind = F.coalesce("kind", F.lit("message"))
    event = F.struct("seq", kind.alias("kind"), F.col("role").alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    log = F.array_sort(F.collect_list(event))
    # where the text was last replaced
    reset = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i))), F.lit(0))
    rows = (events.groupBy("conv_id", "message").agg(log.alias("log"))
            .withColumn("live", F.slice("log", reset + 1, F.size("log"))))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    gone = (F.col("live")[0]["kind"] == "delete") & (F.size("live") == 1)
    return rows.where(~gone).select(
        "conv_id", F.col("log")[0]["seq"].alias("position"), "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.concat(F.when(F.col("live")[0]["kind"] == "delete", "").otherwise(F.col("live")[0]["text"]),
                 F.array_join(F.transform(F.slice("live", 2, F.size("live")), lambda e: e["text"]), "")).alias("text"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted`` to each message, and ``loss_from`` and ``loss_to`` within it.

    A conversation's training text is its ``formatted`` parts by ``position``.  The loss counts
    the characters from ``loss_from`` up to ``loss_to``: an assistant's text, without the control
    strings around it; both are null for other roles.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    loss = F.col("role") == ASSISTANT
    return messages.select(
        "conv_id", "position", "message", F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.when(loss, F.length(head)).alias("loss_from"),
        F.when(loss, F.length(head) + F.length(body)).alias("loss_to"))


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    head, body = formatted[len(START):-len(END) - 1].split("\n", 1)
    return unescape(head.replace(NEWLINE, "\n")), unescape(body)


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its rendered text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for
    each turn), ``loss_chars`` and ``loss_sha256`` (of the text the loss counts, unescaped) and
    ``formatted_chars``.  Turns of equal ``position`` are read in the order of their text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> tuple:
            return conv, turns, seen.hexdigest(), loss_chars, loss.hexdigest(), chars

        conv, turns, done = None, 0, []
        for batch in batches:
            for new, formatted, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not turns or new != conv:
                    if turns:
                        done.append(row())
                    conv, turns, chars, loss_chars = new, 0, 0, 0
                    seen, loss = hashlib.sha256(), hashlib.sha256()
                role, text = parse(formatted)
                turns += 1
                chars += len(formatted)
                seen.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    counted = unescape(formatted[start:stop])
                    loss_chars += len(counted)
                    loss.update(counted.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
                done = []
        if turns:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row()], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "position", "formatted")
               .select(F.col("conv_id").cast("bigint"), "formatted", "loss_from", "loss_to"))
    return ordered.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                   "loss_sha256 string, formatted_chars bigint")


def format_turns(turns: DataFrame) -> DataFrame:
    """Render conversations given as finished turns (``conv_id``, ``turn``, ``role``, ``text``).

    Every row is a message of its own, repeated ones too; null text is empty.
    """
    events = turns.select("conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"),
                          F.lit("message").alias("kind"), "role", "text")
    return render(fold(events))
