"""Formatting conversations for training, with any template treated as a black box.

A template is a function from turns to text. To find where each turn stands, the template renders
the conversation turn by turn: what a render adds to the one before is the new turn's span. Within
it, two renders with probe texts in place of the turn's own tell markers from text. A template
that changes what it wrote before is noticed, because the earlier render is then no prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]
OUT_ROWS = 200


def escape(text: str) -> str:
    """Put a backslash before every character that could begin a marker, and before backslashes."""
    return text.replace("\\", "\\\\").replace("<", "\\<").replace("#", "\\#")


def marked_turns(turns: Sequence[Turn]) -> str:
    """The standard template: ``<turn role>``, the escaped text and ``</turn>`` for each turn."""
    return "".join(f"<turn {escape(role)}>\n{escape(text)}\n</turn>\n" for role, text in turns)


def _shared(a: str, b: str) -> int:
    """How many characters two texts begin alike, by comparing halves."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate(turns: Sequence[Turn], template: Template, independent: bool = False) -> tuple[str, list[tuple[str, int, int, int, int]], bool]:
    """The formatted conversation, each turn's role and span, and whether history was rewritten.

    A span is (start, text start, text end, end). In a conversation with rewritten history, spans
    are where the last render that still held the turn had it, and text may have moved since.

    Every turn takes a render of all turns up to it. With ``independent``, the caller declares that
    the template only appends and writes each turn the same whatever came before; then each turn is
    rendered alone, and long conversations take time in proportion to their length.
    """
    done, spans, rewritten = "", [], False
    finished: list[str] = []
    offset = 0
    for i, (role, text) in enumerate(turns):
        context = [] if independent else turns[:i]
        now = template([*context, (role, text)])
        same = len(done) if now.startswith(done) else _shared(done, now)
        rewritten |= same < len(done)
        probes = [template([*context, (role, probe)]) for probe in ("a", "b")]
        head = _shared(*probes)
        tail = len(probes[0]) - head - 1
        spans.append((role, offset + same, offset + head, offset + len(now) - tail, offset + len(now)))
        if independent:
            finished.append(now)
            offset += len(now)
        else:
            done = now
    return "".join(finished) + done, spans, rewritten


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learn_from: Sequence[str] = ("assistant",), independent: bool = False) -> DataFrame:
    """One row per conversation: conv_id, formatted, turns and history_rewritten.

    ``turns`` lists role, start, text_start, text_end and end of every turn (code points, end
    exclusive) and in_loss, true for the roles of ``learn_from``. Turns go by ``turn``, null first;
    equal numbers go by role and text, and repeated rows are turns of their own. Null roles and
    texts count as empty. Rows without conv_id form one conversation. An empty table gives no rows.
    Every template sees all turns before a new one, unless ``independent`` declares that it only
    appends and writes each turn the same whatever came before.
    """

    def finish(conv_id: int | None, turns: list[Turn]) -> tuple:
        text, spans, rewritten = locate(turns, template, independent)
        fields = ("role", "start", "text_start", "text_end", "end")
        return conv_id, text, [dict(zip(fields, s), in_loss=s[0] in learn_from) for s in spans], rewritten

    span = pa.struct([("role", pa.string()), *((n, pa.int64()) for n in ("start", "text_start", "text_end", "end")), ("in_loss", pa.bool_())])
    kinds = {"conv_id": pa.int64(), "formatted": pa.string(), "turns": pa.list_(span), "history_rewritten": pa.bool_()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: int | None = None
        turns: list[Turn] = []
        rows: list[tuple] = []
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv_id != current:
                    rows.append(finish(current, turns))
                    turns = []
                    if len(rows) == OUT_ROWS:
                        yield batch_of(rows)
                        rows = []
                current = conv_id
                turns.append((role, text))
        if turns:
            rows.append(finish(current, turns))
        if rows:
            yield batch_of(rows)

    return (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, "conv_id long, formatted string, turns array<struct<role string, start long, text_start long, text_end long, end long, in_loss boolean>>, history_rewritten boolean")
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"\\([\\<#])"), F.lit("$1"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the standard template's output holds, cut out of the formatted text again.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for every turn),
    loss_chars, loss_sha256 (all text that training learns from) and formatted_chars.
    """

    def cut(start: Column, end: Column) -> Column:
        return unescape(F.substring(F.col("formatted"), (start + 1).cast("int"), (end - start).cast("int")))

    def role(t: Column) -> Column:  # between "<turn " and ">\n"
        return cut(t["start"] + 6, t["text_start"] - 2)

    def text(t: Column) -> Column:
        return cut(t["text_start"], t["text_end"])

    turns = F.array_join(F.transform("turns", lambda t: F.concat(role(t), F.lit("\n"), text(t), F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["in_loss"]), text), "")
    return formatted.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), turns.alias("all"), loss.alias("loss")).select(
        "conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
