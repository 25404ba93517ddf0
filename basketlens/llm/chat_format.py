"""Format conversations for training, with a flag on every piece of text that is learnt from.

A template names the marks around a turn, the roles whose text is learnt, and
which role may follow which.  The last role is the whole state of the machine
that validates turn order, so one window function over a conversation runs it.
Each turn becomes its own row of segments; no conversation is ever gathered
into one value, however long it is.

Texts cannot forge marks: a ``<`` followed by backslashes and a ``|`` gets one
more backslash, which reading back takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learnt roles, and the roles that may follow each role (``""`` is the start)."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


#: Stands for a line feed inside a role, which would otherwise end it.
_ROLE_BREAK = "<|br|>"


def _escaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row of segments for each turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``position`` (from 1, by turn, then role and text),
    ``in_order`` (whether the template lets this role follow the one before)
    and ``segments``, an array of ``text`` and ``loss``.  A turn out of order
    is formatted like any other.  A null role or text counts as empty; rows
    without a conversation id form one conversation; other columns are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    allowed = F.lit(False)
    for before, after in template.next_roles.items():
        allowed = allowed | ((F.col("before") == before) & F.col("role").isin(*after))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit(template.opening), F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit(_ROLE_BREAK)), F.lit(template.after_role))
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    placed = placed.select("conv_id", F.row_number().over(order).alias("position"), "role", "text", F.lag("role", 1, "").over(order).alias("before"))
    segments = F.array(segment(head, F.lit(False)), segment(_escaped(F.col("text")), F.col("role").isin(*template.learnt)), segment(F.lit(template.closing), F.lit(False)))
    return placed.select("conv_id", "position", allowed.alias("in_order"), segments.alias("segments"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations say, with digests of their turns and of the text that is learnt.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (role
    and text of each turn, each ended by a line feed), ``loss_chars``,
    ``loss_sha256``, ``formatted_chars`` and ``in_order``.  Rows stream through
    in order, so a conversation of any length takes the memory of one turn.
    """
    shape = re.compile(f"{re.escape(template.opening)}(.*?){re.escape(template.after_role)}(.*){re.escape(template.closing)}", re.DOTALL)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now = None

        def finished() -> tuple:
            return (now["id"], now["turns"], now["all"].hexdigest(), now["loss_chars"], now["loss"].hexdigest(), now["chars"], now["in_order"])

        for batch in batches:
            for conv_id, position, in_order, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or position == 1:
                    if now:
                        done.append(finished())
                    now = {"id": conv_id, "turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0, "in_order": True}
                output = "".join(s["text"] for s in segments)
                role, text = shape.fullmatch(output).groups()
                role = unescape(role.replace(_ROLE_BREAK, "\n"))
                learnt = unescape("".join(s["text"] for s in segments if s["loss"]))
                now["all"].update(f"{role}\n{unescape(text)}\n".encode())
                now["loss"].update(learnt.encode())
                now["turns"] += 1
                now["loss_chars"] += len(learnt)
                now["chars"] += len(output)
                now["in_order"] &= in_order
            if done:
                yield _rows(done)
                done = []
        if now:
            yield _rows([finished()])

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    arrow_types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    arrow_types[0] = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), arrow_types)], names)

    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    # The rows of a conversation already stand together and in order after the window functions.
    return formatted.mapInArrow(digest, schema)
