"""Chat formatting: one training example for every assistant turn.

A turn is written as ``<|role|>text<|end|>`` and a line break. Backslashes, ``<|`` and ``|>`` inside
roles and texts are escaped, so control strings in them cannot be taken for marks and the texts
can be read back exactly. Each assistant turn gives an example of its own: all turns before it
are the context, and only that reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLOSING = "<|end|>\n"
#: Strings escaped inside turns and what is written for them, in order of escaping.
ESCAPES = (("\\", "\\s"), ("<|", "\\o"), ("|>", "\\c"))


def escape(text: F.Column) -> F.Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: F.Column) -> F.Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns, formatted, in order.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each element has the
    ``opening`` mark, the escaped ``body`` and whether it is a ``reply`` of the assistant. Rows with the
    same turn number are ordered by role and text, and repeated rows are repeated turns. A null
    turn number comes first, a null role or text counts as an empty one, and rows without a
    ``conv_id`` form one conversation.
    """
    role, body = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    opening = F.concat(F.lit("<|"), escape(role), F.lit("|>"))
    row = F.struct("turn", role.alias("role"), escape(body).alias("body"), opening.alias("opening"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        t.opening.alias("opening"), t.body.alias("body"), (t.role == "assistant").alias("reply"))).alias("turns"))


def joined(turns: F.Column) -> F.Column:
    """The formatted text of some turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t.opening, t.body, F.lit(CLOSING))), "")


def reply_examples(formatted: DataFrame) -> DataFrame:
    """(conv_id, reply_at, context, target, rest): an example for each assistant turn.

    ``context`` is the text of all turns before the reply, with the mark that opens the reply, and
    ``target`` is the reply, escaped: the only part under the loss mask. ``reply_at`` is the number of
    turns before it. ``rest`` holds the turns after the last reply, in that reply's row only. A conversation without a reply
    has one row with all turns as ``rest``, no context and no target. Contexts repeat earlier turns, so their size grows with the square
    of a conversation's turns.
    """
    at = F.filter(F.transform("turns", lambda t, i: F.when(t.reply, i)), lambda i: i.isNotNull())
    each = formatted.select("conv_id", "turns", F.array_max(at).alias("last"), F.explode_outer(at).alias("reply_at"))
    reply = F.get("turns", F.col("reply_at"))
    after = F.slice("turns", F.col("reply_at") + 2, F.size("turns"))
    rest = F.when(F.col("reply_at").isNull(), joined(F.col("turns"))).when(F.col("reply_at") == F.col("last"), joined(after))
    return each.select("conv_id", "reply_at", F.concat(joined(F.slice("turns", F.lit(1), F.col("reply_at"))), reply.opening).alias("context"),
                       reply.body.alias("target"), F.coalesce(rest, F.lit("")).alias("rest"))


def read_turns(text: F.Column) -> F.Column:
    """The turns of a formatted conversation as structs of ``role`` and ``text``, unescaped."""
    written = F.transform(F.split(text, F.lit(r"<\|end\|>\n")), lambda t: F.substr(t, F.lit(3)))  # less the opening "<|"
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.struct(
        unescape(F.substring_index(t, "|>", 1)).alias("role"),
        unescape(F.substr(t, F.position(F.lit("|>"), t) + 2)).alias("text")))
