"""Format conversations for training, so that they can be read back exactly.

A turn is written ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  A text may itself hold such control
strings.  So each turn is parsed again by the reader's own grammar, and where
the turn that comes back differs from its source, the text is escaped: a
backslash goes into every ``<|``, one more where there are some already.  The
reader takes one away.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_in(role: Column) -> Column:
    """A role on one line: backslashes and line breaks get names."""
    return _escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(_unescaped(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parsed(formatted: str | Column) -> Column:
    """The grammar: an array of ``role`` and ``text``, or NULL in place of a
    turn that isn't closed where the next one starts."""

    def turn(part: Column) -> Column:
        head = F.locate("\n", part)
        closed = part.endswith(END + "\n") & (head > 0)
        body = F.substring(part, head + 1, F.length(part) - head - len(END) - 1)
        return F.when(closed & ~F.contains(body, F.lit(END)), F.struct(
            _role_out(F.substring(part, F.lit(1), head - 1)).alias("role"), _unescaped(body).alias("text")))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def _turn_written(role: Column, text: Column) -> Column:
    """A turn as it is where it reads back identical, else escaped."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = _written(_role_in(role), text)
    risky = F.contains(text, F.lit("<|")) | F.contains(text, F.lit("\\|"))
    return F.when(~risky | parsed(plain).eqNullSafe(source), plain).otherwise(_written(_role_in(role), _escaped(text)))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``loss``, the
    spans (``begin``, ``size`` in characters) of the texts to train on.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in ascending
    order, a missing number last, ties by role and text; repeated rows are
    repeated turns.  NULL roles and texts are empty.  Rows without a
    conversation id form one conversation.  Other columns are ignored.  A
    conversation is one value, so it must fit one row, as its input does.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    written = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
               .withColumn("piece", _turn_written(F.col("role"), F.col("text")))
               .withColumn("place", F.row_number().over(order))
               .withColumn("stop", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    body = F.length("piece") - F.locate("\n", F.col("piece")) - len(END) - 1
    span = F.struct((F.col("stop") - len(END) - 1 - body).alias("begin"), body.cast("long").alias("size"))
    turn = F.struct("place", "piece", F.when(F.col("role") == trained_role, span).alias("span"))
    return (written.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"), F.array_compact("turns.span").alias("loss")))


def read_back(conversations: DataFrame) -> DataFrame:
    """The turns and the trained text of formatted conversations: ``conv_id``,
    ``turns`` (``role``, ``text``), ``loss_text`` and ``formatted``."""
    under = F.transform("loss", lambda x: _unescaped(F.substring(F.col("formatted"), (x["begin"] + 1).cast("int"), x["size"].cast("int"))))
    return conversations.select("conv_id", parsed("formatted").alias("turns"), F.array_join(under, "").alias("loss_text"), "formatted")
