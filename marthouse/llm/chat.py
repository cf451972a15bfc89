"""Chat training examples: every assistant turn becomes its own example behind all turns before it.

An example is one text and the range of characters that the loss covers, which is the reply alone.
Turns are marked by role:

    system     <<SYS>>text<</SYS>>
    user       [INST]text[/INST]
    assistant  <s>text</s>
    others     [ROLE name]text[/ROLE], the name in hexadecimal UTF-8

Text that looks like a mark gets a backslash behind its first bracket, and one more if it has some
already, so texts come back as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = r"(/?s>|/?INST\]|/?ROLE[ \]]|</?SYS>>)"
_OPEN = r"(<<SYS>>|\[INST\]|<s>|\[ROLE [0-9A-F]*\])"
_CLOSE = r"(?:<</SYS>>|\[/INST\]|</s>|\[/ROLE\])"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``target`` (the reply's place among the turns, from 0), ``text``,
    ``loss_start`` and ``loss_length`` in characters, and ``complete``: whether all turns are in it.
    A conversation that doesn't end with a reply has one more example with all its turns and no
    loss.  Turns are ordered by number, role and text, nulls first; null roles and texts are empty.
    Rows without a conversation id form one conversation.  Other columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    known = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    opened = F.concat(F.lit("[ROLE "), F.hex(role), F.lit("]"))
    closed = F.lit("[/ROLE]")
    for name, (a, b) in known.items():
        opened, closed = F.when(role == name, a).otherwise(opened), F.when(role == name, b).otherwise(closed)
    row = F.struct("turn", role.alias("role"), text.alias("text"), opened.alias("opened"), closed.alias("closed"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    targets = F.expr("filter(sequence(0, size(turns) - 1), k -> turns[k].role = 'assistant' or k = size(turns) - 1)")
    return (talks.withColumn("target", F.explode(targets))
            .withColumn("before", F.expr("concat(array_join(transform(slice(turns, 1, target), t -> concat(t.opened, t.text, t.closed)), ''), turns[target].opened)"))
            .select("conv_id", "target", F.expr("concat(before, turns[target].text, turns[target].closed)").alias("text"),
                    F.length("before").alias("loss_start"),
                    F.expr("if(turns[target].role = 'assistant', length(turns[target].text), 0)").alias("loss_length"),
                    F.expr("target = size(turns) - 1").alias("complete")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    whole = F.lit("(?s)" + _OPEN + "(.*?)" + _CLOSE)
    marks, texts = F.regexp_extract_all(text, whole, F.lit(1)), F.regexp_extract_all(text, whole, F.lit(2))
    role = lambda m: (F.when(m == "<s>", "assistant").when(m == "[INST]", "user").when(m == "<<SYS>>", "system")
                      .otherwise(F.decode(F.unhex(F.regexp_extract(m, "ROLE ([0-9A-F]*)", 1)), "UTF-8")))
    return F.zip_with(marks, texts, lambda m, t: F.struct(role(m).alias("role"), unescaped(t).alias("text")))


def contents(made: DataFrame) -> DataFrame:
    """What the examples of each conversation say when read back: digests of its turns and of all text under the loss."""
    said = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = unescaped(F.expr("substring(text, loss_start + 1, loss_length)"))
    read = (made.withColumn("turns", F.when(F.col("complete"), read_turns(F.col("text"))))
            .select("conv_id", "target", F.size("turns").cast("long").alias("n"), F.sha2(said, 256).alias("digest"),
                    loss.alias("loss"), F.length("text").cast("long").alias("chars")))
    return (read.groupBy("conv_id").agg(F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"),
                                        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("target", "loss"))), lambda x: x["loss"]), "").alias("loss"),
                                        F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
