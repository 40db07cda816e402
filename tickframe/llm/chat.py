"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trained on. Turns after the last reply end in
one more example without a target, so the output holds every turn.

A turn is written as ``<|im_start|>role``, a line end, the text and
``<|im_end|>``, a line end. Control strings that occur in a text get a backslash
after their first character, one more than they had, so they can neither end a
turn nor be read as tokens, and reading takes exactly that one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of the control strings of common chat templates.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line: percent signs and line ends are written as codes."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_back(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def expand_replies(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                   text: str = "text", trained: str = "assistant") -> DataFrame:
    """One training example for each turn of the ``trained`` role.

    Returns the conversation's key, ``example`` (0, 1, ...), ``prompt`` (the
    formatted turns before the reply and the reply's opening), ``target`` (the
    escaped reply with its end mark; null for turns after the last reply) and
    ``trainable_chars`` (characters at the start of ``target`` that the loss covers).

    Null texts and roles count as empty. Rows are ordered by turn, null first, then
    by role and text, so repeated turns have a fixed place. Other columns are
    ignored. An example holds its whole context: the output of a conversation grows
    with the square of its turns.
    """
    blank = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    rows = turns.select(
        F.col(f"`{conversation}`").alias("id"),
        F.struct(F.col(f"`{order}`").alias("turn"), blank(role).alias("role"), blank(text).alias("text")).alias("t"))
    talks = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    opening = lambda t: F.concat(F.lit(OPEN), _role(t["role"]), F.lit("\n"))
    talks = talks.select(
        "id", F.size("turns").alias("n"),
        F.transform("turns", lambda t: F.struct(
            opening(t).alias("opening"), F.concat(escape(t["text"]), F.lit(CLOSE)).alias("said"),
            (t["role"] == trained).alias("reply"))).alias("turns"))
    replies = F.filter(F.transform("turns", lambda t, i: F.when(t["reply"], i)), lambda i: i.isNotNull())
    ends = F.when(F.coalesce(F.element_at("turns", -1)["reply"], F.lit(False)), replies).otherwise(F.concat(replies, F.array("n")))
    examples = talks.select("id", "turns", "n", F.posexplode(ends).alias("example", "at"))
    before = F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t["opening"], t["said"]))
    answer = F.get("turns", F.col("at"))
    return examples.select(
        F.col("id").alias(conversation), "example",
        F.concat(F.array_join(before, ""), F.coalesce(answer["opening"], F.lit(""))).alias("prompt"),
        answer["said"].alias("target"),
        F.coalesce(F.length(answer["said"]) - len(CLOSE), F.lit(0)).alias("trainable_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turn = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
    parts = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(turn), F.lit(1)).alias("role"),
                         F.regexp_extract_all(formatted, F.lit(turn), F.lit(2)).alias("text"))
    return F.transform(parts, lambda p: F.struct(_role_back(p["role"]).alias("role"), unescape(p["text"]).alias("text")))


def describe_examples(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read the examples back and digest each conversation.

    Returns ``n_turns``, ``turns_sha256`` (over role, line end, text, line end for
    each turn, from the last example, which holds all turns), ``loss_chars`` and
    ``loss_sha256`` (over the unescaped texts under the loss mask, in order) and
    ``formatted_chars`` (of all examples).
    """
    reply = unescape(F.expr("substring(target, 1, trainable_chars)"))
    whole = F.concat("prompt", F.coalesce("target", F.lit("")))
    by = F.col(conversation)
    read = examples.select(by.alias("id"), "example", "prompt", "target", F.coalesce(reply, F.lit("")).alias("reply"),
                           F.length(whole).cast("long").alias("chars"))
    last = F.max_by(F.struct("prompt", "target"), "example")
    talks = read.groupBy("id").agg(
        last.alias("last"), F.array_join(F.sort_array(F.collect_list(F.struct("example", "reply")))["reply"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
    turns = read_turns(F.concat(F.col("last.prompt"), F.coalesce(F.col("last.target"), F.lit(""))))
    talks = talks.select("id", "loss", "formatted_chars", turns.alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.select(
        F.col("id").alias(conversation), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
