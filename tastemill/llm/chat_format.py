"""Chat formatting: the best branches of reply trees as marked-up conversations.

Messages form trees by their parents. Iterative self-joins double the distance
of each message's link towards the root, so a path of n messages takes about
log2(n) joins. They give every leaf the score of its path; the best leaves of
each tree are chosen, the same links enumerate the messages on their paths, and
each path becomes one conversation.

The template marks turns with control strings. Where a text holds such a string
itself, a backslash goes in after its first character, and taking one out again
restores the text. All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemill.llm.components import saved

TURN_START, TURN_END, NEW_LINE = "<|turn|>", "<|end|>", "<|newline|>"

#: What common chat templates use as control strings, with any backslashes after the first character.
CONTROL_REST = r"(\|\w+\|>|/?s>|/?INST\]|/?SYS>>)"
ESCAPABLE, ESCAPED = r"([<\[])(\\*)" + CONTROL_REST, r"([<\[])\\(\\*)" + CONTROL_REST

#: The role whose texts are to be learnt.
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _links(messages: DataFrame) -> list[DataFrame]:
    """Tables that lead each message 1, 2, 4, ... steps towards its root.

    The last one has no links left; there ``score`` and ``steps`` cover the whole
    path. Messages that reply to each other in a circle have no root and drop out.
    """
    parents = messages.select(F.col("tree").alias("t"), F.col("node").alias("up"))
    first = messages.join(parents, (F.col("tree") == F.col("t")) & (F.col("parent") == F.col("up")), "left")
    levels = [saved(first.select("tree", "node", "up", "score", F.lit(1).cast("long").alias("steps")))]
    most = levels[0].count().bit_length()
    while len(levels) <= most and not levels[-1].where("up IS NOT NULL").isEmpty():
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        further = a.join(b, (F.col("a.tree") == F.col("b.tree")) & (F.col("a.up") == F.col("b.node")), "left")
        total = lambda c: (F.col(f"a.{c}") + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)
        levels.append(saved(further.select("a.tree", "a.node", "b.up", total("score"), total("steps"))))
    return [*levels[:-1], levels[-1].where("up IS NULL")]


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree: tree, leaf, place (from the root), role, text.

    ``messages`` has tree, node (unique in its tree), parent, role, text and
    score; other columns are ignored. A parent that is null or missing makes a
    root, and a null score counts as 0. Paths rank by their mean score, then
    the longer one, then the smaller leaf come first. Messages whose tree is null
    form one tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # unlike a plain null, a struct that holds one equals itself in joins
    scored = messages.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    *links, paths = _links(scored)
    replied = scored.select("tree", F.col("parent").alias("node"))
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("steps")), F.desc("steps"), "node")
    leaves = paths.join(replied, ["tree", "node"], "left_anti").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= paths_per_tree)
    found = leaves.select("tree", F.col("node").alias("leaf"), "node", F.col("steps").alias("place"))
    for distance, level in enumerate(links):
        above = found.join(level.select("tree", "node", "up"), ["tree", "node"]).where("up IS NOT NULL")
        found = saved(found.unionByName(above.select("tree", "leaf", F.col("up").alias("node"), (F.col("place") - (1 << distance)).alias("place"))))
    return found.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree.tree", "leaf", "place", "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """One conversation for each tree and leaf: its parts in order, each with its text and whether it is under the loss.

    The formatted conversation is the parts' texts in a row; see ``formatted``.
    Null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
    parts = F.array(part(head, F.lit(False)), part(escape(text), role == LEARNT_ROLE), part(F.lit(TURN_END + "\n"), F.lit(False)))
    turns = F.sort_array(F.collect_list(F.struct("place", parts.alias("parts"))))
    return paths.groupBy("tree", "leaf").agg(turns.alias("turns")).select("tree", "leaf", F.flatten(F.col("turns.parts")).alias("parts"))


def formatted(parts: Column | str = "parts") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(parts, lambda part: part["text"]), "")


def read_turns(text: Column) -> Column:
    """Read a formatted conversation back: an array of role and text."""
    turns = F.split(text, r"<\|end\|>\n")
    split = lambda turn: F.struct(
        unescape(F.replace(F.substr(F.substring_index(turn, "\n", 1), F.lit(len(TURN_START) + 1)), F.lit(NEW_LINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(turn, F.locate("\n", turn) + 1)).alias("text"),
    )
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), split)


def conversation_messages(rows: DataFrame) -> DataFrame:
    """A table of conv_id, turn, role and text as trees with a single branch, in the order of the turns.

    Rows without a turn come last; equal turns are ordered by role and text, and
    repeated rows all stay. Rows without a conv_id are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = rows.select(F.col("conv_id").alias("tree"), "role", "text", F.row_number().over(order).alias("node"))
    return numbered.withColumns({"parent": F.col("node") - 1, "score": F.lit(0.0)})


def conversations_formatted(rows: DataFrame) -> DataFrame:
    """Format every conversation and read it back.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, both
    ended by a line feed), loss_chars and loss_sha256 (of the unescaped text
    under the loss) and formatted_chars.
    """
    # Written once: every join below reads the numbered messages again.
    chats = format_paths(best_paths(saved(conversation_messages(rows)))).withColumn("formatted", formatted())
    learnt = F.array_join(F.transform(F.filter("parts", lambda part: part["loss"]), lambda part: unescape(part["text"])), "")
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")), "learnt": learnt})
    return chats.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
