"""Turn reply trees into training conversations.

Each message names the message it replies to.  Repeated self-joins double the
distance that every message knows of its ancestors, so a tree of any depth takes
as many joins as its depth has binary digits.  Leaves are ranked by the mean
score of their path, and each chosen path becomes one conversation:

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are escaped with a backslash after ``<``, which
``unescape`` takes back.  The loss mask covers the texts of the assistant.

Null texts, roles and scores count as empty, empty and 0.  A message whose
parent is missing starts a tree of its own.  Messages that reply to each other
in a circle have no root and are left out, as are messages without a tree.
Repeated messages must have ids of their own; ``conversation_tree`` gives them
such.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import keep

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|n|>"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def conversation_tree(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees of one branch.

    Rows that share a turn follow each other in the order of role and text.
    """
    named = turns.select(F.col("conv_id").alias("tree"), "turn", "role", "text")
    number = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("bigint")
    return named.select("tree", number.alias("id"), (number - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best ``branches`` paths of every tree.

    ``messages`` has tree, id, parent and score.  One row per message and path:
    tree, leaf, id, above (steps up from the leaf) and score (of the path).
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    level = keep(
        nodes.join(known, ["tree", "parent"], "left").join(sizes, "tree").select(
            "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "total", F.lit(1).cast("bigint").alias("depth"), "size"
        ),
        "reply-levels",
    )
    leaves = level.join(level.select("tree", F.col("up").alias("id")).where("id is not null"), ["tree", "id"], "left_anti").select("tree", "id")
    # ``up`` is the ancestor at twice the last distance; total and depth cover
    # the messages from here to just below it.  A tree leaves the joins once the
    # distance reaches its size: whoever still has an ancestor there is in a circle.
    levels, rooted = [level], []
    while True:
        tall = F.col("size") > (1 << (len(levels) - 1))
        rooted.append(level.where(~tall & F.col("up").isNull()))
        level = level.where(tall)
        if level.where("up is not null").isEmpty():
            rooted.append(level)
            break
        above = level.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("further"))
        level = keep(
            level.join(above, ["tree", "up"], "left").select(
                "tree",
                "id",
                F.col("next").alias("up"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
                "size",
            ),
            "reply-levels",
        )
        levels.append(level)
    scored = reduce(DataFrame.unionByName, rooted).select("tree", "id", "depth", (F.col("total") / F.col("depth")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "id"))
    best = scored.join(leaves, ["tree", "id"], "left_semi").withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = best.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("above"), "score")
    # Every distance is a sum of distinct powers of two, the largest first.
    for k in range(len(levels) - 1, -1, -1):
        step = levels[k].select("tree", "id", "up").where("up is not null")
        higher = paths.join(step, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), (F.col("above") + (1 << k)).alias("above"), "score")
        paths = keep(paths.unionByName(higher), "reply-paths")
    return paths


def format_trees(messages: DataFrame, branches: int = 1, links: DataFrame | None = None) -> DataFrame:
    """One row per chosen path: tree, leaf, score, formatted and loss_mask.

    ``loss_mask`` lists the start and length, in code points, of every
    assistant text inside ``formatted``.  ``links`` may give tree, id, parent and
    score of the messages where they cost less to read without the texts.
    """
    paths = chosen_paths(messages if links is None else links, branches)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    # Both sides are laid out by tree, which also serves the grouping by path: texts are shuffled once.
    placed = messages.select("tree", "id", "role", "text").repartition("tree").join(paths.repartition("tree"), ["tree", "id"])
    placed = placed.select("tree", "leaf", "score", "above", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = placed.select(
        "tree", "leaf", "score", "above", "role", F.char_length("text").alias("length"), F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(f"{END}\n")).alias("turn")
    )
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.char_length("turn")).over(so_far) - len(END) - 1 - F.col("length")
    turns = turns.select("tree", "leaf", "score", "turn", (-F.col("above")).alias("at"), "role", start.cast("int").alias("start"), "length")
    mask = F.when(F.col("role") == LEARNED, F.struct("start", "length"))
    return turns.groupBy("tree", "leaf").agg(
        F.first("score").alias("score"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "turn"))), lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(mask)).alias("loss_mask"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``format_trees`` for conversations (conv_id, turn, role, text) of one branch."""
    # Ids number the turns from 1 whatever these say, so links need no texts.
    nothing = F.lit(None).cast("string")
    links = conversation_tree(turns.select("conv_id", "turn", nothing.alias("role"), nothing.alias("text")))
    return format_trees(conversation_tree(turns), links=links)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.char_length(role) + 2)
        role = F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(LINE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(F.substr(formatted, m["start"] + 1, m["length"]))), "")
