"""Reply trees turned into formatted conversations, one per chosen branch.

A message names its parent. Self-joins that double their reach each time follow
every path from a last reply to its first message and add up its scores, so a
thread of a thousand turns takes ten joins. The messages of the best branches
are then listed by the same joins and written as one string per branch:

    <|turn|>role<|says|>text<|end|>

A backslash inside control strings of a text takes them apart; removing it
gives the text back. The control strings of other common templates are taken
apart too, so a text can't open a turn in any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .corpus import saved

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
CONTROL = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"  # a backslash, or the first character of <|, <s>, </s>, [INST], [/INST]


def escape(text: Column) -> Column:
    """Put a backslash behind every backslash and behind the first character of a control string."""
    return F.regexp_replace(text, CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Self-joins that double their reach: what stands above each message, and what its branch scores.

    ``nodes`` has ``tree, node, parent, score``. The first result lists steps:
    in the table at place k, ``up`` stands 2**k messages above ``node``. The
    second has ``tree, leaf, mean``, the mean score from each last reply up to
    its first message. A parent that doesn't exist makes a first message.
    Messages whose parents form a circle have no first message and are left
    out. ``tree`` must not be null.

    Each join gives a row only for messages that haven't reached their first
    message yet, however many branches pass through them.
    """
    parents = nodes.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    runs = saved(nodes.join(parents, ["tree", "parent"], "left")
                 .select("tree", "node", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("turns")))
    leaves = runs.select("tree", "node").join(runs.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    longest = runs.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    arrived, climbing = runs.where("up is null"), runs.where("up is not null")
    steps: list[DataFrame] = []
    while 1 << len(steps) < longest and not climbing.isEmpty():
        steps.append(climbing.select("tree", "node", "up"))
        above = arrived.union(climbing).select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                                               F.col("total").alias("more"), F.col("turns").alias("more_turns"))
        runs = saved(climbing.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("turns") + F.col("more_turns")).alias("turns")))
        arrived, climbing = arrived.union(runs.where("up is null")), runs.where("up is not null")
    means = arrived.join(leaves, ["tree", "node"])
    return steps, means.select("tree", F.col("node").alias("leaf"), (F.col("total") / F.col("turns")).alias("mean"))


def reply_paths(leaves: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """The rows of ``leaves`` (``tree, leaf, rank``) for every ``node`` on their paths, ``above`` steps up from the leaf."""
    paths = leaves.select("tree", "leaf", "rank", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("above"))
    for k, step in enumerate(steps):
        more = paths.join(step, ["tree", "node"]).select(
            "tree", "leaf", "rank", F.col("up").alias("node"), (F.col("above") + (1 << k)).alias("above"))
        paths = saved(paths.union(more))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``tree, leaf, rank, formatted, learned``: the best branches of each tree, written out.

    ``messages`` has ``tree, node, parent, role, text, score``; nodes are
    unique in their tree. Branches rank by their mean score (no score counts
    as 0), then by their leaf. ``learned`` is the loss mask: start and length,
    in characters of ``formatted``, of every text by the role ``learn_from``.
    Null roles and texts count as empty. Messages without a tree id form one
    tree, whose id is null. An empty table gives an empty result.
    """
    # Joins never match a null, but they match structs that hold one.
    messages = saved(messages.select(F.struct("tree").alias("tree"), "node", "parent", "role", "text", "score"))
    steps, scored = climb(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    best = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    chosen = saved(scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    said = escape(F.coalesce("text", F.lit("")))
    turns = (reply_paths(chosen, steps).join(messages, ["tree", "node"])
             .select("tree", "leaf", "rank", "above", "role", head.alias("head"), said.alias("said"))
             .withColumn("length", F.length("head") + F.length("said") + len(END)))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    placed = turns.withColumn("start", F.sum("length").over(so_far) - F.col("length") + F.length("head"))
    span = F.when(F.col("role") == learn_from, F.struct("start", F.length("said").cast("long").alias("length")))
    return (placed.groupBy("tree", "leaf", "rank")
            .agg(F.sort_array(F.collect_list(F.struct("start", F.concat("head", "said", F.lit(END)).alias("turn")))).alias("t"),
                 F.sort_array(F.collect_list(span)).alias("learned"))
            .select("tree.tree", "leaf", "rank", F.array_join(F.transform("t", lambda t: t["turn"]), "").alias("formatted"),
                    "learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|says\|>", 2)
        return F.struct(unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30)).alias("role"),
                        unescape(parts[1]).alias("text"))
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(learned, lambda s: unescape(
        formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def linear_messages(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                    role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Plain conversations as reply trees: each turn answers the one before it.

    Turns with the same number follow each other by role and text; repeated
    rows are turns of their own. Rows without an id form one conversation.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (conversations.select(F.col(id_column).alias("tree"), F.col(turn_column).alias("turn"),
                                 F.col(role_column).alias("role"), F.col(text_column).alias("text"))
            .withColumn("node", F.row_number().over(order).cast("long"))
            .select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and describe each one as read back from its string."""
    made = saved(format_conversations(linear_messages(conversations)))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")),
                                     lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    back = made.select(F.col("tree").alias("conv_id"), "formatted", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                       turns.alias("turns"), read_learned(F.col("formatted"), F.col("learned")).alias("loss"))
    return back.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
