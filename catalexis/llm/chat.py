"""Reply trees as training conversations.

Messages form trees through their parent ids. Every root-to-leaf path is one
possible conversation. ``best_branches`` finds the paths with iterative
self-joins that double the distance to the known ancestor each time, so a chain
of n replies takes about log2(n) joins, and keeps the branches with the highest
total score. ``format_branches`` writes each kept path as one text with a loss
mask over the assistant's turns.

A turn is written as ``### role: text</turn>`` and a line feed. Inside roles and
texts a backslash breaks up every control string, so that ``read_turns`` gets
the original turns back whatever they contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalexis.llm.storage import stored

TURN_END = "</turn>\n"
MESSAGE_COLUMNS = ("tree_id", "message_id", "parent_id", "role", "text", "score")


def escape(text: Column) -> Column:
    """Text in which no turn mark is left; ``unescape`` reverses it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    no_end = F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(no_end, "#(?=##)", "#\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def written_turn(role: Column, text: Column) -> tuple[Column, Column]:
    """The mark before a turn's text, and the text with the mark after it."""
    label = F.replace(escape(role), F.lit(":"), F.lit(":\\"))
    return F.concat(F.lit("### "), label, F.lit(": ")), F.concat(escape(text), F.lit(TURN_END))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> of a formatted conversation."""
    pieces = F.slice(F.split(formatted, TURN_END), 1, F.size(F.split(formatted, TURN_END)) - 1)

    def turn(piece: Column) -> Column:
        colon = F.locate(": ", piece)
        return F.struct(
            unescape(piece.substr(F.lit(5), colon - 5)).alias("role"),
            unescape(piece.substr(colon + 2, F.length(piece))).alias("text"),
        )

    return F.transform(pieces, turn)


def read_masked(formatted: Column, loss_mask: Column) -> Column:
    """The original texts under the loss mask, in order, with nothing between them."""
    return F.array_join(
        F.transform(loss_mask, lambda s: unescape(formatted.substr(s["start"] + 1, s["end"] - s["start"]))), ""
    )


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of every tree.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id and
    score; other columns are ignored. A path's score is the sum over its
    messages (null counts as 0); ties go to the longer path, then the smaller
    leaf id. A message whose parent is null or absent is a root. A null tree_id
    is a tree of its own. Messages on a cycle have no root and are left out.
    Returns tree_id, leaf_id, message_id, steps_to_leaf, path_score.
    """
    nodes = messages.select(
        F.col("tree_id").alias("tree"),
        F.col("message_id").alias("node"),
        F.col("parent_id").alias("parent"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    ).filter(F.col("node").isNotNull())
    ids = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    known = stored(
        nodes.join(ids, _same("tree", "t") & (F.col("parent") == F.col("n")), "left").select(
            "tree", "node", F.col("n").alias("up"), "total", F.lit(1).cast("long").alias("depth")
        ),
        "reply-hops",
    )
    # ``climbing`` has the messages whose path to the root isn't complete, ``done`` all others.
    done, climbing = known.filter("up is null"), known.filter("up is not null")
    hops, left, before = [], climbing.count(), None
    while left and left != before:
        hops.append(climbing)
        above = done.unionByName(climbing).select(
            F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("up2"),
            F.col("total").alias("more"), F.col("depth").alias("deeper"),
        )
        known = stored(
            climbing.join(above, _same("tree", "t") & (F.col("up") == F.col("n"))).select(
                "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.col("more")).alias("total"),
                (F.col("depth") + F.col("deeper")).alias("depth"),
            ),
            "reply-hops",
        )
        done, climbing = done.unionByName(known.filter("up is null")), known.filter("up is not null")
        before, left = left, climbing.count()
    parents = nodes.select(F.col("tree").alias("t"), F.col("parent").alias("n"))
    best = Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("depth"), "node")
    path = stored(
        done.join(parents, _same("tree", "t") & (F.col("node") == F.col("n")), "left_anti")
        .withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= branches)
        .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps"), "total"),
        "reply-paths",
    )
    for k in range(len(hops) - 1, -1, -1):
        up = hops[k].select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("ancestor"))
        path = path.unionByName(stored(
            path.join(up, _same("tree", "t") & (F.col("node") == F.col("n"))).select(
                "tree", "leaf", F.col("ancestor").alias("node"), (F.col("steps") + 2**k).alias("steps"), "total"
            ),
            "reply-paths",
        ))
    return path.select(
        F.col("tree").alias("tree_id"), F.col("leaf").alias("leaf_id"), F.col("node").alias("message_id"),
        F.col("steps").alias("steps_to_leaf"), F.col("total").alias("path_score"),
    )


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen branch.

    Null roles and texts are written as empty. Returns tree_id, leaf_id,
    path_score, n_turns, formatted, and loss_mask: the code point spans (end
    exclusive) in ``formatted`` of the texts spoken by ``trained_role``.
    """
    texts = messages.select(
        F.col("tree_id").alias("t"), F.col("message_id").alias("n"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    mark, body = written_turn(F.col("role"), F.col("text"))
    order = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("steps_to_leaf"))
    turns = (
        best_branches(messages, branches)
        .join(texts, _same("tree_id", "t") & (F.col("message_id") == F.col("n")))
        .select("tree_id", "leaf_id", "path_score", "steps_to_leaf", "role", mark.alias("mark"), body.alias("body"))
        .withColumn("end", F.sum(F.length("mark") + F.length("body")).over(order) - len(TURN_END))
        .withColumn("start", F.col("end") + len(TURN_END) - F.length("body"))
    )
    span = F.when(F.col("role") == trained_role, F.struct("start", "end"))
    return (
        turns.groupBy("tree_id", "leaf_id")
        .agg(
            F.first("path_score").alias("path_score"),
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list(F.struct(
                (-F.col("steps_to_leaf")).alias("place"), F.concat("mark", "body").alias("piece")
            ))).alias("pieces"),
            F.sort_array(F.collect_list(span)).alias("loss_mask"),
        )
        .select("tree_id", "leaf_id", "path_score", "n_turns", F.array_join("pieces.piece", "").alias("formatted"), "loss_mask")
    )


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of conversations given as numbered turns: each turn replies to the one before.

    Turns of equal number are ordered by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and describes what can be read back from the formatted texts."""
    found = format_branches(stored(linear_replies(conversations), "conversation-replies"))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = found.select(
        F.col("tree_id").alias("conv_id"), "formatted", said.alias("said"), F.size(turns).cast("long").alias("n_turns"),
        read_masked(F.col("formatted"), F.col("loss_mask")).alias("trained"),
    )
    return read.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
