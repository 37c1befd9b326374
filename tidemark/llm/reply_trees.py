"""Chat formatting of reply trees: the best root-to-leaf paths, each written as one conversation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings that a tokenizer may read as control tokens, without their first character; none survives inside a text.
CONTROLS = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]"
#: The role whose texts are trained on.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, or one more where some stand already."""
    return F.regexp_replace(text, rf"([<\[]\\*)(?={CONTROLS})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROLS})", "$1")


def _all_ends(levels: list[DataFrame]) -> DataFrame:
    """The messages that have reached their root, from whichever table."""
    return reduce(DataFrame.unionByName, [level.where("up is null") for level in levels])


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables ``(tree_id, node_id, up, steps, total)``: in the kth, ``up`` is the ancestor 2**k steps up.

    Each comes from a self-join of the one before, so a tree takes as many
    joins as the logarithm of its depth.  ``steps`` and ``total`` count the
    messages below ``up`` and add their scores.  Messages that have reached
    their root are not in later tables; an ancestor left in the last one is part
    of a loop.
    """
    parents = messages.select("tree_id", F.col("node_id").alias("parent_id"), F.col("node_id").alias("up"))
    level = messages.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", "up", F.lit(1).cast("long").alias("steps"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total")
    )
    levels, most = [stored(level)], messages.count()
    while 1 << (len(levels) - 1) <= most and not levels[-1].where("up is not null").isEmpty():
        low = levels[-1].where("up is not null")
        high = _all_ends(levels).unionByName(low).select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("added"))
        levels.append(
            stored(
                low.join(high, ["tree_id", "up"], "left").select(
                    "tree_id",
                    "node_id",
                    F.col("next").alias("up"),
                    (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                    (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total"),
                )
            )
        )
    return levels


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id, leaf_id, branch, node_id, below``: the messages of each tree's best paths.

    A path leads from a root to a message without replies.  Paths rank by the
    mean score of their messages, ties by the smaller leaf id; ``branch`` is the
    rank and ``below`` the number of messages under this one.  Only the paths
    chosen are written out, again by doubling steps.
    """
    levels = _ancestors(messages)
    replied = messages.select("tree_id", F.col("parent_id").alias("node_id")).where("node_id is not null")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node_id"))
    leaves = _all_ends(levels).join(replied, ["tree_id", "node_id"], "left_anti").withColumn("branch", rank).where(F.col("branch") <= branches)
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "branch", "node_id", F.lit(0).cast("long").alias("below"))
    for k in reversed(range(len(levels))):
        ups = levels[k].where("up is not null").select("tree_id", "node_id", "up")
        higher = paths.join(ups, ["tree_id", "node_id"]).select("tree_id", "leaf_id", "branch", F.col("up").alias("node_id"), (F.col("below") + (1 << k)).alias("below"))
        paths = stored(paths.unionByName(higher))
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id, leaf_id, branch, formatted, loss_spans``.

    ``messages`` has ``tree_id, node_id, parent_id, role, text, score``.  A turn
    is written as start mark, role, line break, text and end mark.  Roles are
    percent-encoded and control strings in texts escaped, so the turns can be
    read back exactly.  ``loss_spans (start, length)`` are the places, in code
    points from 0, of the texts to train on.

    Null roles and texts count as empty, null scores as 0.  A message whose
    parent is missing is a root.  Of rows with one ``node_id`` one stays.
    Messages that answer each other in a loop are on no path.
    """
    names = ["tree_id", "node_id", "parent_id", "role", "text", "score"]
    messages = stored(messages.select(*names).dropDuplicates(["tree_id", "node_id"]))
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = (
        best_paths(messages, branches)
        .join(messages.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
        .withColumn("body", escape(F.coalesce("text", F.lit(""))))
        .withColumn("piece", F.concat(head, "body", F.lit(f"{TURN_END}\n")))
    )
    path = ["tree_id", "leaf_id", "branch"]
    read = F.sum(F.length("piece")).over(Window.partitionBy(*path).orderBy(F.desc("below")))
    start = (read - F.length("body") - len(TURN_END) - 1).cast("long")
    turn = F.struct((-F.col("below")).alias("place"), "piece", (F.col("role") == LEARNED_ROLE).alias("learned"), "start", F.length("body").cast("long").alias("length"))
    ordered = turns.withColumn("start", start).groupBy(*path).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return ordered.select(*path, F.array_join("turns.piece", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    pattern = rf"(?s)\Q{TURN_START}\E(.*?)\n(.*?)\Q{TURN_END}\E\n"
    roles, texts = (F.regexp_extract_all(formatted, F.lit(pattern), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
