"""Chat training texts from trees of replies.

A message names the one it answers, so a conversation is a tree and each leaf
ends one possible dialogue.  Self-joins that double their reach each time find
the root of every message and the score of its branch; the best branches are
then spread into their messages and written with turn marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlake.llm.tables import stored

END = "</turn>\n"
#: Turn marks inside a text, which may already be escaped.
_MARK, _ESCAPED = r"<(\\*)(/?)turn\b", r"<\\(\\*)(/?)turn\b"


def escape(text: Column) -> Column:
    """Put a backslash into each turn mark of a text."""
    return F.regexp_replace(text, _MARK, r"<\\$1$2turn")


def unescape(text: Column) -> Column:
    """Undo ``escape``, whatever the text was."""
    return F.regexp_replace(text, _ESCAPED, r"<$1$2turn")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best ``branches`` root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``node``, ``parent`` (null for a root) and
    ``score``.  A path ranks by its mean score, then by the smaller leaf.
    Returns ``tree``, ``leaf``, ``node`` and ``above``, the number of messages
    between node and leaf.  Nodes are unique within a tree; a message whose
    parent is missing starts a tree of its own, and replies in a circle, which
    no root reaches, are left out.  Messages with a null ``tree`` form one tree.
    """
    return _paths(_held(messages), branches).withColumn("tree", F.col("tree")["tree"])


def _held(messages: DataFrame) -> DataFrame:
    """Messages with ``tree`` inside a struct, which is never null and so
    joins like any other key."""
    return messages.withColumn("tree", F.struct("tree"))


def _paths(messages: DataFrame, branches: int) -> DataFrame:
    nodes = messages.select("tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    reach = nodes.join(known, ["tree", "up"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).cast("long").alias("steps"))
    jumps = [stored(reach, "replies")]
    limit = jumps[0].count().bit_length()
    while len(jumps) <= limit and not jumps[-1].filter("up is not null").isEmpty():
        far = jumps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("far"), F.col("score").alias("more"), F.col("steps").alias("further"))
        jumps.append(stored(jumps[-1].join(far, ["tree", "up"], "left").select(
            "tree", "node", F.col("far").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps")), "replies"))
    answered = jumps[0].filter("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = jumps[-1].filter("up is null").join(answered, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("steps")), "node")
    paths = leaves.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    # Each jump adds its reach to all messages found so far: every distance
    # is a sum of powers of two, so each message is found once.
    for k in range(len(jumps) - 2, -1, -1):
        hop = jumps[k].filter("up is not null").select("tree", "node", "up")
        paths = stored(paths.unionByName(
            paths.join(hop, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("above") + (1 << k)).alias("above"))), "paths")
    return paths


def format_paths(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One text for each chosen path of each tree.

    Besides what ``reply_paths`` needs, messages have ``role`` (one line) and
    ``text``; nulls are empty.  ``formatted`` has every message as
    ``<turn ROLE>``, a line feed, its escaped text and ``</turn>``.  ``loss``
    has the start (from 0) and length, in characters, of the texts of
    ``learned_role``, the ones a model is to learn.
    """
    messages = _held(messages)
    paths = _paths(messages, branches)
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turns = paths.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "leaf", "above", role.alias("role"), F.concat(F.lit("<turn "), role, F.lit(">\n")).alias("head"), text.alias("body"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    turns = turns.withColumn("start", F.sum(size).over(before) - size + F.char_length("head"))
    turn = F.struct("start", F.char_length("body").alias("length"), (F.col("role") == learned_role).alias("learn"), F.concat("head", "body", F.lit(END)).alias("turn"))
    return turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        F.col("tree")["tree"].alias("tree"), "leaf", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"])).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted text."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        F.regexp_extract(p, r"\A<turn (.*)>\n", 1).alias("role"),
        unescape(F.regexp_replace(p, r"\A<turn .*>\n", "")).alias("text")))


def conversation_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: each row answers the one before it
    by turn; rows of the same turn follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return rows.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(1.0)})


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: digests of its turns and of
    the text under the loss mask."""
    texts = format_paths(stored(conversation_replies(conversations), "messages"))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"]))), "")
    return texts.select("tree", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
