"""Formatting reply trees as conversations.

Messages point to the message they answer.  Self-joins double how far each
message sees towards its root, so a thread of 400 replies takes nine.  They give
every leaf its depth and the score of its branch; the best branches of each tree
are then unrolled through the same tables and formatted.

Each turn stands between control strings, by role: ``[INST]`` and ``[/INST]`` for
the user, ``<s>`` and ``</s>`` for the assistant, ``<<SYS>>`` and ``<</SYS>>`` for
the system, and ``<<ROLE>>name<<TEXT>>`` and ``<</ROLE>>`` for any other.  A
control string inside a text gets a backslash after its first character, one more
if it has some already, and so can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.staging import staged

MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
#: What follows the first character of each control string.
_REST = r"(/?s>|</?(?:SYS|ROLE|TEXT)>>|/?INST\])"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|<<ROLE>>.*?<</ROLE>>"


def escape(text: Column) -> Column:
    """Break every control string in a text."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1$2")


def thread_messages(rows: DataFrame, thread: str, turn: str, role: str, text: str) -> DataFrame:
    """Plain threads as reply trees: every message answers the one before.

    Messages with equal turns follow each other by role and text, nulls first.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    named = rows.select(*[F.col(c).alias(a) for c, a in ((thread, "tree"), (turn, "turn"), (role, "role"), (text, "text"))])
    numbered = named.withColumn("message", F.row_number().over(order).cast("long"))
    answered = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.select("tree", "message", answered.alias("answers"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the best root-to-leaf paths: ``tree, leaf, branch, node, place``.

    ``branch`` ranks a tree's leaves by the summed score of their path, ties by
    message; ``place`` is how far a message is above the leaf.
    """
    node = F.struct("tree", "message")
    links = messages.select(node.alias("node"), F.struct("tree", F.col("answers").alias("message")).alias("up"), "answers", "score")
    known = links.select(F.col("node").alias("known"))
    up = F.when(F.col("answers").isNotNull(), F.col("known"))
    jump = links.join(known, F.col("up") == F.col("known"), "left")
    jump = jump.select("node", up.alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"), F.lit(1).cast("long").alias("steps"))
    jumps = [staged(jump, "reply_jumps")]
    total = jumps[0].count()
    while jumps[-1].where("up IS NOT NULL").limit(1).count() and 2 ** len(jumps) <= 2 * total:
        far = jumps[-1].select(
            F.col("node").alias("via"), F.col("up").alias("far"), F.col("score").alias("more"), F.col("steps").alias("further")
        )
        doubled = jumps[-1].join(far, F.col("up") == F.col("via"), "left").select(
            "node",
            F.col("far").alias("up"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
        )
        jumps.append(staged(doubled, "reply_jumps"))

    # Replies that answer each other in a circle never reach a root.
    whole = jumps[-1].where("up IS NULL").select("node", "score", "steps")
    answered = jumps[0].where("up IS NOT NULL").select(F.col("up").alias("node")).distinct()
    rank = F.row_number().over(Window.partitionBy("node.tree").orderBy(F.desc("score"), "node.message"))
    leaves = whole.join(answered, "node", "left_anti").withColumn("branch", rank).where(F.col("branch") <= branches)

    # (node, steps) stands for a message and the next steps - 1 above it; halve until each stands for itself.
    path = leaves.select(F.col("node").alias("leaf"), "branch", "node", F.lit(0).cast("long").alias("place"), "steps")
    for k in reversed(range(len(jumps) - 1)):
        hop = jumps[k].select(F.col("node").alias("via"), F.col("up").alias("far"))
        span = F.lit(2**k).cast("long")
        upper = path.where(F.col("steps") > span).join(hop, F.col("node") == F.col("via"))
        upper = upper.select("leaf", "branch", F.col("far").alias("node"), F.col("place") + span, F.col("steps") - span)
        path = staged(path.withColumn("steps", F.least("steps", span)).union(upper), "reply_paths")
    return path.select("leaf.tree", F.col("leaf.message").alias("leaf"), "branch", "node", "place")


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best branches of each reply tree as one conversation each.

    Takes ``tree, message, answers, role, text, score`` and returns ``tree,
    branch, formatted, loss_spans``: the latter are the ``start`` and ``length``
    in code points of the assistant's texts, the part a model learns from.

    Null texts and roles count as empty, a null score as 0.  A message whose
    ``answers`` is null or unknown is a root.  Of messages that share tree and
    id, the one with the smallest content counts.  Messages that answer each
    other in a circle belong to no branch.  A null tree is a tree like any
    other, and an empty table gives an empty result.
    """
    fields = ["answers", "role", "text", "score"]
    unique = messages.groupBy("tree", "message").agg(F.min(F.struct(*fields)).alias("m"))
    messages = staged(unique.select("tree", "message", *[f"m.{f}" for f in fields]), "messages")
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    opening = F.concat(F.lit(OTHER[0]), escape(role), F.lit(OTHER[1]))
    closing = F.lit(OTHER[2])
    for name, (start, end) in MARKS.items():
        opening = F.when(role == name, F.lit(start)).otherwise(opening)
        closing = F.when(role == name, F.lit(end)).otherwise(closing)
    turns = messages.select(
        F.struct("tree", "message").alias("node"), opening.alias("opening"), text.alias("body"), closing.alias("closing"), role.alias("role")
    )
    path = best_branches(messages, branches).join(turns, "node")
    length = F.length("opening") + F.length("body") + F.length("closing")
    before = F.sum(length).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("place"))) - length
    placed = path.select(
        "tree",
        "leaf",
        "branch",
        F.struct(
            (-F.col("place")).alias("order"),
            F.concat("opening", "body", "closing").alias("turn"),
            F.when(
                F.col("role") == "assistant",
                F.struct((before + F.length("opening")).alias("start"), F.length("body").cast("long").alias("length")),
            ).alias("loss"),
        ).alias("t"),
    )
    chats = placed.groupBy("tree", "leaf", "branch").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return chats.select(
        "tree",
        "branch",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of ``role`` and ``text``."""

    def one(turn: Column) -> Column:
        inner = F.substring_index(turn, OTHER[1], 1)
        role = F.expr("null").cast("string")
        text = role
        for name, (start, end) in MARKS.items():
            role = F.when(F.startswith(turn, F.lit(start)), F.lit(name)).otherwise(role)
            text = F.when(F.startswith(turn, F.lit(start)), _between(turn, len(start), len(end))).otherwise(text)
        role = F.coalesce(role, unescape(F.substring(inner, F.lit(len(OTHER[0]) + 1), F.length(inner))))
        text = F.coalesce(text, _between(turn, F.length(inner) + len(OTHER[1]), len(OTHER[2])))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), one)


def _between(text: Column, start: Column | int, end: int) -> Column:
    start = start if isinstance(start, Column) else F.lit(start)
    return F.substring(text, start + 1, F.length(text) - start - end)


def read_back(chats: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations say and of what their loss mask covers."""
    turns = chats.select("*", parse_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    learned = turns.select(
        "tree", "branch", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.array_join(masked, "").alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return learned.select(
        "tree", "branch", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
