"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Keeping a turn is free, giving it the role user or
assistant costs 1, deleting it 2, and inserting an empty turn 5.  Blank turns and
repeats of an earlier turn must be deleted; a truncated turn that stays costs 5.
Among equally cheap repairs the one whose edits, written as D, I, K and R in
order, come first in ASCII order wins.

Turns are sorted once over all conversations, so that a very long one is spread
over many tasks.  The search for the edits sees one character for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from quotestream.llm.staging import staged

SPACE = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: A turn's role as s, u, a or o (other): as it is, in capitals if truncated, as a digit if it must go.
_SOUND, _CUT, _GONE = "suao", "SUAO", "1234"
#: What may follow nothing, a system, a user and an assistant turn, and the place this leads to.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEVER = float("inf")


def _edits(code: str, state: int) -> list[tuple[int, str, str, int]]:
    """What can be done with a turn after ``state``: cost, initial, mark of the outcome and the next state."""
    kind = _SOUND[(_SOUND + _CUT + _GONE).index(code) % 4]
    extra = TRUNCATED if code in _CUT else 0
    found = [(DELETE, "D", "D", state)]
    if code not in _GONE:
        found += [(extra, "K", "K", after) for role, after in _FOLLOWS[state].items() if role == kind]
        found += [(RELABEL + extra, "R", role.upper(), after) for role, after in _FOLLOWS[state].items() if role not in (kind, "s")]
    return found


_EDITS = {(code, state): _edits(code, state) for code in _SOUND + _CUT + _GONE for state in range(4)}


def _insertion(state: int) -> tuple[int, str, str, int]:
    role = "a" if state == 2 else "u"
    return INSERT, "I", role, _FOLLOWS[state][role]


def _bounds(codes: str) -> list[list[float]]:
    """For each number of turns done and each state, the least cost of what is left."""
    bounds, left = [], [0, _NEVER, _NEVER, 0]
    for code in [None, *reversed(codes)]:
        if code:
            left = [min(cost + left[after] for cost, _, _, after in _EDITS[code, state]) for state in range(4)]
        user, assistant = min(left[2], INSERT + left[3]), min(left[3], INSERT + left[2])
        left = [min(left[0], INSERT + user), min(left[1], INSERT + user), user, assistant]
        bounds.append(left)
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, list[str]]:
    """The least cost, and the outcome of each turn: K, D, or U or A for a new role, with u and a for turns put in.

    Branch and bound, depth first.  A branch is left when its cost and the least
    cost of the turns after it do not beat the best repair so far, or when its
    turn and state were reached as cheaply before.  Branches are taken by that sum,
    equal ones in the order of their initials.  The bound is exact, so of equally
    cheap repairs the first in ASCII order is found first.
    """
    bounds = _bounds(codes)
    best, found = _NEVER, None
    reached: dict[tuple[int, int], float] = {}
    stack = [(0, 0, 0, None)]
    while stack:
        cost, turn, state, path = stack.pop()
        if cost + bounds[turn][state] >= best or reached.get((turn, state), _NEVER) <= cost:
            continue
        reached[turn, state] = cost
        if turn == len(codes) and state in (0, 3):
            best, found = cost, path
            continue
        edits = [(*_insertion(state), turn)]
        if turn < len(codes):
            edits += [(*edit, turn + 1) for edit in _EDITS[codes[turn], state]]
        branches = [(cost + c + bounds[at][after], initial, cost + c, at, after, mark) for c, initial, mark, after, at in edits]
        stack += [(total, at, after, (path, mark)) for _, _, total, at, after, mark in sorted(branches, reverse=True)]
    marks = []
    while found:
        found, mark = found
        marks.append(mark)
    outcomes = [""]
    for mark in reversed(marks):
        outcomes[-1] += mark
        if mark in "KDUA":
            outcomes.append("")
    last = outcomes.pop()
    if outcomes:
        outcomes[-1] += last
    return best, outcomes


@F.pandas_udf(StructType().add("cost", LongType()).add("outcomes", ArrayType(StringType())))
def _repairs(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(c) for c in codes], columns=["cost", "outcomes"])


def _coded(turns: DataFrame) -> DataFrame:
    """Each turn's fault and its role and fault as one character."""
    stripped = F.rtrim("text", F.lit(SPACE))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    short = turns.select(
        "conv_id", "turn", "place", said.alias("said"), F.left("role", F.lit(1)).alias("initial"),
        (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("cut"),
    )
    # The first turn to say something keeps its place; the others repeat it.
    first = short.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault").isNull(), role).when(F.col("fault") == "truncated", F.upper(role)).otherwise(F.translate(role, _SOUND, _GONE))
    return short.join(first, "place", "left").withColumn("fault", fault).select("conv_id", "turn", "place", "fault", code.alias("code"))


def _by_conversation(coded: DataFrame) -> DataFrame:
    """Each conversation's codes in order, and its turns' places, gathered by stretches of neighbouring turns."""
    stretch = F.shiftright("place", 33)
    codes = F.array_join(F.array_sort(F.collect_list(F.struct("place", "code")))["code"], "")
    parts = coded.groupBy("conv_id", stretch.alias("part")).agg(F.min("place").alias("start"), codes.alias("codes"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes"))).alias("parts"))
    places = F.flatten(F.transform("parts", lambda p: F.sequence(p["start"], p["start"] + F.length(p["codes"]) - 1)))
    return whole.select("conv_id", F.array_join("parts.codes", "").alias("codes"), places.alias("places"))


def _count(fault: str) -> Column:
    return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations of ``conv_id, turn, role, text``; returns reports and the repaired turns.

    Reports have one row for each conversation: ``conv_id``, ``gaps`` (turn numbers
    missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles
    cannot follow each other), ``cost`` and ``audit`` (the initials of the edits).
    Repaired turns are ``conv_id, place, extra, role, text``, in that order.

    Turns are taken by number, nulls first, equal ones by role and text.  Null
    roles and texts count as empty, a null ``conv_id`` is a conversation like any
    other, repeated rows repeat a turn, and other columns are ignored.  An empty
    table gives empty results.
    """
    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = filled.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())
    turns = staged(in_order, "ordered_turns")
    coded = staged(_coded(turns), "coded_turns")
    solved = staged(_by_conversation(coded).withColumn("repair", _repairs("codes")), "repairs")

    counts = coded.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    initials = F.translate("codes", _CUT + _GONE, _SOUND * 2)
    illegal = F.length("codes") - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    audit = F.translate(F.array_join("repair.outcomes", ""), "uaUA", "IIRR")
    reports = solved.join(counts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "repair.cost", audit.alias("audit")
    )

    outcomes = solved.select(F.explode(F.arrays_zip("places", F.col("repair.outcomes").alias("outcomes"))).alias("o"))
    outcomes = outcomes.select("o.*").toDF("place", "outcome")
    marks = F.regexp_extract_all("outcome", F.lit("[uaKUA]"), F.lit(0))
    edited = turns.join(outcomes, "place").select("conv_id", "place", "role", "text", F.posexplode(marks).alias("extra", "mark"))
    role = F.when(F.col("mark") == "K", F.col("role")).when(F.lower("mark") == "u", "user").otherwise("assistant")
    text = F.when(F.col("mark").isin("u", "a"), "").otherwise(F.col("text"))
    return reports, edited.select("conv_id", "place", "extra", role.alias("role"), text.alias("text"))


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's repaired turns, ``role:text`` on lines of their own.

    Turns stream past in order, so that a conversation of any length takes no memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["role"], batch["text"]):
                if sha and conversation == current:
                    sha.update(b"\n")
                else:
                    if sha:
                        done.append((current, sha.hexdigest()))
                    current, sha = conversation, hashlib.sha256()
                sha.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if sha:
            yield pd.DataFrame([(current, sha.hexdigest())], columns=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "extra").mapInPandas(digest, f"conv_id {kind}, sha256 string")
