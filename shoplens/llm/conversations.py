"""Repair the structure of conversations at the lowest cost.

A well-formed conversation is empty, or starts with at most one system turn and goes on
with pairs of a user and an assistant turn. The edits that lead there are a path through a
graph whose nodes are (turns read, last role kept). A path's weight is one whole number:
its high digits are the cost, and below them stand the letters of its edits, one digit of
three bits each, first edit first, with zeros after the last. The smaller number is the
cheaper path and, at equal cost, the one whose letters come first in ASCII order, so the
shortest path by plain integer comparison settles everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.udf import text_column

INK = r"[^\x20\x09-\x0D]"
LETTERS = " DIKR"  # delete, insert, keep, rerole; a letter's digit is its place here
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DUE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best edits for turns with these role initials and faults.

    A fault is ``x`` for a turn that must go, ``t`` for a truncated one, else anything.
    Deleting everything costs 3 a turn, so at most 1.5 edits a turn are inserts; each
    number has room for them, and the time grows with the square of the turns.
    """
    n = len(initials)
    bits = 3 * (n + 3 * n // 2 + 2)
    digits = (1 << bits) - 1

    def before(letter: str, cost: int, rest: int) -> int:
        return ((rest >> bits) + cost << bits) + (LETTERS.index(letter) << bits - 3) + ((rest & digits) >> 3)

    best = {START: 0, ASSISTANT: 0}
    for at in range(n, -1, -1):
        if at < n:
            later, best = best, {}
            for state, follows in FOLLOWS.items():
                ways = [before("D", 3, later[state])] if state in later else []
                if faults[at] != "x":
                    late = int(faults[at] == "t")
                    due = follows[DUE[state][0]]
                    if due in later:
                        ways.append(before("R", 2 + late, later[due]))
                    if follows.get(initials[at]) in later:
                        ways.append(before("K", late, later[follows[initials[at]]]))
                if ways:
                    best[state] = min(ways)
        for _ in range(2):  # a third insert in a row only repeats what one does
            best |= {state: min(ways) for state, follows in FOLLOWS.items() if (ways := [
                best[s] for s in (state,) if s in best] + [
                before("I", 2, best[s]) for s in (follows[DUE[state][0]],) if s in best])}
    letters = best[START] & digits
    edits = (LETTERS[letters >> shift & 7] for shift in range(bits - 3, -1, -3))
    return best[START] >> bits, "".join(edits).rstrip()


def repaired_turns(initials: str, edits: str) -> tuple[list[int], list[str]]:
    """For each turn after ``edits``: the turn it comes from (-1: inserted), and its new role
    (empty: its own)."""
    places, roles, at, state = [], [], 0, START
    for edit in edits:
        if edit != "D":
            own = edit == "K"
            places.append(-1 if edit == "I" else at)
            roles.append("" if own else DUE[state])
            state = FOLLOWS[state][initials[at] if own else DUE[state][0]]
        at += edit != "I"
    return places, roles


def repair(initials: str, faults: str) -> tuple[int, int, str, list[int], list[str]]:
    """Illegal neighbours, cost, edits and the turns after them."""
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits(initials, faults)
    return illegal, cost, edits, *repaired_turns(initials, edits)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest repair.

    Returns (``id_col``, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired):
    missing turn numbers; turns whose first fault is to be blank, to repeat an earlier role
    and text, or not to end in ``.``, ``!`` or ``?``; neighbours whose roles can't follow
    each other; the cost and letters of the edits (keep 0, rerole 2, delete 3, insert 2; a
    truncated turn that stays adds 1); and the turns after them, as (role, text).

    Turns are read in order of turn number, nulls first, and by role and text where it
    repeats. Null roles and texts count as one space. Null ids are one conversation. An
    empty table gives no rows. Other columns are ignored. Texts stay in Spark's rows; only
    two characters a turn go through the search. A conversation is one row of the result,
    so its turns must fit in one.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("_id"), F.col(turn_col).alias("turn"), role.alias("role"),
                        text.alias("text")).repartition("_id")
    copies = Window.partitionBy("_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("copy", F.row_number().over(copies))
    fault = (F.when(~F.col("text").rlike(INK), "b").when(F.col("copy") > 1, "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-"))
    turn = F.struct("turn", "role", "text", "copy", fault.alias("fault"))
    talks = rows.withColumn("t", turn).groupBy("_id").agg(
        F.sort_array(F.collect_list("t")).alias("_turns"),
        *[F.count_if(F.col("t.fault") == k[0]).alias(k) for k in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1).cast("long").alias("_span"))

    def letters(one: Column) -> Column:
        return F.array_join(F.transform("_turns", one), "")

    initials = letters(lambda t: F.when(t["role"].rlike("^[sua]"), F.left(t["role"], F.lit(1))).otherwise("-"))
    faults = letters(lambda t: F.translate(t["fault"], "bd", "xx"))
    plan = text_column(lambda: lambda a, b: map(repair, a, b),
                       "illegal long, cost long, audit string, places array<int>, roles array<string>",
                       initials, faults)
    numbers = F.array_distinct(F.filter(F.transform("_turns", lambda t: t["turn"]), lambda n: n.isNotNull()))
    repaired = F.transform(F.arrays_zip("_plan.places", "_plan.roles"), lambda p: F.struct(
        F.when(p["roles"] == "", F.get("_turns", p["places"])["role"]).otherwise(p["roles"]).alias("role"),
        F.coalesce(F.get("_turns", p["places"])["text"], F.lit("")).alias("text")))
    return talks.withColumn("_plan", plan).select(
        F.col("_id").alias(id_col), F.coalesce(F.col("_span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", "_plan.illegal", "_plan.cost", "_plan.audit",
        repaired.alias("repaired"))
