"""Dialogues brought back to turns that alternate, by the cheapest edits.

The order of speakers is a small automaton: an optional system turn, then pairs
of user and assistant. Finding the cheapest edits is a shortest path through
it, which runs over neighbouring rows in chunks, all at the same time:

1. Every chunk walks from its last row to its first and works out what the
   rest of the dialogue costs from each state. It doesn't know yet what follows
   it, so it starts from a guess.
2. Costs that differ by the same amount in all states lead to the same edits.
   So a chunk is redone only if its neighbour's costs differ from the guess by
   more than a constant, and only until its own costs do no longer.
3. With the costs in place, a walk forward picks the edits.

A dialogue of any length is spread over tasks this way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwatch.llm.tables import shuffle_width
from tenantwatch.session import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last one adds to each truncated turn that stays
CHUNK_BITS = 12  # a chunk has up to 2**12 rows

WHITE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)  # states, named for the turn before
NEXT = (USER, USER, ASSISTANT, USER)  # where a turn with the role that is due leads
KEEPS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
LEGAL = {"su", "ua", "au"}
Costs = tuple[int, int, int, int]  # of all later edits, by state, less the smallest
FINISHED: Costs = (0, 2 * INSERT, INSERT, 0)
GUESS: Costs = (0, 0, 0, 0)


def _edits(kind: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, next state, cost) of a row. Its kind is its role's initial, upper-case if truncated, or ``-`` if it must go."""
    found = [("D", state, DELETE)]
    if kind != "-":
        flaw = TRUNCATED if kind.isupper() else 0
        if (kind.lower(), state) in KEEPS:
            found.append(("K", KEEPS[kind.lower(), state], KEEP + flaw))
        found.append(("Ru" if NEXT[state] == USER else "Ra", NEXT[state], REROLE + flaw))
    return found


@lru_cache(None)
def _from_row(kind: str, after: Costs) -> Costs:
    """Costs from before a row, given those from after it. There are few different ones, so nearly all calls are look-ups."""
    costs = [min(cost + after[to] for _, to, cost in _edits(kind, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


def _from_chunk(kinds: str, after: Costs) -> Costs:
    for kind in reversed(kinds):
        after = _from_row(kind, after)
    return after


def _redone(kinds: str, guessed: Costs, after: Costs, before: Costs) -> Costs:
    """Costs from before a chunk whose walk from ``guessed`` gave ``before``; stops where both walks agree."""
    for kind in reversed(kinds):
        if guessed == after:
            return before
        guessed, after = _from_row(kind, guessed), _from_row(kind, after)
    return after


@lru_cache(None)
def _pick(kind: str, after: Costs, state: int) -> tuple[str, int, int]:
    """(edits, next state, cost) at a row: of the cheapest edits, those first in the alphabet."""
    taken, spent = "", 0
    while True:
        ways = [(edit, to, cost, cost + after[to]) for edit, to, cost in _edits(kind, state)]
        due = NEXT[state]
        later = min(cost + after[to] for _, to, cost in _edits(kind, due))
        ways.append(("Iu" if due == USER else "Ia", due, INSERT, INSERT + later))
        least = min(w[3] for w in ways)
        edit, state, cost, _ = min(w for w in ways if w[3] == least)
        taken, spent = taken + edit, spent + cost
        if edit[0] != "I":
            return taken, state, spent


def _trace(kinds: str, after: Costs, state: int) -> tuple[list[str], int, int]:
    """The edits of each row of a chunk, the last state and the whole cost."""
    following = [after]
    for kind in reversed(kinds[1:]):
        following.append(_from_row(kind, following[-1]))
    edits, cost = [], 0
    for kind in kinds:
        edit, state, spent = _pick(kind, following.pop(), state)
        edits.append(edit)
        cost += spent
    return edits, state, cost


TAILS = {START: "", SYSTEM: "IuIa", USER: "Ia", ASSISTANT: ""}  # what a dialogue that ends in a state still lacks


class Repaired(NamedTuple):
    audits: DataFrame
    turns: DataFrame


def repair_dialogues(turns: DataFrame) -> Repaired:
    """Repairs every dialogue of ``turns`` (conv_id, turn, role, text).

    ``turns`` of the result has the repaired dialogues: conv_id, position
    (ascending, with gaps), role and text. ``audits`` has one row per dialogue:

    - gaps: turn numbers missing between the first and the last;
    - blank, duplicate, truncated: turns without a word, with role and text of
      an earlier turn, and without ``.``, ``!`` or ``?`` at the end, each
      counted under the first of these that holds;
    - illegal: neighbours whose roles may not follow each other;
    - cost and audit of the edits: K keeps a turn, R gives it the other role, D
      deletes it and I inserts an empty one. Blank and duplicate turns are
      always deleted. Of equally cheap edits, those first in the alphabet win.

    Turns are taken in the order of their numbers, null first; equal numbers are
    ordered by role and beginning of the text. A null role or text is
    empty. Rows without conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    rows = rows.withColumn("key", F.concat_ws(":", "conv_id", F.coalesce(F.col("turn").cast("string"), F.lit("")), "said"))
    placed = _in_order(rows)
    chunks = _chunks(placed)
    parts = materialize(_traced(chunks), "dialogue-edits")
    return Repaired(_audits(placed, parts), _repaired_turns(rows, parts))


def _in_order(rows: DataFrame) -> DataFrame:
    """One light row per distinct row, with its kind, its copies and its place among all rows."""
    bare = F.rtrim(F.col("text"), F.lit(WHITE))
    traits = {"opening": F.left("text", F.lit(32)), "blank": bare == "", "truncated": ~F.right(bare, F.lit(1)).isin(".", "!", "?")}
    keys = ["conv_id", "turn", "role", "said", "key", *traits]
    light = rows.withColumns(traits).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    firsts = light.groupBy("conv_id", "said").agg(F.min("turn").alias("_least"), F.bool_or(F.isnull("turn")).alias("_null"))
    light = light.join(firsts, ["conv_id", "said"]).withColumn("first", F.when(F.col("_null"), F.isnull("turn")).otherwise(F.col("turn") == F.col("_least")))
    initial = F.when(F.col("role") == "", "?").otherwise(F.left("role", F.lit(1)))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    light = light.withColumns(
        {"initial": initial, "kind": F.when(F.col("blank") | ~F.col("first"), "-").when(F.col("truncated"), F.upper(letter)).otherwise(letter)}
    )
    order = ["conv_id", "turn", "role", "opening", "said"]
    ranges = light.repartitionByRange(shuffle_width(rows.sparkSession), *order).sortWithinPartitions(*order)
    return materialize(ranges.drop("opening", "_least", "_null").withColumn("place", F.monotonically_increasing_id()), "dialogue-turns")


def _chunks(placed: DataFrame) -> DataFrame:
    """One row per chunk of a dialogue, with what the neighbouring chunks tell it."""
    held = F.sort_array(F.collect_list(F.struct("place", "kind", "initial", "copies", "role", "key")))
    chunks = placed.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(held.alias("rows"))
    letters = {name: F.array_join(F.col(f"rows.{field}"), "") for name, field in (("kinds", "kind"), ("initials", "initial"))}
    chunks = materialize(chunks.withColumns(letters), "dialogue-chunks")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    split = chunks.select("conv_id", "chunk", F.right("initials", F.lit(1)).alias("_end")).withColumns(
        {"before": F.lag("_end").over(order), "last": F.isnull(F.lead("chunk").over(order))}
    )
    split = materialize(split.where("before IS NOT NULL OR NOT last").drop("_end"), "split-dialogues")
    states = _states(split.join(chunks.select("conv_id", "chunk", "kinds"), ["conv_id", "chunk"]))
    whole = {"before": F.lit(""), "last": F.lit(True), "after": F.array(*map(F.lit, FINISHED)), "state": F.lit(START)}
    if states is None:
        return chunks.withColumns(whole)
    told = chunks.join(split.join(states, ["conv_id", "chunk"]), ["conv_id", "chunk"], "left")
    return told.withColumns({name: F.coalesce(name, value) for name, value in whole.items()})


def _states(split: DataFrame) -> DataFrame | None:
    """The costs after, and the state before, each chunk of the dialogues that have several."""
    if split.isEmpty():
        return None
    from_chunk = F.udf(lambda kinds, after: _from_chunk(kinds, tuple(after)), "array<int>")
    redone = F.udf(lambda kinds, *costs: _redone(kinds, *map(tuple, costs)), "array<int>")
    ends = F.udf(lambda kinds, after: [_trace(kinds, tuple(after), state)[1] for state in range(4)], "array<int>")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    finished, guess = (F.array(*map(F.lit, costs)) for costs in (FINISHED, GUESS))
    # Chunks of deleted rows alone hand the costs on unchanged, so the others look past them.
    live = split.where(F.translate("kinds", "-", "") != "").select("conv_id", "chunk", "kinds")
    live = live.withColumn("after", F.when(F.isnull(F.lead("chunk").over(order)), finished).otherwise(guess))
    live = materialize(live.withColumn("before", from_chunk("kinds", "after")), "dialogue-costs")
    while True:
        told = live.withColumn("_after", F.coalesce(F.lead("before").over(order), finished))
        if told.where("_after != after").isEmpty():
            break
        fixed = F.when(F.col("_after") == F.col("after"), F.col("before")).otherwise(redone("kinds", "after", "_after", "before"))
        live = materialize(told.select("conv_id", "chunk", "kinds", fixed.alias("before"), F.col("_after").alias("after")), "dialogue-costs")
    known = split.select("conv_id", "chunk", "kinds").join(live.select("conv_id", "chunk", "after"), ["conv_id", "chunk"], "left")
    known = known.withColumn("after", F.coalesce("after", guess))

    def follow(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks, state, states = chunks.sort_values("chunk"), START, []
        for ends in chunks["ends"]:
            states.append(state)
            state = int(ends[state])
        return chunks.drop(columns="ends").assign(state=states)

    # A few numbers per chunk of thousands of turns.
    walks = known.select("conv_id", "chunk", "after", ends("kinds", "after").alias("ends"))
    return walks.groupBy("conv_id").applyInPandas(follow, "conv_id long, chunk long, after array<int>, state int")


def _traced(chunks: DataFrame) -> DataFrame:
    @F.pandas_udf("edits array<string>, tail string, cost long, illegal long")
    def trace(kinds: pd.Series, initials: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
        found = []
        for kind, who, costs, begin, end in zip(kinds, initials, after, state, last):
            edits, stop, cost = _trace(kind, tuple(map(int, costs)), int(begin))
            tail = TAILS[stop] if end else ""
            found.append((edits, tail, cost + INSERT * len(tail) // 2, sum(a + b not in LEGAL for a, b in zip(who, who[1:]))))
        return pd.DataFrame(found, columns=["edits", "tail", "cost", "illegal"])

    found = trace("kinds", F.concat("before", "initials"), "after", "state", "last")
    return chunks.select("conv_id", "chunk", "rows", found.alias("found")).select("conv_id", "chunk", "rows", "found.*")


def _audits(placed: DataFrame, parts: DataFrame) -> DataFrame:
    more = F.col("copies") - 1
    counts = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.col("first").cast("int"))).alias("duplicate"),
        F.count_if(F.col("first") & F.col("truncated") & ~F.col("blank")).alias("truncated"),
        F.sum(more).alias("_more"),  # each further copy is an illegal neighbour and is deleted
    )
    again = F.transform("rows", lambda r: F.repeat(F.lit("D"), (r["copies"] - 1).cast("int")))
    piece = F.concat(F.array_join(F.zip_with("edits", again, lambda edit, more: F.concat(edit, more)), ""), "tail")
    pieces = F.sort_array(F.collect_list(F.struct("chunk", F.translate(piece, "ua", "").alias("piece"))))
    edits = parts.groupBy("conv_id").agg(F.sum("cost").alias("_cost"), F.sum("illegal").alias("_illegal"), F.array_join(pieces["piece"], "").alias("audit"))
    return counts.join(edits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("_illegal") + F.col("_more")).alias("illegal"),
        (F.col("_cost") + DELETE * F.col("_more")).alias("cost"), "audit",
    )


def _repaired_turns(rows: DataFrame, parts: DataFrame) -> DataFrame:
    def steps(edits: str) -> F.Column:
        return F.posexplode(F.regexp_extract_all(edits, F.lit("[IR][ua]|K"), F.lit(0))).alias("nth", "edit")

    edited = parts.select("conv_id", F.inline(F.arrays_zip("rows", "edits"))).select("conv_id", "rows.place", "rows.role", "rows.key", steps("edits"))
    tails = parts.where("tail != ''").select("conv_id", F.element_at("rows", -1)["place"].alias("place"), steps("tail"))
    new_role = F.when(F.substring("edit", 2, 1) == "u", "user").when(F.substring("edit", 2, 1) == "a", "assistant")
    stays = edited.where("edit NOT LIKE 'I%'").join(rows.groupBy("key").agg(F.min("text").alias("text")), "key")
    added = edited.where("edit LIKE 'I%'").select("conv_id", "place", "nth", "edit")
    added = added.union(tails.select("conv_id", "place", F.col("nth") + 4, "edit"))
    position = (8 * F.col("place") + F.col("nth")).alias("position")
    return stays.select("conv_id", position, F.coalesce(new_role, "role").alias("role"), "text").union(
        added.select("conv_id", position, new_role, F.lit(""))
    )


def dialogue_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each dialogue's ``role:text`` lines, in the order of position.

    A digest needs its text in order, so one task reads a dialogue; it holds one
    batch of turns at a time, however long the dialogue is.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if conv_id == own:
                    state.update(b"\n" + line)
                else:
                    if own is not None:
                        done.append((own, state.hexdigest()))
                    own, state = conv_id, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if own is not None:
            yield pd.DataFrame([(own, state.hexdigest())], columns=["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInPandas(digest, "conv_id long, sha256 string")
