"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or a system turn at most and then pairs of a user's
and an assistant's turn.  Turns can be kept, given another role, deleted or
inserted.  An item says that the first ``i`` turns are repaired and which role came
last; with the next turn, each edit deduces a further item at a higher cost.  Items
wait on an agenda and leave it lightest first, so an item's first appearance is its
cheapest repair, and work ends with the first whole conversation.

Turns stream through a task in order.  Long conversations are repaired in stretches,
from each role that the one before may end with, so memory holds one stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Roles that may follow, by the initial of the last one.
NEXT = {"": ("system", "user"), "s": ("user",), "u": ("assistant",), "a": ("user",)}
WHOLE = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns of a stretch.
STRETCH = 512
BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def agenda(turns: list[dict], last: str = "") -> Iterator[tuple[str, int, str]]:
    """The cheapest repairs of all ``turns`` after a role ``last``: ``last role, cost, edits``, lightest first.

    Edits are K, R, D and I in order; equal costs go to the edits that sort first.
    A kept turn costs nothing, so at one cost, items with more turns wait longer:
    then nothing that leaves the agenda can be undercut later.
    """
    waiting, done = [(0, 0, "", last)], set()
    while waiting:
        cost, i, edits, last = heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = NEXT[last][-1]
        heappush(waiting, (cost + INSERT, i, edits + "I", wanted[0]))
        if i == len(turns):
            yield last, cost, edits
            continue
        turn = turns[i]
        heappush(waiting, (cost + DELETE, i + 1, edits + "D", last))
        if turn["fault"] not in ("blank", "duplicate"):
            cost += TRUNCATED * (turn["fault"] == "truncated")
            heappush(waiting, (cost + REROLE, i + 1, edits + "R", wanted[0]))
            if any(turn["role"][:1] == role[0] for role in NEXT[last]):
                heappush(waiting, (cost, i + 1, edits + "K", turn["role"][0]))


def apply(turns: list[dict], edits: str, last: str = "") -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    rows = iter(turns)
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(rows)
        if edit != "D":
            role = turn["role"] if edit == "K" else NEXT[last][-1]
            last = role[0]
            yield role, turn["text"]


def _repaired(turns: Iterator[dict]) -> tuple[int, str, str]:
    """Cost, edits and digest of the cheapest repair of a conversation of any length."""
    ways = {"": (0, "", hashlib.sha256())}
    stretch = list(islice(turns, STRETCH))
    while stretch:
        following = list(islice(turns, STRETCH))
        found: dict[str, tuple] = {}
        for begin, (before, edits, _) in ways.items():
            for end, cost, more in agenda(stretch, begin):
                if following or end in WHOLE:
                    found[end] = min(found.get(end, (float("inf"),)), (before + cost, edits + more, begin, more))
                if not following and end in WHOLE:
                    break
        if not following:
            found = dict([min(found.items(), key=itemgetter(1))])
        new = {}
        for end, (cost, edits, begin, more) in found.items():
            digest, begun = ways[begin][2].copy(), bool(ways[begin][1].strip("D"))
            for role, text in apply(stretch, more, begin):
                digest.update(f"{'\n' * begun}{role}:{text}".encode())
                begun = True
            new[end] = cost, edits, digest
        ways, stretch = new, following
    cost, edits, digest = min(ways.values(), key=itemgetter(0, 1))
    return cost, edits, digest.hexdigest()


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id`` with ``gaps`` (turn numbers missing between first and last),
    ``blank``, ``duplicate`` and ``truncated`` turns (each counted for its first
    fault), ``illegal`` neighbours, the ``cost`` of the repair, its ``audit`` (an
    initial for each edit: keep, rerole, delete, insert) and ``repaired_sha256`` of
    the repaired ``role:text`` lines.  Turns are taken by number, nulls first, then
    by role and text.  Null roles and texts count as one space.  Rows with a null
    conv_id are one conversation.  Other columns are ignored.

    A conversation's digest depends on its turns in order, so one task reads them
    all, but never holds more than a stretch of them.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("seen"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    rows = rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault).drop("seen").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, own in groupby((row for batch in batches for row in _rows(batch)), itemgetter("conv_id")):
            counts = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
            cost, edits, digest = _repaired(_counted(own, counts))
            out.append(counts | {"cost": cost, "audit": edits, "repaired_sha256": digest})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out)
    return rows.mapInArrow(run, f"conv_id {kind}, {SCHEMA}")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(0, batch.num_rows, STRETCH):
        yield from batch.slice(i, STRETCH).to_pylist()


def _counted(turns: Iterator[dict], counts: dict) -> Iterator[dict]:
    """The turns as they are, while ``counts`` takes in their faults."""
    number = role = None
    for turn in turns:
        if turn["fault"]:
            counts[turn["fault"]] += 1
        if role is not None and role[:1] + turn["role"][:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        if number is not None and turn["turn"] != number:
            counts["gaps"] += turn["turn"] - number - 1
        number, role = turn["turn"], turn["role"]
        yield turn


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, from the turns and what ``repair`` found for them."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(F.col("conv_id").alias("of"), "turn", F.coalesce("role", F.lit(" ")).alias("was"), F.coalesce("text", F.lit(" ")).alias("said"))
    rows = rows.withColumn("row", F.row_number().over(Window.partitionBy("of").orderBy("turn", "was", "said"))).drop("turn")
    edits = repairs.select("conv_id", "audit", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    so_far = F.left("audit", F.col("at") + 1)
    taken, kept = F.length(F.regexp_replace(so_far, "I", "")), F.length(F.regexp_replace(so_far, "D", ""))
    after = F.length(F.regexp_replace("audit", "D", "")) - kept
    edits = edits.select("conv_id", "edit", F.when(F.col("edit") != "I", taken).alias("row"), kept.alias("place"), F.when(after % 2 == 0, "assistant").otherwise("user").alias("fits")).where("edit <> 'D'")
    joined = edits.join(rows, F.expr("conv_id <=> of") & (edits["row"] == rows["row"]), "left")
    return joined.select("conv_id", "place", F.when(F.col("edit") == "K", F.col("was")).otherwise(F.col("fits")).alias("role"), F.coalesce("said", F.lit("")).alias("text"))
