"""Cheapest repair of conversations whose turns are lost, empty, repeated or under a wrong role.

A good conversation may open with a system turn, and then user and assistant take turns
until the assistant has the last word.  Every turn is kept, given another role or deleted, and
turns without text are inserted where one is missing.  The costs of all edits of a
conversation form a graph: its nodes are a place between two turns and what came last.
Going backwards gives each node the least cost to the end, and only arcs on cheapest paths stay.

Many paths can cost the same, so one is chosen by its audit, the initials of its edits.  Nodes are ranked by
their least audit of length 1, then 2, 4, 8 and so on: the rank at twice the length comes from the
rank of a node and the rank of the node that its pointer reaches, and pointers double their reach
each time.  The least path is then read off through the same pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.batches import map_rows

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What came last: nothing yet, the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is given the role which the state before it asks for; inserted turns do the same.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a kept turn leads, by state and initial of its role.
KEPT = {(NOTHING, "s"): SYSTEM, (ASSISTANT, "u"): USER, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT}
#: Initials of the edits, in the order that decides between equally cheap repairs.
LETTERS = "DIKR"
SPACES = " \t\n\v\f\r"
GOOD_PAIRS = ("su", "ua", "au")
#: Conversations up to this many turns are remembered by their roles and faults.
REMEMBERED_TURNS = 64
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}


def edit_graph(initials: str, faults: str) -> tuple[int, np.ndarray]:
    """The least cost of a conversation, and the arcs that lie on cheapest paths.

    Node 4 * i + state stands before turn i; the last node is the end.  The arcs of a node are the
    nodes that its edits lead to, one column for each letter in ``LETTERS``, or -1.
    """
    n, end = len(initials), 4 * len(initials) + 4
    arcs = np.full((end + 1, len(LETTERS)), -1, dtype=np.int64)
    costs = [0, 2 * INSERT, INSERT, 0]  # after the last turn, only inserted turns can follow
    for i in range(n, -1, -1):
        if i < n:
            later, costs = costs, []
            extra = TRUNCATED if faults[i] == "t" else 0
            ways = []
            for state in range(4):
                kept = KEPT.get((state, initials[i]))
                own = {"D": (DELETE + later[state], state)}
                if faults[i] not in "bd":
                    own["R"] = (extra + REROLE + later[FOLLOWS[state]], FOLLOWS[state])
                    if kept is not None:
                        own["K"] = (extra + later[kept], kept)
                ways.append(own)
                costs.append(min(own.values())[0])
            for state in (NOTHING, SYSTEM, USER, ASSISTANT, USER):  # user and assistant lead to each other
                costs[state] = min(costs[state], INSERT + costs[FOLLOWS[state]])
            for state, own in enumerate(ways):
                for letter, (cost, to) in own.items():
                    if cost == costs[state]:
                        arcs[4 * i + state, LETTERS.index(letter)] = 4 * (i + 1) + to
        for state in range(4):
            if costs[state] == INSERT + costs[FOLLOWS[state]]:
                arcs[4 * i + state, LETTERS.index("I")] = 4 * i + FOLLOWS[state]
    return costs[NOTHING], arcs


def least_audit(arcs: np.ndarray) -> str:
    """The letters of the least path from the first node to the end.

    No two arcs of a node share a letter, so the least letter gives the first pointers.
    """
    end = len(arcs) - 1
    nodes = np.arange(end + 1)
    open_end = (arcs < 0).all(axis=1)  # nothing left to do
    first = np.where(open_end, 0, (arcs >= 0).argmax(axis=1))
    rank = np.where(open_end, 0, first + 1)
    reach = np.where(open_end, end, arcs[nodes, first])
    while (reach != end).any():
        rank = np.unique(rank * (end + 1) + rank[reach], return_inverse=True)[1]
        reach = reach[reach]
    # Ranks now order whole audits: each node takes the arc with the least letter and, after it, the least rank.
    keys = np.where(arcs >= 0, np.arange(len(LETTERS)) * (end + 1) + rank[arcs], np.iinfo(np.int64).max)
    chosen = keys.argmin(axis=1)
    pointers = [np.where(open_end, end, arcs[nodes, chosen])]
    while pointers[-1][0] != end:
        pointers.append(pointers[-1][pointers[-1]])
    path = np.zeros(1, dtype=np.int64)
    for step in reversed(pointers):
        path = np.stack([path, step[path]], axis=1).ravel()
    return "".join(LETTERS[chosen[node]] for node in path[~open_end[path]])


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The least cost and its audit, for one initial and one fault letter (or a space) for each turn."""
    cost, arcs = edit_graph(initials, faults)
    return cost, least_audit(arcs)


def repaired(rows: Iterator[tuple[str, str]], audit: str) -> Iterator[str]:
    """The turns that an audit leaves, as ``role:text``; ``rows`` has role and text of each turn."""
    state = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = KEPT[state, role[:1]] if letter == "K" else FOLLOWS[state]
        yield f"{role if letter == 'K' else ROLES[state]}:{text}"


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation from rows of its id, turn, initial of the role and fault."""
    remembered = lru_cache(maxsize=1 << 16)(cheapest_edits)
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        initials, faults, numbers, seen = [], [], 0, []
        for _, turn, initial, fault in own:
            initials.append(initial or " ")
            faults.append(fault)
            if turn is not None and turn != (seen[-1] if seen else None):
                numbers += 1
                seen = [seen[0] if seen else turn, turn]
        roles, found = "".join(initials), "".join(faults)
        cost, audit = (remembered if len(roles) <= REMEMBERED_TURNS else cheapest_edits)(roles, found)
        illegal = sum(a + b not in GOOD_PAIRS for a, b in zip(roles, roles[1:]))
        gaps = seen[-1] - seen[0] + 1 - numbers if seen else 0
        yield (conv_id, gaps, *(found.count(f) for f in FAULTS.values()), illegal, cost, audit)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The digest of each repaired conversation; its report comes first, then its turns."""
    for _, own in groupby(rows, key=itemgetter(0)):
        conv_id, *_, report = next(own)
        digest = hashlib.sha256()
        for i, line in enumerate(repaired(((role, text) for _, role, text, _ in own), report["audit"])):
            digest.update(("\n" if i else "").encode() + line.encode())
        yield conv_id, *report.values(), digest.hexdigest()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``, a missing role or text as one space.  Turns are
    taken by number, missing numbers first, equal ones by role and text.  A turn is ``blank`` without
    a visible character, else a ``duplicate`` if its role and text came before, else ``truncated`` if
    it doesn't end in a full stop, exclamation or question mark.  Keeping a turn is free, another role costs 3,
    deleting 4, inserting 3, and a truncated turn that stays 3.  Blank and duplicate turns must go.

    Returns for every ``conv_id`` the ``gaps`` in its numbers, how many turns have each fault, ``illegal``
    neighbours, the ``cost``, the ``audit`` (K, R, D or I for each edit) and ``repaired_sha256``, the digest of
    ``role:text`` lines.  ``conversations`` may name further ids, which get zeros and an empty audit.  Rows without
    an id are one conversation.  An empty table gives an empty result.  A conversation is read in one
    task, as its digest runs over its text from start to end, but only its roles and faults are held in memory.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    by_turn = [F.col("turn").asc_nulls_first(), "role", "text"]
    visible = F.rtrim("text", F.lit(SPACES))
    fault = F.when(visible == "", FAULTS["blank"]).when(F.col("copy") > 1, FAULTS["duplicate"]).when(
        ~F.substring(visible, -1, 1).isin(".", "!", "?"), FAULTS["truncated"]).otherwise(" ")
    # Dealt out by conversation once, for the window and for the order of turns.  Spark sorts on disk what doesn't fit memory.
    slim = rows.repartition("conv_id").withColumn("copy", F.row_number().over(earlier)).sortWithinPartitions(
        "conv_id", *by_turn, "copy").select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    report = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    reports = map_rows(slim, _audits, f"conv_id {kind}, {report}")
    names = reports.columns[1:]
    both = rows.withColumn("report", F.lit(None)).unionByName(
        reports.select("conv_id", F.struct(*names).alias("report")), allowMissingColumns=True)
    found = map_rows(both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), *by_turn).select(
        "conv_id", "role", "text", "report"), _digests, f"conv_id {kind}, {report}, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("any_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("any_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("any_id").alias("conv_id"), *[F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in found.columns[1:]])
