"""Cheapest repair of damaged conversations, by an auction for shortest paths.

A conversation is well formed if an optional system turn and then pairs of a user's and
an assistant's turn make it up; an empty one is too. Every turn can be kept, given
another role or deleted, and empty turns can be inserted. The nodes of a lattice say how
many turns are done and which role may follow; edits are its arcs, with whole costs.

Every node has a price. A path grows from a node over the arc of least cost plus price;
where the price of its end is too low for that, it rises and the path shrinks. A path that
meets nodes with final prices makes its own final. Nodes are taken from the end of the
conversation to its start, so few steps each are enough. In the end, edits whose cost is
the difference of two prices are those of cheapest repairs, and one walk takes the first
by letter.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import add_columns

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# What may follow: first letters of roles, and the state after each.
NOTHING_YET, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
COMPLETE = (NOTHING_YET, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

ADDED = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"


def _edits(turns: tuple[tuple[str, str], ...], node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
    """Letter, cost and next node of every edit at a node, by letter."""
    done, state = node
    made = next(role for role in FOLLOWS[state] if role in ROLES)
    found = [(INSERT, COSTS[INSERT], (done, FOLLOWS[state][made]))]
    if done < len(turns):
        initial, fault = turns[done]
        found.insert(0, (DELETE, COSTS[DELETE], (done + 1, state)))
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED_COST * (fault == "truncated")
            if initial in FOLLOWS[state]:
                found.append((KEEP, COSTS[KEEP] + more, (done + 1, FOLLOWS[state][initial])))
            found.append((REROLE, COSTS[REROLE] + more, (done + 1, FOLLOWS[state][made])))
    return found


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones, the first by letter.

    A turn is the first letter of its role and its fault, if any.
    """
    states = range(len(FOLLOWS))
    price = {(len(turns), state): 0 for state in states}
    final = {(len(turns), state) for state in COMPLETE}
    for done, state in ((done, state) for done in range(len(turns), -1, -1) for state in states):
        if done < len(turns) and not state:  # no repair costs less than that of the turns after
            price |= dict.fromkeys([(done, s) for s in states], min(price[done + 1, s] for s in states))
        path = [] if (done, state) in final else [(done, state)]
        while path:
            cost, after = min((cost + price[after], after) for _, cost, after in _edits(turns, path[-1]))
            if price[path[-1]] < cost:
                price[path[-1]] = cost
                if len(path) > 1:
                    path.pop()
            elif after in final:
                final.update(path)
                break
            else:
                path.append(after)
    node, letters = (0, NOTHING_YET), []
    while node[0] < len(turns) or node[1] not in COMPLETE:
        letter, node = next((letter, after) for letter, cost, after in _edits(turns, node) if price[node] == cost + price[after])
        letters.append(letter)
    return price[0, NOTHING_YET], "".join(letters)


def faults(turns: list[tuple[str, bytes]]) -> list[str]:
    """The first fault of each turn, a role and a text: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for role, text in turns:
        said = text.strip()
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1:] in (b".", b"!", b"?") else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def _repaired(turns: list[tuple[str, bytes]], letters: str) -> list[dict]:
    """The turns that the edits leave or make."""
    made, rest, state = [], iter(turns), NOTHING_YET
    for letter in letters:
        role, text = ("", b"") if letter == INSERT else next(rest)
        if letter != DELETE:
            initial = role[:1] if letter == KEEP else next(r for r in FOLLOWS[state] if r in ROLES)
            made.append({"role": role if letter == KEEP else ROLES[initial], "text": text.decode()})
            state = FOLLOWS[state][initial]
    return made


def repair(conversations: DataFrame, turns_column: str = "turns") -> DataFrame:
    """``conversations`` with what is wrong with each and its cheapest repair.

    ``turns_column`` lists a conversation's turns (turn, role, text) in any order; they are
    taken by turn, those without a number first, then by role and text. Adds ``gaps`` (numbers missing
    between the first and the last turn), how many turns are ``blank``, ``duplicate`` or
    ``truncated``, how many neighbours have roles that may not meet (``illegal``), the ``cost``
    and ``audit`` (a letter for each edit) of the repair, and the ``repaired`` turns. A NULL role
    or text is empty; a NULL or empty list gives zeros and nothing to repair. A
    conversation makes up one row and is repaired in one piece.
    """

    def compute(column: pa.Array) -> list:
        rows = []
        for every in column.to_pylist():
            every = sorted(every or [], key=lambda t: (t["turn"] is not None, t["turn"] or 0, t["role"] or "", (t["text"] or "").encode()))
            numbers = {t["turn"] for t in every} - {None}
            turns = [(t["role"] or "", (t["text"] or "").encode()) for t in every]
            wrong, initials = faults(turns), [role[:1] for role, _ in turns]
            cost, letters = cheapest_edits(tuple(zip(initials, wrong, strict=True)))
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            rows.append((gaps, *map(wrong.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, _repaired(turns, letters)))
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))]
        return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]

    return add_columns(conversations, [turns_column], ADDED, compute)


def gather(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation with its ``turns``, from one row per turn."""
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    return turns.groupBy(id_column).agg(F.collect_list(turn).alias("turns"))
