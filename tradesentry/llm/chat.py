"""Chat formatting with minimum-cost repair of roles.

A conversation is legal if an optional system turn is followed by user and
assistant turns in alternation, the last one the assistant's. Where a
conversation is not, its turns may be merged into the turn before, given
another role, or preceded by an empty turn. Dynamic programming over the
automaton of legal turns finds the cheapest repair, which is then rendered.

Turns are sorted over all tasks, so a conversation of any length is spread
over as many tasks as it needs. What a part of it costs from each state to
each state is a small table; the tables of the parts that touch a task's
edges are put together on the driver, two per task, and tell every part in
which state it begins and ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.tables import materialize

#: States of a conversation: the role of its last turn, or none yet.
STATES = ("", "system", "user", "assistant")
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: Costs of joining a turn to the one before, of an empty turn, and of another role.
MERGE, INSERT, RELABEL = 1, 2, 3
#: How turns are rendered.
BEGIN, END = "<|{role}|>\n", "<|end|>\n"


@dataclass(frozen=True)
class Step:
    """What happens to a turn: its role, whether it is merged, and the empty turn before it."""

    cost: float
    role: str = ""
    merged: bool = False
    inserted: str | None = None


def _steps(given: str | None) -> list[list[Step]]:
    """The cheapest step from each state to each state for a turn with the given role."""
    table = [[Step(math.inf)] * len(STATES) for _ in STATES]
    for i, before in enumerate(STATES):
        for j, role in enumerate(STATES[1:], 1):
            other = RELABEL * (given != role)
            ways = [Step(other, role)] if role in FOLLOWS[before] else []
            ways += [Step(MERGE + other, role, merged=True)] if role == before else []
            ways += [Step(INSERT + other, role, inserted=x) for x in FOLLOWS[before] if role in FOLLOWS[x]]
            table[i][j] = min(ways, key=lambda s: s.cost, default=Step(math.inf))
    return table


STEPS = {role: _steps(role) for role in (*STATES[1:], None)}
#: Empty turns that end a conversation legally, by state.
CLOSING = {"": (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}


def costs(roles: list[str | None]) -> list[list[float]]:
    """Least cost of the turns from each state to each state."""
    table = [[0.0 if i == j else math.inf for j in range(len(STATES))] for i in range(len(STATES))]
    for role in roles:
        steps = STEPS.get(role, STEPS[None])
        table = [[min(row[k] + steps[k][j].cost for k in range(len(STATES))) for j in range(len(STATES))] for row in table]
    return table


def repair(roles: list[str | None], begin: int = 0, end: int | None = None) -> list[Step]:
    """The cheapest steps from state ``begin`` to state ``end``, or to any legal end."""
    reached = [0.0 if i == begin else math.inf for i in range(len(STATES))]
    came = []
    for role in roles:
        steps = STEPS.get(role, STEPS[None])
        came.append([min(range(len(STATES)), key=lambda k, j=j: reached[k] + steps[k][j].cost) for j in range(len(STATES))])
        reached = [reached[k] + steps[k][j].cost for j, k in enumerate(came[-1])]
    if end is None:
        end = min(range(len(STATES)), key=lambda j: reached[j] + INSERT * len(CLOSING[STATES[j]]))
    found = []
    for role, back in zip(reversed(roles), reversed(came), strict=True):
        found.append(STEPS.get(role, STEPS[None])[back[end]][end])
        end = back[end]
    return found[::-1]


def join_parts(parts: list[tuple[int, object, bool, list[list[float]]]]) -> dict[tuple[int, bool], tuple[int, int | None]]:
    """Begin and end state of the parts at the edges of tasks.

    ``parts`` are in order: task, conversation, whether it is the task's last
    one, and costs. A part whose conversation goes on in the next task must
    end where that begins; the last part of a conversation is free to end.
    """
    found: dict[tuple[int, bool], tuple[int, int | None]] = {}
    at = 0
    while at < len(parts):
        stop = at + 1
        while stop < len(parts) and parts[stop][1] == parts[at][1] and parts[stop][0] != parts[stop - 1][0]:
            stop += 1
        chain, reached, came = parts[at:stop], [0.0, *[math.inf] * (len(STATES) - 1)], []
        for *_, table in chain:
            came.append([min(range(len(STATES)), key=lambda k, j=j: reached[k] + table[k][j]) for j in range(len(STATES))])
            reached = [reached[k] + table[k][j] for j, k in enumerate(came[-1])]
        end = min(range(len(STATES)), key=lambda j: reached[j] + INSERT * len(CLOSING[STATES[j]]))
        for i in range(len(chain) - 1, -1, -1):
            begin = came[i][end]
            found[chain[i][0], chain[i][2]] = (begin, None if i == len(chain) - 1 else end)
            end = begin
        at = stop
    return found


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The turns of each conversation of a task; the first column names it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column(0).to_pylist()
        begin = 0
        for end in range(1, len(names) + 1):
            if end == len(names) or names[end] != names[begin]:
                if waiting and waiting[-1].column(0)[0].as_py() != names[begin]:
                    yield pa.Table.from_batches(waiting)
                    waiting = []
                waiting.append(batch.slice(begin, end - begin))
                begin = end
    if waiting:
        yield pa.Table.from_batches(waiting)


def render(steps: list[Step], texts: list[str | None], first: bool, last: bool) -> list[str]:
    """The text of each turn as it stands in the rendered conversation."""
    found = []
    for i, (step, text) in enumerate(zip(steps, texts, strict=True)):
        text = text or ""
        if step.merged:
            found.append("\n" + text)
            continue
        empty = BEGIN.format(role=step.inserted) + END if step.inserted else ""
        found.append(("" if first and i == 0 else END) + empty + BEGIN.format(role=step.role) + text)
    if last and found:
        found[-1] += END + "".join(BEGIN.format(role=r) + END for r in CLOSING[steps[-1].role])
    return found


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations of ``(conv_id, turn, role, text)``.

    Gives a row per turn: ``(conv_id, turn, given_role, role, change,
    inserted, rendered)``. ``change`` is ``keep``, ``relabel``, ``merge`` or
    ``merge relabel``; ``inserted`` is the role of an empty turn put before.
    The ``rendered`` texts of a conversation, in order, are its rendering.
    Turns are ordered by number, null first, then by role and text. An unknown
    or null role costs a new one; a null text is empty; turns without a
    conversation id are one conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*order)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(ordered.withColumn("task", F.spark_partition_id()))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for chat in _conversations(batches):
            last = chat
            first = first or (chat, costs(chat["role"].to_pylist()))
        if first:
            parts = [(first[0], first[1], last is first[0])]
            if last is not first[0]:
                parts.append((last, costs(last["role"].to_pylist()), True))
            rows = [(c["task"][0].as_py(), c["conv_id"][0].as_py(), is_last, sum(t, [])) for c, t, is_last in parts]
            types = [pa.int32(), last["conv_id"].type, pa.bool_(), pa.list_(pa.float64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["task", "conv_id", "is_last", "costs"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    parts = ordered.select("conv_id", "role", "task").mapInArrow(
        edges, f"task int, conv_id {kinds['conv_id']}, is_last boolean, costs array<double>"
    )
    n = len(STATES)
    tables = [(r[0], r[1], r[2], [r[3][i : i + n] for i in range(0, n * n, n)]) for r in parts.collect()]
    states = join_parts(sorted(tables, key=lambda r: (r[0], r[2])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = _conversations(batches)
        chat, is_first = next(chats, None), True
        while chat is not None:
            following = next(chats, None)
            begin, end = 0, None
            if is_first or following is None:
                begin, end = states[chat["task"][0].as_py(), following is None]
            given = chat["role"].to_pylist()
            steps = repair(given, begin, end)
            changes = [
                " ".join(["merge"] * s.merged + ["relabel"] * (s.role != g)) or "keep" for s, g in zip(steps, given, strict=True)
            ]
            columns = [
                chat["conv_id"].combine_chunks(),
                chat["turn"].combine_chunks(),
                chat["role"].combine_chunks(),
                pa.array([s.role for s in steps], pa.string()),
                pa.array(changes, pa.string()),
                pa.array([s.inserted for s in steps], pa.string()),
                pa.array(render(steps, chat["text"].to_pylist(), begin == 0, end is None), pa.string()),
            ]
            names = ["conv_id", "turn", "given_role", "role", "change", "inserted", "rendered"]
            yield pa.RecordBatch.from_arrays(columns, names)
            chat, is_first = following, False

    return ordered.mapInArrow(
        run,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, given_role string, role string, change string, "
        "inserted string, rendered string",
    )
