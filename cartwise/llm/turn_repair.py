"""Repair of conversations whose turns are blank, repeated, cut off or out of order, by the cheapest edits.

A whole conversation has the roles system (or none), then user and assistant in
turns.  Which edits lead there at the least cost is a shortest path: after each row
the conversation is in one of four states, and the costs of finishing it from each
state follow from those after the next row.

Rows are sorted and dealt into partitions, so a long conversation lies in several.
All partitions work out their costs at once, as if each conversation ended with them.
Then those inside a longer conversation get the costs that the next partition found
and are run again, until none of these differs from the last by more than a constant,
which changes no choice.  As few rows suffice to make any two starts agree, one more
run is mostly enough.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartwise.plans.model import write_artifact
from cartwise.session import work_root

#: Bytes of text in a partition, roughly.
PARTITION = 64 << 20
#: Rows that are handed on at once.
BATCH = 4096
WHITE_SPACE = r"\x20\x09-\x0D"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What it costs to leave a row in that was cut off.
CUT_OFF = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, and after a system, user or assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a row that is made to fit, by the state before it.
FITTING = (USER, USER, ASSISTANT, USER)
#: Costs of finishing a conversation after its last row: insert what is missing.
FINAL = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[int, ...]


@cache
def moves(state: int, code: str) -> dict[str, tuple[int, int]]:
    """Cost and next state of every edit that is allowed for a row in ``state``.

    ``code`` is the row's initial, in upper case if the row was cut off, or ``-`` if the
    row must go.
    """
    out = {DELETE: (COSTS[DELETE], state), INSERT: (COSTS[INSERT], FITTING[state])}
    if code != "-":
        extra = CUT_OFF if code.isupper() else 0
        kept = {"s": SYSTEM if state == START else None, "u": USER if state != USER else None,
                "a": ASSISTANT if state == USER else None}.get(code.lower())
        if kept is not None:
            out[KEEP] = COSTS[KEEP] + extra, kept
        out[REROLE] = COSTS[REROLE] + extra, FITTING[state]
    return out


@cache
def costs_before(code: str, after: Costs) -> Costs:
    """The costs of finishing from each state before a row, given those after it."""
    costs = [min(cost + after[state] for edit, (cost, state) in moves(before, code).items() if edit != INSERT)
             for before in range(4)]
    for _ in costs:
        costs = [min(cost, COSTS[INSERT] + costs[FITTING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def relative(costs: Costs) -> Costs:
    """Costs without their common part.  Vectors that differ by a constant become equal."""
    return tuple(cost - min(costs) for cost in costs)


def first_costs(codes: str, after: Costs, tried: Costs | None = None) -> Costs | None:
    """The costs before the first of ``codes``; none if they are those that ``tried`` led to."""
    for code in reversed(codes):
        if after == tried:
            return None
        after = relative(costs_before(code, after))
        tried = tried and relative(costs_before(code, tried))
    return None if after == tried else after


@cache
def edits_before(state: int, code: str, after: Costs) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits up to a row, that row's included, and the state after them."""
    costs, edits = costs_before(code, after), ""
    while True:
        for edit, (cost, following) in sorted(moves(state, code).items()):
            if cost + (costs if edit == INSERT else after)[following] == costs[state]:
                edits, state = edits + edit, following
                break
        if edit != INSERT:
            return edits, state


def trace(codes: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The edits up to each row, and the state after the last."""
    ends = [after]
    for code in reversed(codes[1:]):
        ends.append(relative(costs_before(code, ends[-1])))
    out = []
    for code, end in zip(codes, reversed(ends)):
        edits, state = edits_before(state, code, end)
        out.append(edits)
    return out, state


def with_faults(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` with their first ``fault`` and the ``code`` of what edits they allow.

    Equal rows of one turn are numbered by ``copy``.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("text_key", F.sha2("text", 256))
    same = ["conv_id", "role", "text_key"]
    repeated = write_artifact(
        rows.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select(*[F.col(name).alias(f"_{name}") for name in same], "first"),
        f"{work_root(turns.sparkSession)}/repeated-turns-{uuid.uuid4().hex}", "rows")
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.join(repeated, [rows[name].eqNullSafe(repeated[f"_{name}"]) for name in same], "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    end = F.regexp_extract("text", rf"([^{WHITE_SPACE}])[{WHITE_SPACE}]*\z", 1)
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE_SPACE}]"), BLANK)
             .when((F.col("copy") > 1) | (F.struct("turn") > F.col("first")), DUPLICATE)
             .when(~end.isin(*".!?"), TRUNCATED))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin(*"sua"), initial).otherwise("x")
    return rows.select("conv_id", "turn", "role", "text", "text_key", "copy", fault.alias("fault")).withColumn(
        "code", F.when(F.col("fault").isin(BLANK, DUPLICATE), "-").when(F.col("fault") == TRUNCATED, F.upper(code))
        .otherwise(code))


def in_order(rows: DataFrame, size: int) -> DataFrame:
    """Conversations one after the other in partitions numbered by ``part``, saved.  ``size`` is that of all texts.

    Rows of one turn are ordered by role and the start of their text.
    """
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, size // PARTITION + 1)
    order = ["conv_id", "turn", "role", "start", "text_key", "copy"]
    return (rows.withColumn("start", F.substring("text", 1, 64))
            .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
            .select("conv_id", "turn", "role", "text", "fault", "code", F.spark_partition_id().alias("part")).checkpoint())


def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def arrow_schema(rows: DataFrame, ddl: str) -> pa.Schema:
    return to_arrow_schema(rows.sparkSession.createDataFrame([], ddl).schema)


def conversation(row: dict):
    return row["conv_id"]


def find_seam(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The ids of a partition's first and last conversation, and the codes of their rows here."""
    runs = [None, None]
    for conv_id, rows in groupby(read_rows(batches), conversation):
        codes = []
        for row in rows:
            codes.append(row["code"])
        run = conv_id, "".join(codes)
        runs = [runs[0] or run, run]
        whole = runs[0] is run
    if runs[0]:
        (first, head), (last, tail) = runs
        yield pa.RecordBatch.from_pylist([{"part": row["part"], "first": first, "last": last, "whole": whole,
                                           "head": head, "tail": tail}], schema)


def stitch(seams: DataFrame) -> tuple[dict[int, Costs], dict[int, int]]:
    """For partitions that end within a conversation, the costs after their last row; for those that
    begin within one, the state before their first.

    ``seams`` has one row per partition, of which only ids, costs and states come here.
    """
    order = seams.select("part", "first", "last", "whole").orderBy("part").collect()
    following = {row.part: later.part for row, later in zip(order, order[1:]) if row.last == later.first}
    whole = {row.part for row in order if row.whole}

    def run(parts: dict, column: str, task) -> dict:
        """``task`` of the codes in ``column`` and what ``parts`` holds for the partition."""
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in read_rows(batches):
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "found": task(row[column], parts[row["part"]])}],
                                                 pa.schema([("part", pa.int32()), ("found", pa.list_(pa.int32()))]))
        if not parts:
            return {}
        chosen = seams.where(F.col("part").isin(list(parts))).select("part", column)
        found = chosen.mapInArrow(each, "part int, found array<int>").collect()
        return {row.part: tuple(row.found) for row in found if row.found is not None}

    after = {part: FINAL for part in following}
    before = run({part: (FINAL, None) for part in following.values()}, "head", lambda codes, ends: first_costs(codes, *ends))
    while True:
        changed = {part: (before[later], after[part]) for part, later in following.items() if before[later] != after[part]}
        after |= {part: costs for part, (costs, _) in changed.items()}
        again = {part: ends for part, ends in changed.items() if part in whole and part in before}
        if not again:
            break
        before |= run(again, "head", lambda codes, ends: first_costs(codes, *ends))
    ends = run(after, "tail", lambda codes, costs: [trace(codes, costs, state)[1] for state in range(4)])
    states: dict[int, int] = {}
    for part, later in following.items():
        states[later] = ends[part][states.get(part, START) if part in whole else START]
    return after, states


def edit_rows(rows: list[dict], after: Costs | None, state: int) -> Iterator[dict]:
    """The edits of one conversation's rows; with no costs ``after`` them, the conversation ends here."""
    edits, end = trace("".join(row["code"] for row in rows), after or FINAL, state)
    missing = "" if after else INSERT * (FINAL[end] // COSTS[INSERT])
    for row, letters in zip([*rows, None], [*edits, missing]):
        for edit in letters:
            if edit == INSERT:
                state = FITTING[state]
                yield {"conv_id": rows[0]["conv_id"], "edit": edit, "new_role": ROLES[state], "text": "",
                       "cost": COSTS[INSERT]}
                continue
            cost, state = moves(state, row["code"])[edit]
            role = {KEEP: row["role"], REROLE: ROLES.get(state), DELETE: None}[edit]
            yield row | {"edit": edit, "new_role": role, "cost": cost}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that leave every conversation whole, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, null first.  A row is ``blank`` without anything but white
    space, a ``duplicate`` if an earlier row has its role and text, and ``truncated``
    if it doesn't end in ``.``, ``!`` or ``?``; the first of these counts.  Blank rows
    and duplicates must go.  What stays has the roles system (or none), then user and
    assistant in turns, or there is nothing left.  Roles count by their first letter.

    Returns one row per edit: ``conv_id``, ``part`` and ``place`` (which order them),
    ``edit`` (D for delete, I for insert, K for keep, R for another role), ``turn``,
    ``role``, ``new_role``, ``text``, ``fault`` and ``cost``.  Inserted rows have no turn,
    role or fault and an empty text; deleted ones have no new role.  Of equally cheap
    edits the first in the alphabet are chosen.  A null role or text counts as one
    space, and rows without a conversation as one conversation.  An empty table gives
    no rows.
    """
    size = turns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = in_order(with_faults(turns), size)
    ids, numbers = (rows.schema[name].dataType.simpleString() for name in ("conv_id", "turn"))
    seam = f"part int, first {ids}, last {ids}, whole boolean, head string, tail string"
    seam_schema = arrow_schema(rows, seam)
    seams = rows.select("conv_id", "code", "part").mapInArrow(lambda batches: find_seam(batches, seam_schema), seam)
    after, states = stitch(seams.checkpoint())
    out = (f"conv_id {ids}, part int, place long, edit string, turn {numbers}, role string, new_role string, text string, "
           "fault string, cost int")
    schema = arrow_schema(rows, out)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, waiting, state, part = [], None, START, None
        place = count()
        for _, run in groupby(read_rows(batches), conversation):
            run = list(run)
            if waiting:
                done += edit_rows(waiting, None, state)
                state = START
            else:
                part = run[0]["part"]
                state = states.get(part, START)
            waiting = run
            if len(done) >= BATCH:
                yield pa.RecordBatch.from_pylist([row | {"part": part, "place": next(place)} for row in done], schema)
                done = []
        if waiting:
            done += edit_rows(waiting, after.get(part), state)
            yield pa.RecordBatch.from_pylist([row | {"part": part, "place": next(place)} for row in done], schema)

    return rows.mapInArrow(task, out)


def conversation_reports(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations``, what its repair costs, and digests of the outcome.

    ``edits`` comes from ``repair_conversations``.  Returns one row per distinct
    ``conv_id``: ``gaps`` (whole numbers missing between the first and last turn), the
    numbers of ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` (neighbours whose
    roles can't follow each other), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` of the repaired rows as ``role:text``, joined by line feeds.  A
    conversation without rows gets zeros and the digest of an empty text.  One task reads
    a conversation row by row, as its digest can't be put together from parts.
    """
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    out = (f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in counts)
           + ", audit string, repaired_sha256 string")
    schema = arrow_schema(edits, out)

    def report(conv_id, rows: Iterator[dict]) -> dict:
        found, audit, digest, last, turns = dict.fromkeys(counts, 0), [], hashlib.sha256(), None, []
        joint = b""
        for row in rows:
            found["cost"] += row["cost"]
            audit.append(row["edit"])
            if row["edit"] != INSERT:
                if row["fault"]:
                    found[row["fault"]] += 1
                found["illegal"] += last is not None and last + row["role"][:1] not in ("su", "ua", "au")
                last = row["role"][:1]
                if row["turn"] is not None and row["turn"] not in turns[-1:]:
                    turns = [*turns[:1], row["turn"]]
                    found["gaps"] -= 1
            if row["new_role"] is not None:
                digest.update(joint + f"{row['new_role']}:{row['text']}".encode())
                joint = b"\n"
        found["gaps"] += turns[-1] - turns[0] + 1 if turns else 0
        return {"conv_id": conv_id, **found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, rows in groupby(read_rows(batches), conversation):
            done.append(report(conv_id, rows))
            if len(done) >= BATCH:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    reports = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").mapInArrow(task, out)
               .withColumnRenamed("conv_id", "_conv_id"))
    zeros = {name: 0 for name in counts} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select("conv_id").distinct()
    return ids.join(reports, ids["conv_id"].eqNullSafe(reports["_conv_id"]), "left").select(
        "conv_id", *[F.coalesce(name, F.lit(value)).alias(name) for name, value in zeros.items()])
