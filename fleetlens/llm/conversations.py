"""Repair of conversations whose turns are blank, doubled, cut off or out of order, by the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.store import pinned

#: What an edit costs; a turn that stays although its text is cut off costs CUT more.
DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3
#: Turns of whole conversations that are worked on at once.
TURNS_AT_ONCE = 1 << 16

#: Where a conversation stands: before its first turn, or after one of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user's or assistant's turn that may come next.
_NEXT = np.array([USER, USER, ASSISTANT, USER])
_NEVER = 1 << 40
#: By the first letter of a kept turn's role (s, u, a, another) and the state before: the state after; 4 if it isn't allowed.
_KEPT = np.array([[SYSTEM, 4, 4, 4], [USER, USER, 4, USER], [4, 4, ASSISTANT, 4], [4, 4, 4, 4]])
_ROLES = {USER: "user", ASSISTANT: "assistant"}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def cheapest_audits(sizes: np.ndarray, initials: np.ndarray, gone: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The cheapest edits of some conversations: costs, and the edits' first letters in order.

    Edits are Keep, Rerole, Delete and Insert. They leave nothing, or turns of user and assistant in pairs after at most one
    of the system. Of equally cheap audits the least is taken.

    :param sizes: turns of each conversation; the other arguments have a value for each turn of all of them.
    :param initials: 0, 1, 2 for roles that start with s, u, a, and 3 for others.
    :param gone: turns that must be deleted.
    :param cut: turns whose text is cut off.
    """
    # one row of four states before each turn, and one after the last turn of each conversation
    ends = np.cumsum(sizes + 1) - 1
    costs = np.full((len(initials) + len(sizes), 4), _NEVER)
    turn_at = np.zeros(len(costs), np.int64)
    before = np.ones(len(costs), bool)
    before[ends] = False
    turn_at[before] = np.arange(len(initials))
    by_size = np.argsort(-sizes, kind="stable")
    for back in range(int(sizes.max(initial=-1)) + 1):
        at = ends[by_size[: np.searchsorted(-sizes[by_size], -back, "right")]] - back
        if back:
            turn, after = turn_at[at], np.pad(costs[at + 1], ((0, 0), (0, 1)), constant_values=_NEVER)
            stay = np.minimum(np.take_along_axis(after, _KEPT[initials[turn]], 1), REROLE + after[:, _NEXT]) + CUT * cut[turn, None]
            own = np.minimum(DELETE + after[:, :4], np.where(gone[turn, None], _NEVER, stay))
        else:
            own = np.tile([0, _NEVER, _NEVER, 0], (len(at), 1))
        own = np.minimum(own, INSERT + own[:, _NEXT])
        costs[at] = np.minimum(own, INSERT + own[:, _NEXT])  # at most two turns are inserted in one place

    # each state's first edit on a cheapest way; its letter alone tells the state after it
    state, place = np.arange(4), np.arange(len(costs))[:, None]
    after = np.pad(costs[np.minimum(place[:, 0] + 1, len(costs) - 1)], ((0, 0), (0, 1)), constant_values=_NEVER)
    kept, more = _KEPT[initials[turn_at]] if len(initials) else np.full(costs.shape, 4), CUT * cut[turn_at, None] if len(initials) else 0
    stays = before[:, None] & ~gone[turn_at, None] if len(initials) else np.zeros((len(costs), 1), bool)
    ways = [
        (b"D", before[:, None] & (costs == DELETE + after[:, :4]), place + 1, state),
        (b"I", costs == INSERT + costs[:, _NEXT], place, _NEXT),
        (b"K", stays & (costs == more + np.take_along_axis(after, kept, 1)), place + 1, np.minimum(kept, 3)),
        (b"R", stays & (costs == REROLE + more + after[:, _NEXT]), place + 1, _NEXT),
    ]
    letters, ahead = np.zeros(costs.shape, np.uint8), np.broadcast_to(place * 4 + state, costs.shape).copy()
    for letter, cheapest, to, then in reversed(ways):
        letters[cheapest] = letter[0]
        ahead[cheapest] = np.broadcast_to(to * 4 + then, costs.shape)[cheapest]
    letters, ahead = letters.ravel(), ahead.ravel()

    # read the audits by pointers that lead 1, 2, 4 ... edits ahead; conversations of like size are read together
    starts = (ends - sizes) * 4
    audits: list[bytes] = [b""] * len(sizes)
    classes = np.frexp(sizes.astype(float))[1]
    jump, reading = ahead, {k: starts[classes == k][:, None] for k in np.unique(classes)}
    while reading:
        for k, path in list(reading.items()):
            if not letters[path[:, -1]].any():
                for i, row in zip(np.flatnonzero(classes == k).tolist(), letters[path], strict=True):
                    audits[i] = row.tobytes().rstrip(b"\0")
                del reading[k]
            else:
                reading[k] = np.concatenate((path, jump[path]), axis=1)
        jump = jump[jump]
    return costs.ravel()[starts], audits


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with what decides about them and their order: by turn (missing ones first), then role and text."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.withColumn("begins", F.substring("text", 1, 64)).withColumn("mark", F.xxhash64("role", "text"))


_ORDER = ["conv_id", "turn", "role", "begins", "mark"]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it: conv_id, COUNTS and audit.

    ``turns`` has conv_id, turn, role and text. Each turn has at most one fault: it is blank, repeats role and text of an
    earlier one, or is truncated, as its last character other than white space is none of ``.!?``. ``gaps`` counts missing
    turn numbers, and ``illegal`` neighbours that aren't system and user, or user and assistant in turn, by their roles'
    first letters. See :func:`cheapest_audits` for cost and audit; blank and repeated turns must go.

    A missing role or text counts as one space, a missing turn comes first, and a missing conv_id is a conversation. Turns
    of the same number are ordered by role and text. A task holds some bytes, but no text, for each turn of a conversation.
    """

    def solve(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("conv_id").combine_chunks()
        known, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        opens = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]) | (missing[1:] != missing[:-1]))))
        sizes = np.diff(np.append(opens, len(known)))
        owner = np.repeat(np.arange(len(opens)), sizes)
        initials, blank, cut, mark = (table.column(name).to_numpy() for name in ("initial", "blank", "cut", "mark"))
        by = np.lexsort((np.arange(len(mark)), mark, owner))
        again = np.zeros(len(mark), bool)
        again[by[1:]] = (mark[by[1:]] == mark[by[:-1]]) & (owner[by[1:]] == owner[by[:-1]])
        again &= ~blank
        cut = cut & ~blank & ~again
        costs, audits = cheapest_audits(sizes, initials, blank | again, cut)

        turn = table.column("turn").combine_chunks()
        numbered, turn = turn.is_valid().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
        new = numbered & np.concatenate(([True], (turn[1:] != turn[:-1]) | ~numbered[:-1] | (owner[1:] != owner[:-1])))
        last = np.append(opens[1:], len(known)) - 1
        lowest = turn[np.minimum(opens + np.add.reduceat(~numbered, opens, dtype=np.int64), last)]  # those without a number come first
        gaps = np.where(numbered[last], turn[last] - lowest + 1 - np.add.reduceat(new, opens, dtype=np.int64), 0)
        legal = np.isin(initials[:-1] * 4 + initials[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]) | (owner[1:] != owner[:-1])
        counts = [gaps, *(np.bincount(owner[x], minlength=len(opens)) for x in (blank, again, cut)), np.bincount(owner[1:][~legal], minlength=len(opens)), costs]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(opens)), *(pa.array(x.astype(np.int64)) for x in counts), pa.array([x.decode() for x in audits], pa.string())], ["conv_id", *COUNTS, "audit"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= TURNS_AT_ONCE:
                table = pa.Table.from_batches(held)
                ids = table.column("conv_id").to_pandas().to_numpy()
                same = (ids == ids[-1]) | ((ids != ids) & (ids[-1] != ids[-1]))
                whole = len(ids) - int(same.sum())  # the last conversation may go on; rows come sorted by it
                if whole:
                    yield solve(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
                    size -= whole
        if size:
            yield solve(pa.Table.from_batches(held))

    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)) - 1, F.lit(3))
    rows = _in_order(turns).select(
        *_ORDER,
        F.when(F.col("role") == "", 3).otherwise(initial).cast("bigint").alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
    )
    schema = f"conv_id bigint, {', '.join(f'{name} bigint' for name in COUNTS)}, audit string"
    return rows.repartition("conv_id").sortWithinPartitions(*_ORDER).drop("role", "begins").mapInArrow(task, schema)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain after the edits of :func:`audit_conversations`: conv_id, place (from 0), role and text.

    The turns of a conversation follow each other in one partition, in order. Inserted ones are empty. Texts pass by one
    after another, so a conversation of any length fits.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, state, place = None, "", 0, START, 0
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal place
            out.append((conv_id, place, role, text))
            place += 1

        def inserted() -> None:
            nonlocal at, state
            while audit[at : at + 1] == "I":
                at, state = at + 1, int(_NEXT[state])
                put(_ROLES[state], "")

        for batch in batches:
            for own, plan, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text")), strict=True):
                if plan is not None:
                    inserted()  # behind the last turn of the conversation before
                    conv_id, audit, at, state, place = own, plan, 0, START, 0
                    continue
                inserted()
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = int(_KEPT["sua".index(role[0]), state])
                    put(role, text)
                elif edit == "R":
                    state = int(_NEXT[state])
                    put(_ROLES[state], text)
            if out:
                yield _batch(out)
                out.clear()
        inserted()
        if out:
            yield _batch(out)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["conv_id", "place", "role", "text"])

    # each conversation's audit comes ahead of its turns
    rows = _in_order(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
    return dealt.select("conv_id", "audit", "role", "text").mapInArrow(task, "conv_id bigint, place bigint, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, one line ``role:text`` after another: conv_id and repaired_sha256.

    Takes the result of :func:`repair_conversations` as it is, since it needs the order of its rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, conv_id = None, None
        for batch in batches:
            ids, hashes = [], []
            for own, place, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    if digest:
                        ids.append(conv_id)
                        hashes.append(digest.hexdigest())
                    digest, conv_id = hashlib.sha256(), own
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(task, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a check sum of the repaired text of every conversation: conv_id, COUNTS, audit, repaired_sha256.

    ``conversations`` has the conv_id of all conversations; those without turns get zeros and the sum of an empty text.
    """
    audits = audit_conversations(turns).transform(pinned)
    found = audits.join(conversation_digests(repair_conversations(turns, audits)).withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own")
    rows = conversations.select(F.col("conv_id").alias("own")).distinct().join(found, F.col("own").eqNullSafe(F.col("conv_id")), "left")
    nothing = hashlib.sha256().hexdigest()
    return rows.select(
        F.col("own").alias("conv_id"), *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
