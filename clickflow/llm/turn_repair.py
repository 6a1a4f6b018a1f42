"""Repair the order of roles in conversations by a generalised LR parse with weighted edits.

The role grammar, over the first letters of the roles (system, user, assistant):

    talk  -> nothing | pairs | s pairs
    pairs -> pairs pair | pair
    pair  -> u a

A conversation is read once, row by row.  Each row may be kept, given another role or deleted, and
a turn may be inserted anywhere; every choice that the grammar allows goes on as a stack of its
own.  Stacks share their lower parts, and stacks with equal tops accept the same rest, so only the
one with the smallest (cost, audit) stays: a handful at any time, whatever the conversation's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

#: Next top by top and role letter; a question and its answer are reduced to ``pairs`` at once.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("pairs", "u"): "u", ("u", "a"): "pairs"}
ACCEPTED = ("", "pairs")
#: What parts a turn from those below it.
START = {"": "", "s": "\n", "u": "\n", "pairs": "\n"}
#: Any stack can stand in for any other at this cost: answer an open question (or ask and answer one), then delete a system turn.
SPREAD = 2 * INSERT + DELETE
#: Rows and characters after which repaired text is hashed, and the edits that all stacks share are put aside.
SETTLE, SETTLE_CHARS = 256, 1 << 20

#: Conversations that a task reports at a time.
REPORTED = 500
REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


class Stack(NamedTuple):
    cost: int
    audit: str
    #: The SHA-256 of the repaired text, or a pair of one and a turn to add to it.
    digest: object


def hashed(stack: Stack) -> Stack:
    """The stack with the turns that it has added worked into its digest."""
    added, digest = [], stack.digest
    while isinstance(digest, tuple):
        digest, line = digest
        added.append(line)
    if added:
        digest = digest.copy()
        digest.update("".join(reversed(added)).encode("utf-8", "surrogatepass"))
    return stack._replace(digest=digest)


def merge(stacks: dict[str, Stack], top: str, below: Stack, cost: int, edit: str, line: str | None = None) -> bool:
    """Add ``below`` after one edit, unless a stack with the same top is as good; true if it was added.

    ``line`` is the turn that the edit adds to the repaired text.

    No audit of two stacks that cost the same and have read the same rows begins with the other,
    so the order of the two never changes later.
    """
    old, cost = stacks.get(top), below.cost + cost
    if old is not None and (old.cost < cost or old.cost == cost and old.audit <= below.audit + edit):
        return False
    stacks[top] = Stack(cost, below.audit + edit, below.digest if line is None else (below.digest, line))
    return True


class Repair:
    """The stacks of one conversation."""

    def __init__(self) -> None:
        self.stacks, self.settled, self.rows, self.chars = {"": Stack(0, "", sha256())}, [], 0, 0
        self.insert()

    def insert(self) -> None:
        """Let turns without text be inserted after the last row."""
        waiting = list(self.stacks)
        while waiting:
            top = waiting.pop()
            for letter, role in ROLES.items():
                after = SHIFT.get((top, letter))
                if after is not None and merge(self.stacks, after, self.stacks[top], INSERT, "I", f"{START[top]}{role}:"):
                    waiting.append(after)

    def read(self, role: str, text: str, must_go: bool, cut_off: bool) -> None:
        found: dict[str, Stack] = {}
        extra = CUT_OFF * cut_off
        for top, stack in self.stacks.items():
            merge(found, top, stack, DELETE, "D")
            if must_go:
                continue
            after = SHIFT.get((top, role[:1]))
            if after is not None:
                merge(found, after, stack, extra, "K", f"{START[top]}{role}:{text}")
            for letter, other in ROLES.items():
                after = SHIFT.get((top, letter))
                if after is not None:
                    merge(found, after, stack, REROLE + extra, "R", f"{START[top]}{other}:{text}")
        self.stacks = found
        self.insert()
        limit = min(stack.cost for stack in self.stacks.values()) + SPREAD
        self.stacks = {top: stack for top, stack in self.stacks.items() if stack.cost <= limit}
        self.rows, self.chars = self.rows + 1, self.chars + len(text)
        if self.rows == SETTLE or self.chars > SETTLE_CHARS:
            shared = commonprefix([stack.audit for stack in self.stacks.values()])
            self.settled.append(shared)
            self.stacks = {top: hashed(stack)._replace(audit=stack.audit[len(shared) :]) for top, stack in self.stacks.items()}
            self.rows = self.chars = 0

    def best(self) -> tuple[int, str, str]:
        """Cost and letters of the cheapest edits, and the SHA-256 of the repaired conversation."""
        stack = hashed(min((self.stacks[top] for top in ACCEPTED if top in self.stacks), key=lambda x: (x.cost, x.audit)))
        return stack.cost, "".join([*self.settled, stack.audit]), stack.digest.hexdigest()


class Conversation:
    """The faults and the repair of one conversation, whose rows come in order."""

    def __init__(self) -> None:
        self.repair, self.seen, self.before = Repair(), set(), None
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        own = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        known, end = own in self.seen, text.rstrip(SPACES)[-1:]
        self.seen.add(own)
        blank = not end
        duplicate = not blank and known
        truncated = not blank and not duplicate and end not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.repair.read(role, text, blank or duplicate, truncated)

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.best()


def _reports(batch: pa.RecordBatch, talks: dict) -> pa.RecordBatch:
    kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
    columns = zip(*((name, *talk.report()) for name, talk in talks.items()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], REPORT)


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations come one after another, so a full set of them is complete when a new one begins."""
    talks: dict = {}
    for batch in batches:
        for name, turn, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "role", "text")), strict=True):
            if name not in talks:
                if len(talks) >= REPORTED:
                    yield _reports(batch, talks)
                    talks = {}
                talks[name] = Conversation()
            if role is not None or text is not None:
                talks[name].add(turn, role or "", text or "")
    if talks:
        yield _reports(batch, talks)


def repair_turns(conversations: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """Per conversation, its faults and the cheapest edits that put its roles in order.

    Rows are taken by ``turn`` (nulls first), then role and text.  A row's first fault counts: blank,
    duplicate (role and text came before) or truncated (it doesn't end in ``.``, ``!`` or ``?``).
    Blank and duplicate rows must be deleted.  ``audit`` has a letter for each edit: Keep, Rerole,
    Delete or Insert; of equally cheap repairs the alphabetically first is chosen.  ``illegal`` counts
    neighbouring rows whose roles don't follow each other, ``gaps`` the turn numbers that are missing.

    A null role or text is empty.  A row without both holds no turn; its conversation is still
    reported, with zeros if it has no other.  Rows without conversation id make one conversation.
    Exact repeats are duplicates.  Other columns are left out.
    """
    kind = conversations.schema[conversation_column].dataType.simpleString()
    report = ", ".join([f"conv_id {kind}", *(f"{name} long" for name in REPORT[1:-2]), "audit string", "repaired_sha256 string"])
    rows = conversations.select(F.col(conversation_column).alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return dealt.mapInArrow(_repair, report).withColumnRenamed("conv_id", conversation_column)
