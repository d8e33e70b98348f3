"""Repair of conversations whose turns are missing, doubled, cut off or given the wrong role.

Each turn becomes one letter for its role and fault, so a conversation becomes a
short word, its signature.  All different signatures are put into one automaton
that is merged from the end: turns followed by the same letters share a node,
whatever conversation they belong to.  The cheapest repair of all that follows a
node is worked out once for each state of the grammar, and every signature then
reads its edits off the automaton.

A good conversation has at most one system turn, at its start, and then one pair or
more of a user and an assistant turn; an empty one is good as well.  Roles are told
by their first letter.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_analytics.session import ensure_checkpoint_dir

#: What stands last in the repaired turns so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What stands last once a turn is kept, by the first letter of its role; other roles do not fit.
FITS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: What stands last once a turn is added or has its role changed to the one that fits.
NEXT = [USER, USER, ASSISTANT, USER]
#: Cost of each edit, and of keeping a turn whose text is cut off.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Letter of turns that must go; all others have that of their role, a capital if the text is cut off.
GONE = "x"
#: Turns whose letters are joined at a time.
PIECE = 4096
SPACE = "\t\n\v\f\r "


class Node:
    """For all turns from one on: the least cost of their repair and its first edit, by what stands before them."""

    __slots__ = ("letter", "rest", "best")

    def __init__(self, letter: str, rest: Node | None):
        self.letter, self.rest = letter, rest
        self.best = [min(self.choices(state), default=(math.inf, "")) for state in range(4)]
        # Added turns may follow one another: a user turn, then an assistant turn.
        for _ in range(2):
            self.best = [min(own, (INSERT + self.best[after][0], "I")) for own, after in zip(self.best, NEXT)]

    def choices(self, state: int) -> Iterator[tuple[int, str]]:
        """Cost and initial of every edit of the first turn; among equal costs the alphabetically first edits count."""
        if self.rest is None:
            if state in (NOTHING, ASSISTANT):
                yield 0, ""
            return
        yield DELETE + self.rest.best[state][0], "D"
        if self.letter != GONE:
            more = TRUNCATED * self.letter.isupper()
            yield REROLE + more + self.rest.best[NEXT[state]][0], "R"
            if self.letter.lower() in FITS[state]:
                yield more + self.rest.best[FITS[state][self.letter.lower()]][0], "K"

    def audit(self) -> str:
        """The initials of all edits of the cheapest repair: keep, rerole, delete or insert."""
        node, state, edits = self, NOTHING, []
        while edit := node.best[state][1]:
            edits.append(edit)
            if edit == "K":
                state = FITS[state][node.letter.lower()]
            elif edit != "D":
                state = NEXT[state]
            if edit != "I":
                node = node.rest
        return "".join(edits)


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures, which come in the order of their reversed letters.

    Those with a common end follow one another, so only the nodes of the last signature can be needed again.
    """
    last, path = "", [Node("", None)]
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            letters = signature[::-1]
            del path[len(os.path.commonprefix((last, letters))) + 1:]
            for letter in letters[len(path) - 1:]:
                path.append(Node(letter, path[-1]))
            last = letters
            costs.append(path[-1].best[NOTHING][0])
            audits.append(path[-1].audit())
        yield pa.RecordBatch.from_arrays([batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["signature", "cost", "audit"])


def with_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` without nulls in the last two, and ``digest``, which orders equal turns and roles."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.withColumn("digest", F.unhex(F.md5("text")))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation (``conv_id``) with the number of each fault and its ``signature``.

    ``gaps`` are turn numbers left out between the first and the last; ``illegal`` are neighbours other than system-user,
    user-assistant and assistant-user.  A turn is ``blank``, ``duplicate`` (role and text stood before), ``truncated``
    (the text ends without ``.``, ``!`` or ``?``) or good: the first that holds counts.  Null roles and texts count as
    empty; turns are taken by number, those without one first.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    marked = with_order(turns).select("conv_id", "turn", "role", "digest", initial.alias("initial"), (last == "").alias("blank"),
                                      (~last.isin(".", "!", "?")).alias("open")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    ordered = (marked.withColumn("again", ~F.col("blank") & (F.row_number().over(same) > 1))
               .select("*", F.row_number().over(order).alias("n"), F.lag("initial").over(order).alias("before"),
                       F.lag("turn").over(order).alias("turn_before")))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("blank") | F.col("again"), GONE).when(F.col("open"), F.upper(letter)).otherwise(letter)
    # Letters are joined piece by piece, so that no more than a piece is sorted at once.
    pieces = (ordered.withColumn("letter", letter).groupBy("conv_id", F.expr(f"n div {PIECE}").alias("piece"))
              .agg(F.expr("listagg(letter) within group (order by n)").alias("letters"), F.min("turn").alias("least"), F.max("turn").alias("most"),
                   F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("numbers"),
                   F.count_if("blank").alias("blank"), F.count_if("again").alias("duplicate"),
                   F.count_if(~F.col("blank") & ~F.col("again") & F.col("open")).alias("truncated"),
                   F.count_if(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal")))
    return pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated", "illegal")],
        F.expr("listagg(letters) within group (order by piece)").alias("signature"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation, and the ``cost`` and edits (``audit``) of its cheapest repair.

    Edits are the initials of keep, rerole, delete and insert, in order.  The table is stored, as several steps read it.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    faults = find_faults(turns).checkpoint()
    backwards = F.reverse("signature")
    solved = (faults.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
              .mapInArrow(solve, "signature string, cost bigint, audit string"))
    return faults.join(solved, "signature").drop("signature").checkpoint()


def edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of conversations whose edits come first and are followed by their turns."""
    conversation, edits, at, place, odd, rows = None, "", 0, 0, 0, []

    def add(role: str | None, text: str) -> None:
        nonlocal place
        place += 1
        # With an odd number of turns the first is a system turn.
        rows.append((conversation, place, role or ("assistant", "user")[(place - odd) % 2], text))

    def insert() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            add(None, "")
            at += 1

    batch = None
    for batch in batches:
        for owner, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                insert()
                conversation, edits, at, place, odd = owner, audit, 0, 0, (len(audit) - audit.count("D")) % 2
                continue
            insert()
            if edits[at] != "D":
                add(role if edits[at] == "K" else None, text)
            at += 1
        yield packed(rows, batch)
        rows.clear()
    if batch is not None:
        insert()
        yield packed(rows, batch)


def packed(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "place", "role", "text"])


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``place`` from 1, ``role``, ``text``) after the repairs of :func:`plan_repairs`.

    Turns of a conversation stand side by side and in order.  However long it is, a task holds few of its turns.
    """
    edits = plans.select("conv_id", "audit", *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("turn", turns.schema["turn"].dataType), ("role", "string"), ("digest", "binary"), ("text", "string"))])
    rows = with_order(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "digest", "text")
    schema = T.StructType([turns.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType())])
    return (edits.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").mapInArrow(edit_turns, schema))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the result of :func:`repair_conversations` as it stands."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, sha, done = None, None, []
        for batch in batches:
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if sha:
                        done.append((owner, sha.hexdigest()))
                    owner, sha = conversation, hashlib.sha256()
                sha.update(f"{role}:{text}".encode() if place == 1 else f"\n{role}:{text}".encode())
            yield from results(done)
            done.clear()
        yield from results([(owner, sha.hexdigest())] if sha else [])

    def results(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_pylist([{"conv_id": owner, "repaired_sha256": sha} for owner, sha in rows])

    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    return repaired.mapInArrow(digest, schema)
