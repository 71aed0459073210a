"""Repair of the turn structure of conversations by the cheapest edits.

A sound conversation may begin with a system turn and then alternates user and assistant,
ending with an assistant turn. Turns that are blank or repeat an earlier one have to go. An
edit keeps a turn, deletes it, gives it the role that is due, or inserts an empty turn with
that role; each has a price. Iterative-deepening A* finds the cheapest edits: a depth-first
search tries edits in the alphabetical order of their letters within a bound on the price,
and the bound rises to the least price that exceeded it. What is found out about a failed
state, the least price still needed from there, stays in a table for all later searches.

Spark sorts the turns by conversation, and the tasks stream through them. A task keeps one
byte per turn of the conversation at hand, never its texts, so a conversation of any length
can be repaired. Turns are searched in sections, so that time grows with their number only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3  # prices; the last is due for a truncated turn that stays
SECTION = 64  # turns searched at a time
_SPACES = " \t\n\x0b\x0c\r"

# The role of the last turn so far, and of a turn by its initial. NOTHING also stands for other roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = ("", "system", "user", "assistant")
_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FOLLOWS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
_FITS = _FOLLOWS | {(NOTHING, SYSTEM), (NOTHING, USER)}
_DUE = (USER, USER, ASSISTANT, USER)  # role of an inserted or changed turn after each
_MISSING_AT_END = (0, 2, 1, 0)  # turns to insert after the last one

# Faults of a turn; its code is the fault times 4 plus the role.
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
_FAULT = bytes(code >> 2 for code in range(256))

_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
_FINDINGS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COLUMNS[:-1]), ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


class _Search:
    """The search over one conversation, given as one code per turn.

    ``need[turn][last]`` is the least price still needed before a turn, after one with the role
    ``last``, as far as known.
    """

    def __init__(self, codes: bytes):
        self.codes = codes
        self.need = [[0] * 4 for _ in codes] + [[INSERT * n for n in _MISSING_AT_END]]

    def _expect(self, start: int, end: int) -> None:
        """What the turns of a section need at least, from the exact prices behind it."""
        least = min(self.need[end])
        for at in range(end - 1, start - 1, -1):
            least += (0, CUT_SHORT, DELETE, DELETE)[self.codes[at] >> 2]
            self.need[at] = [least] * 4

    def _edits(self, at: int, last: int) -> list[tuple[str, int, int, int]]:
        """The edits possible before turn ``at``: letter, price, next turn and last role."""
        fault, role = divmod(self.codes[at], 4)
        edits = [("D", DELETE, at + 1, last), ("I", INSERT, at, _DUE[last])]
        if fault in (FINE, TRUNCATED):
            extra = CUT_SHORT if fault == TRUNCATED else 0
            if (last, role) in _FITS:
                edits.append(("K", extra, at + 1, role))
            edits.append(("R", REROLE + extra, at + 1, _DUE[last]))
        return edits

    def _descend(self, at: int, last: int, left: int, end: int) -> tuple[str, int] | None:
        """The first way to turn ``end`` after which the price ``left`` suffices, and its last role."""
        if at == end:
            return "", last
        edits = self._edits(at, last)
        for letter, price, to, role in edits:
            if price + self.need[to][role] <= left:
                found = self._descend(to, role, left - price, end)
                if found:
                    return letter + found[0], found[1]
        self.need[at][last] = min(price + self.need[to][role] for _, price, to, role in edits)
        return None

    def _deepen(self, at: int, last: int, end: int) -> tuple[str, int]:
        """Raise the bound until a way to ``end`` is found; ``need`` has to be exact there."""
        while True:
            found = self._descend(at, last, self.need[at][last], end)
            if found:
                return found

    def cheapest(self) -> tuple[int, str]:
        starts = range(0, len(self.codes), SECTION)
        ends = [min(s + SECTION, len(self.codes)) for s in starts]
        for start, end in reversed(list(zip(starts, ends, strict=True))):
            self._expect(start, end)
            for last in range(4) if start else (NOTHING,):
                self._deepen(start, last, end)
        last, audit = NOTHING, []
        for start, end in zip(starts, ends, strict=True):
            letters, last = self._deepen(start, last, end)
            audit.append(letters)
        return self.need[0][NOTHING], "".join(audit) + "I" * _MISSING_AT_END[last]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Price and letters (Delete, Insert, Keep, Rerole) of the cheapest edits that make the
    turns sound; of equally cheap ones those that come first in the alphabet."""
    return _short(codes) if len(codes) <= SECTION else _Search(codes).cheapest()


@lru_cache(1 << 16)
def _short(codes: bytes) -> tuple[int, str]:
    return _Search(codes).cheapest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 1024)):
        columns = [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _plain(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"),
        F.md5(text).alias("digest"),
    )


def findings(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and the
    cheapest edits that repair it.

    Turns are ordered by number, NULL first; those with the same number by role and by a digest
    of the text. A turn has one fault at most, the first that applies: ``blank`` (NULL or
    nothing but white space), ``duplicate`` (role and text of an earlier turn) or ``truncated``
    (the text does not end with a full stop, question or exclamation mark). ``gaps`` counts the
    missing turn numbers, ``illegal`` the neighbouring turns whose roles do not follow each
    other, ``cost`` is the price of the edits, and ``audit`` has one letter per edit. Roles go
    by their first letter; a NULL role follows no other. Rows without conv_id form one
    conversation. An empty table has no findings.
    """
    # Texts stay where they are; only their digest and last character go on.
    mark = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    rows = _plain(turns).select("conv_id", "turn", "role", "digest", mark.alias("mark"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(copies))
    fault = F.when(F.col("mark") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
    fault = fault.when(F.col("mark").isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    role = F.when(F.col("role").startswith("s"), SYSTEM).when(F.col("role").startswith("u"), USER)
    role = role.when(F.col("role").startswith("a"), ASSISTANT).otherwise(NOTHING)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_finding(*own) for own in groupby(_rows(batches), itemgetter(0))), _FINDINGS)

    return (
        rows.withColumn("code", fault * 4 + role)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", "copy")
        .select("conv_id", "turn", "code")
        .mapInArrow(search, from_arrow_schema(_FINDINGS))
    )


def _finding(conv: int | None, turns: Iterable[tuple]) -> tuple:
    codes, first, last, numbers = bytearray(), None, None, 0
    for _, turn, code in turns:
        codes.append(code)
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    faults = bytes(codes).translate(_FAULT)
    illegal = sum((a & 3, b & 3) not in _FOLLOWS for a, b in pairwise(codes))
    return conv, gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *cheapest_edits(bytes(codes))


def _apply(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits ``audit`` make of ``turns``."""
    last = NOTHING
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            last = _BY_INITIAL[role[0]]
        else:
            last = _DUE[last]
            role = _ROLES[last]
        yield role, text


def _with_findings(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with what was found about it."""
    heads = found.select("conv_id", F.struct(*_COLUMNS).alias("found"))
    rows = heads.unionByName(_plain(turns), allowMissingColumns=True)
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("found").isNull(), F.asc_nulls_first("turn"), "role", "digest")
        .select("conv_id", "found", "role", "text")
    )


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, dict, Iterator[tuple[str, str]]]]:
    """Per conversation its id, its findings and its repaired turns, to be read in that order."""
    for conv, rows in groupby(_rows(batches), itemgetter(0)):
        found = next(rows)[1]
        yield conv, found, _apply(found["audit"], ((role, text) for _, _, role, text in rows))


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns``: conv_id, turn (from 0), role and text.

    Kept turns have their own role and text, inserted ones an empty text. Conversations of which
    no turn is left have no rows; see ``findings`` for the faults and odd values.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, i, *turn) for conv, _, own in _repaired(batches) for i, turn in enumerate(own))
        return _batches(rows, _TURNS)

    return _with_findings(turns, findings(turns)).mapInArrow(repair, from_arrow_schema(_TURNS))


def digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``findings`` with ``repaired_sha256``, of the repaired turns as lines ``role:text``.

    There is one row per distinct conv_id of both tables; a conversation without turns has no
    faults and the digest of an empty text.
    """
    own, ids = findings(turns), conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    found = own.join(ids, F.col("conv_id").eqNullSafe(F.col("id")), "full").withColumn("conv_id", F.coalesce("conv_id", "id"))
    found = found.fillna(0, _COLUMNS[:-1]).fillna("", "audit")
    schema = _FINDINGS.append(pa.field("repaired_sha256", pa.string()))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, *found.values(), _sha256(own)) for conv, found, own in _repaired(batches)), schema)

    return _with_findings(turns, found).mapInArrow(digest, from_arrow_schema(schema))


def _sha256(turns: Iterable[tuple[str, str]]) -> str:
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(turns):
        digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
    return digest.hexdigest()
