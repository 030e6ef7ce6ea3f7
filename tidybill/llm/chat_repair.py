"""Repairs the order of turns in conversations with a generalised LR parser that may edit its input.

Grammar: chat -> nothing | pairs | s pairs; pairs -> pair | pairs pair; pair -> u a, with the initials of roles as
tokens. The parser follows all stacks at once. Stacks of equal top share one node, which keeps the link of least
(cost, audit) only: what comes later costs the same from equal tops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, AFTER_SYSTEM, AFTER_USER, PAIRS, SYSTEM_PAIRS = range(5)
SHIFT = {(START, "s"): AFTER_SYSTEM, **{(top, "u"): AFTER_USER for top in (START, AFTER_SYSTEM, PAIRS, SYSTEM_PAIRS)}}
#: After u a, both are taken off the stack; the state below them leads on.
REDUCED = {START: PAIRS, AFTER_SYSTEM: SYSTEM_PAIRS, PAIRS: PAIRS, SYSTEM_PAIRS: SYSTEM_PAIRS}
ACCEPTING = (START, PAIRS, SYSTEM_PAIRS)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACES = r"\x20\x09-\x0D"


def shift(top: int, below: int, token: str) -> tuple[int, int] | None:
    """The stack's top and the state below it after ``token``, None where the grammar does not allow it."""
    if top == AFTER_USER:
        return (REDUCED[below], below) if token == "a" else None
    return (SHIFT[top, token], top) if (top, token) in SHIFT else None


class Repair:
    """Parses one conversation. Keeps a byte for each row and stack top, and a digest of each distinct row."""

    def __init__(self) -> None:
        #: By top: cost, rank of the audit among all nodes, state below the top.
        self.nodes = {START: (0, 0, START)}
        self.moves: dict[tuple, int] = {}
        self.links = bytearray()
        self.seen: set[bytes] = set()

    def fault(self, found: str | None, digest: bytes) -> str | None:
        """``found`` (blank or truncated), or duplicate for a row seen earlier; blank comes first, truncated last."""
        if found == "blank":
            return found
        known = digest in self.seen
        self.seen.add(digest)
        return "duplicate" if known else found

    def _with_inserts(self) -> Iterator[tuple[int, int, int, int, int, str]]:
        for top, (cost, rank, below) in self.nodes.items():
            yield top, cost, rank, top, below, ""
            at, under, added = top, below, ""
            for _ in range(2):
                token = "a" if at == AFTER_USER else "u"
                at, under = shift(at, under, token)
                added += token
                yield top, cost + INSERT * len(added), rank, at, under, added

    def read(self, role: str, fault: str | None) -> None:
        best: dict[int, tuple] = {}
        stays = TRUNCATED if fault == "truncated" else 0
        for origin, cost, rank, top, below, added in self._with_inserts():
            edits = [("D", "", DELETE, (top, below))]
            if fault not in ("blank", "duplicate"):
                edits += [("K", "", stays, shift(top, below, role[:1]))] + [("R", t, REROLE + stays, shift(top, below, t)) for t in ROLES]
            for edit, token, more, stack in edits:
                if stack:
                    key = (cost + more, rank, "I" * len(added) + edit)
                    if stack[0] not in best or key < best[stack[0]][0]:
                        best[stack[0]] = key, stack[1], (origin, added, edit, token)
        # Every audit here ends with an edit of this row, so none is the beginning of another and ranks stay in order.
        order = {top: i for i, (top, _) in enumerate(sorted(best.items(), key=lambda x: x[1][0][1:]))}
        self.nodes = {top: (key[0], order[top], below) for top, (key, below, _) in best.items()}
        link = bytearray(5)
        for top, (_, _, move) in best.items():
            link[top] = self.moves.setdefault(move, len(self.moves))
        self.links += link

    def edits(self) -> tuple[list[tuple], str]:
        """The cheapest (inserted before, edit, new role) for each row, and what is inserted at the end."""
        _, _, added, top = min((cost, (rank, "I" * len(added)), added, origin)
                               for origin, cost, rank, at, _, added in self._with_inserts() if at in ACCEPTING)
        moves, path = list(self.moves), bytearray()
        for row in range(len(self.links) - 5, -1, -5):
            path.append(self.links[row + top])
            top = moves[path[-1]][0]
        path.reverse()
        return [m[1:] for m in moves], path, added


EDITS = "conv_id bigint, turn bigint, edit string, old_role string, role string, text string, fault string, cost int"
EDIT_ARROW = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *[(c, pa.string()) for c in ("edit", "old_role", "role", "text", "fault")], ("cost", pa.int32())])
NAMES = {"K": "keep", "R": "rerole", "D": "delete"}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit that makes the roles of a conversation follow the grammar at the least cost.

    ``edit`` is keep (free), rerole or insert (2), or delete (3); rows without text or seen earlier in the conversation must go,
    and staying rows that do not end a sentence cost 1 more. Of equal costs, the audit of edit initials that sorts
    first wins. ``role`` and ``text`` are those after the edit, null for deleted rows; ``fault`` is blank, duplicate or truncated.

    Rows are taken by ``turn``, nulls first, ties by role. Null roles and texts count as one space. Repeated rows are
    duplicates, rows of null ``conv_id`` are one conversation, texts may have any length, other columns are ignored, and an empty table gives an
    empty one. A conversation's edits come out together and in order. One task streams through a conversation twice,
    first the roles, then the texts, and holds about a hundred bytes for each of its turns but no text.
    """
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    found = F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank").when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated")
    marked = rows.select("conv_id", "turn", "role", "text", found.alias("found"), F.unhex(F.md5(F.concat_ws("\n", "role", "text").cast("binary"))).alias("digest"))
    twice = marked.select("conv_id", "turn", "role", "digest", "found", F.explode(F.array(F.lit(None).cast("string"), "text")).alias("text"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, parser, faults, left = None, None, bytearray(), None
        kinds = [None, "blank", "duplicate", "truncated"]
        for batch in batches:
            out: list[tuple] = []
            for conv_id, turn, role, digest, hint, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text is None:
                    if parser is None or left is not None or conv != conv_id:
                        conv, parser, faults, left = conv_id, Repair(), bytearray(), None
                    fault = parser.fault(hint, digest)
                    faults.append(kinds.index(fault))
                    parser.read(role, fault)
                    continue
                if left is None:
                    moves, path, added = parser.edits()
                    left = 0
                before, kind, token = moves[path[left]]
                fault = kinds[faults[left]]
                left += 1
                out += [(conv, None, "insert", None, ROLES[t], "", None, INSERT) for t in before]
                cost = {"K": 0, "R": REROLE, "D": DELETE}[kind] + (TRUNCATED if fault == "truncated" and kind != "D" else 0)
                out.append((conv, turn, NAMES[kind], role, None if kind == "D" else ROLES.get(token, role), None if kind == "D" else text, fault, cost))
                if left == len(path):
                    out += [(conv, None, "insert", None, ROLES[t], "", None, INSERT) for t in added]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), EDIT_ARROW.types, strict=True)], schema=EDIT_ARROW)

    order = ["conv_id", F.col("text").isNotNull(), "turn", "role", "digest"]
    return twice.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(edit, EDITS)


class Report:
    """What was wrong with one conversation and what its repair costs, from its edits in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first, self.last, self.distinct, self.before = None, None, 0, None
        self.audit, self.text, self.empty = [], hashlib.sha256(), True

    def add(self, turn: int | None, edit: str, old_role: str | None, role: str | None, text: str | None, fault: str | None, cost: int) -> None:
        self.audit.append(edit[0].upper())
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "insert":
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if edit != "delete":
            self.text.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT_ARROW = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults found in ``turns``, cost and audit of the repair, digest of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose roles do not follow
    each other. Conversations without turns have zeros, an empty audit and the digest of no text.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        table = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), REPORT_ARROW.types, strict=True)], schema=REPORT_ARROW)
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = Report(conv_id)
                now.add(*edit)
            if done:
                yield table(done)
        if now:
            yield table([now.row()])

    # The edits of a conversation come in order and in one task, so nothing is shuffled here.
    found = repair_conversations(turns).mapInArrow(report, ", ".join(["conv_id bigint", *[f"{c} bigint" for c in COUNTS], "audit string, repaired_sha256 string"]))
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
