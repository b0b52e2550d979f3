"""The prefix tree of a set of conversations, with totals for every subtree.

A node is a sequence of first turns that at least one conversation starts with.
Serving or training on the conversations of a subtree can reuse the common
turns; the tree tells how much that saves.

Turns are sorted across the cluster, so a conversation of any length is spread
over tasks.  A node is named by a polynomial hash of its turns: the hash of a
sequence follows from those of its parts, so a task can go on with a conversation
that an earlier task began.  Subtree totals are summed in bands of depths: a node
adds its values to its ancestors within the band, and the totals of the band's
top nodes are then passed on from band to band, with doubling steps.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.storage import materialize
from rookery.session import checkpoint_root

# Depths of one band; also the most ancestors a node adds its values to.
BAND = 16
# Conversations of one block of ids start with turns of the block's first conversation.
BLOCK = 20
MAX_SHARED = 3
# Conversation ids that are joined to one text before they are hashed.
IDS_TOGETHER = 4096

PRIME = 2**127 - 1
BASE = int.from_bytes(hashlib.sha256(b"conversation prefix").digest()[:15])
ROOT = 0


def shared_turns(conv_id: int) -> int:
    """How many turns a conversation takes from the first one of its block."""
    return zlib.crc32(str(conv_id).encode()) % (MAX_SHARED + 1)


def _joined(left: int, right: int, length: int) -> int:
    """Hash of two sequences in a row; ``length`` is that of the right one."""
    return (left * pow(BASE, length, PRIME) + right) % PRIME


@dataclass
class Path:
    """A conversation up to some turn: its depth, the hashes of its last prefixes and the own turns still to skip."""

    conv_id: int
    skip: int = 0
    depth: int = 0
    keys: list[int] = field(default_factory=lambda: [ROOT])

    def add(self, turn: bytes) -> None:
        self.keys = [*self.keys[-BAND:], (self.keys[-1] * BASE + int.from_bytes(turn) + 1) % PRIME]
        self.depth += 1

    @property
    def above(self) -> list[int]:
        """Hashes of the ancestors in the node's band; for the top node of a band, those of the band above."""
        return self.keys[-1 - (self.depth % BAND or min(self.depth, BAND)) : -1]


@dataclass
class Segment:
    """The last conversation of a partition, as far as the next partition must know it."""

    partition: int
    first_conv: int
    conv_id: int
    first_rows: int = 0  # rows of the first conversation
    begins: bool = False
    borrowed: list[bytes] = field(default_factory=list)
    turns: int = 0
    lead: list[int] = field(default_factory=lambda: [0])  # hashes after the first own turns
    tail: list[int] = field(default_factory=lambda: [0])  # hashes after the last own turns

    def add(self, turn: bytes) -> None:
        code = (self.tail[-1] * BASE + int.from_bytes(turn) + 1) % PRIME
        self.tail = [*self.tail[-BAND:], code]
        self.turns += 1
        if self.turns <= MAX_SHARED:
            self.lead.append(code)

    def follow(self, before: Path | None) -> Path:
        """The conversation's state after this segment, from its state before it."""
        path = before
        if self.begins or path is None:
            path = Path(self.conv_id, shared_turns(self.conv_id))
            for turn in self.borrowed:
                path.add(turn)
        skipped = min(path.skip, self.turns)
        added = self.turns - skipped
        start = path.keys[-1]
        new = []
        for back in range(min(added, len(self.tail)) - 1, -1, -1):
            length = added - back
            own = (self.tail[-1 - back] - self.lead[skipped] * pow(BASE, length, PRIME)) % PRIME
            new.append(_joined(start, own, length))
        return replace(path, skip=path.skip - skipped, depth=path.depth + added, keys=[*path.keys, *new][-BAND - 1 :])


def _digest() -> Column:
    """128 bits that name a turn by its role and text."""
    return F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """Every conversation's turns in order, spread over partitions by conversation and turn.

    Each conversation begins with a row of its own that holds the turns it
    takes from the first conversation of its block.
    """
    known = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    spaced = F.trim(F.translate("text", "\t\n\x0b\f\r", "     "))
    words = F.when(spaced == "", 0).otherwise(F.size(F.split(spaced, " +")))
    # Turns of one number are put in order by role and text; their first characters nearly always decide.
    order = ["turn", "role", "opening", "digest"]
    turns = known.select(
        "conv_id", "turn", "role", F.substring("text", 1, 64).alias("opening"), _digest().alias("digest"), words.alias("words")
    )
    turns = materialize(turns, "turn-digests")  # small beside the texts, and read several times
    turn = F.struct("digest", "words")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    heads = (
        turns.where(F.col("conv_id") % BLOCK == 0)
        .withColumn("place", place)
        .where(F.col("place") <= MAX_SHARED)
        .groupBy(F.col("conv_id").alias("first_id"))
        .agg(F.sort_array(F.collect_list(F.struct("place", turn.alias("turn"))))["turn"].alias("head"))
    )
    ids = turns.select("conv_id").distinct().withColumn("first_id", F.col("conv_id") - F.col("conv_id") % BLOCK)
    begins = ids.join(heads, "first_id", "left").select(
        "conv_id", F.coalesce("head", F.array().cast("array<struct<digest: binary, words: int>>")).alias("head")
    )
    rows = turns.unionByName(begins, allowMissingColumns=True)
    order = ["conv_id", F.col("head").isNull(), *order]
    columns = ["conv_id", "digest", "words", "head"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the next partition must know, as one pickled Segment."""
    segment = None
    for batch in batches:
        ids = batch.column(0).to_numpy()
        if not len(ids):
            continue
        if segment is None:
            segment = Segment(TaskContext.get().partitionId(), int(ids[0]), int(ids[0]))
        first_rows = segment.first_rows + int((ids == segment.first_conv).sum())
        if segment.conv_id != ids[-1]:
            segment = Segment(segment.partition, segment.first_conv, int(ids[-1]))
        segment.first_rows = first_rows
        last = batch.slice(int(ids.searchsorted(ids[-1])))
        for digest, head in zip(last.column(1), last.column(3)):
            if head.is_valid:
                segment.begins = True
                segment.borrowed = [turn["digest"] for turn in head.as_py()][: shared_turns(segment.conv_id)]
            else:
                segment.add(digest.as_py())
    if segment is not None:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(segment)])], ["segment"])


def _continued(segments: Iterable[Segment]) -> tuple[dict[int, Path], set[int]]:
    """How partitions that start inside a conversation go on, and which ones stop before its last node."""
    starts: dict[int, Path] = {}
    unfinished: set[int] = set()
    path, waiting = None, []
    for segment in sorted(segments, key=lambda s: s.partition):
        goes_on = path is not None and path.conv_id == segment.first_conv
        if goes_on:
            starts[segment.partition] = path
            if segment.first_rows > path.skip:
                unfinished.update(waiting)
                waiting = []
        if not goes_on or segment.conv_id != segment.first_conv:
            path, waiting = None, []
        path = segment.follow(path)
        waiting.append(segment.partition)
    return starts, unfinished


_NODES = pa.schema(
    [
        ("key", pa.binary()),
        ("depth", pa.int64()),
        ("words", pa.int64()),
        ("above", pa.list_(pa.binary())),
        ("conv_id", pa.int64()),
        ("ends", pa.bool_()),
    ]
)


def visited_nodes(conversations: DataFrame) -> DataFrame:
    """One row for every node that a rebuilt conversation passes, the root included.

    Columns: key (names the node), depth, words of its last turn, above (keys of
    its ancestors in the band), conv_id and whether the conversation ends there.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _sorted_turns(conversations).checkpoint()
    found = turns.mapInArrow(_segments, "segment binary").collect()  # one row per partition
    starts, unfinished = _continued(pickle.loads(row[0]) for row in found)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        path, nodes = starts.get(partition), []

        def visit(words: int) -> None:
            above = [key.to_bytes(16) for key in path.above]
            nodes.append([path.keys[-1].to_bytes(16), path.depth, words, above, path.conv_id, False])

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _NODES)], schema=_NODES)

        for batch in batches:
            for conv_id, digest, words, head in zip(*(column.to_pylist() for column in batch.columns)):
                if head is not None:
                    if nodes:
                        nodes[-1][-1] = True
                    path = Path(conv_id, shared_turns(conv_id))
                    visit(0)
                    for turn in head[: path.skip]:
                        path.add(turn["digest"])
                        visit(turn["words"])
                elif path.skip:
                    path.skip -= 1
                else:
                    path.add(digest)
                    visit(words)
            # The last node waits until it is known whether its conversation goes on.
            if len(nodes) > 1:
                yield batch_of(nodes[:-1])
                nodes = nodes[-1:]
        if nodes:
            nodes[-1][-1] = partition not in unfinished
            yield batch_of(nodes)

    return turns.mapInArrow(walk, "key binary, depth bigint, words bigint, above array<binary>, conv_id bigint, ends boolean")


def _add_up(values: DataFrame) -> DataFrame:
    return values.groupBy("key").agg(*(F.sum(name).alias(name) for name in ("leaves", "saved", "children")))


def _band_totals(nodes: DataFrame, depth: int) -> DataFrame:
    """Subtree totals of the top node of every band but the first: key, leaves and saved.

    Each band is added up at its top.  Then every top passes its total to the one
    that lies 1, 2, 4 ... bands above, so the steps grow with the logarithm of
    the greatest depth.
    """
    is_top = F.col("depth") % BAND == 0
    within = nodes.where(F.col("depth") > BAND).where(~is_top).select(F.col("above")[0].alias("key"), "leaves", "saved")
    tops = nodes.where(is_top & (F.col("depth") > 0))
    own = tops.select("key", "leaves", "saved")
    up = F.when(F.col("depth") > BAND, F.col("above")[0]).alias("up")
    sums = own.unionByName(within).groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    totals = materialize(tops.select("key", up).join(sums, "key"), "band-totals")
    for _ in range((depth // BAND - 1).bit_length()):
        passed = totals.where("up IS NOT NULL").select(F.col("up").alias("key"), "leaves", "saved")
        sums = totals.select("key", "leaves", "saved").unionByName(passed)
        sums = sums.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        further = totals.select(F.col("key").alias("up"), F.col("up").alias("next"))
        moved = totals.select("key", "up").join(further, "up", "left").select("key", F.col("next").alias("up"))
        totals = materialize(moved.join(sums, "key"), "band-totals")
    return totals.select("key", "leaves", "saved")


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in ascending order.

    Ids are first joined in groups of neighbours; one task then reads a node's
    groups in order and never holds more than one of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, code = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == key:
                    code.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, code.hexdigest()))
                key, code = name, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([code.hexdigest()])], ["key", "ends_sha256"])

    group = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("group")
    ids = F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids")
    groups = ends.groupBy("key", group).agg(ids)
    return groups.repartition("key").sortWithinPartitions("key", "group").select("key", "ids").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of the rebuilt conversations.

    A conversation c is rebuilt from the first ``shared_turns(c)`` turns of the
    first conversation of its block (fewer if that has fewer, none if it does not
    exist) and its own turns after as many.  Turns are in order of their number,
    those without one first; turns of equal number in order of role and text.  A
    null role or text is an empty one.  Rows without conv_id belong to no
    conversation and are left out.  An empty table has no nodes.

    Columns: conv_id (the node's smallest member), depth, parent_conv_id (that of
    its parent, null for the root), n_convs (members), n_children, n_leaves
    (childless nodes in its subtree, itself included), saved_tokens (words that
    members of the subtree's nodes need not repeat) and ends_sha256 (digest of the
    members that end at the node).
    """
    steps = materialize(visited_nodes(conversations), "visited-nodes")
    n, ends = F.count(F.lit(1)), F.count_if("ends")
    counted = steps.groupBy("key", "depth", "words", "above").agg(
        F.min("conv_id").alias("conv_id"), n.alias("n_convs"), (n == ends).cast("bigint").alias("leaves")
    )
    nodes = materialize(counted.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")
    depth = nodes.agg(F.max("depth")).first()[0] or 0

    is_top = F.col("depth") % BAND == 0
    carried = nodes.where(~is_top).select("above", "leaves", "saved")
    if depth >= BAND:
        tops = nodes.where(is_top & (F.col("depth") > 0)).select("key", "above")
        carried = carried.unionByName(tops.join(_band_totals(nodes, depth), "key").drop("key"))
    upward = carried.select(F.posexplode("above").alias("place", "key"), F.size("above").alias("n"), "leaves", "saved")
    totals = _add_up(
        upward.select("key", "leaves", "saved", (F.col("place") == F.col("n") - 1).cast("bigint").alias("children")).unionByName(
            nodes.select("key", "leaves", "saved", F.lit(0).cast("bigint").alias("children"))
        )
    )
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.select("key", "conv_id", "depth", "n_convs", F.element_at(F.when(F.size("above") > 0, F.col("above")), -1).alias("parent"))
        .join(totals, "key")
        .join(_id_digests(steps.where("ends").select("key", "conv_id")), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
