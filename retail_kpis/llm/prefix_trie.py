"""The trie of beginnings that conversations share.

Chat logs repeat whole beginnings: branches of one conversation, retries, common
openings. A model that reads a shared beginning once saves its tokens. Each node
of the trie is a distinct sequence of first turns.

The trie is found from its leaves upwards: conversations of the greatest length
are grouped into nodes, each node loses its last turn, and what is left meets the
conversations that end there. Sums over subtrees grow along the way, and groups
are combined before they are shuffled, so a beginning that most conversations
share costs no more than others. What only one sequence of turns has, and its copies, needs no grouping and is
written down at once, so there is one round for each turn up to where the last two sequences part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_kpis.session import work_dir

TURNS = "array<struct<role:string,text:string>>"
#: Members of a node whose ids are put into one row before they are hashed.
IDS_PER_ROW = 50_000


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its id and ``turns``, an array of role and text.

    Turns are ordered by ``turn``, null first, then by role and text. Null roles and texts
    become empty. Repeated rows are repeated turns; rows without a conversation's id are left out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = F.sort_array(F.collect_list(row))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(in_order, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def _with_paths(conversations: DataFrame) -> DataFrame:
    """Replace turns by ``path``: for each turn a digest of all turns up to it, and the length of their texts together."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("turns").to_pylist():
                digest, path, size = hashlib.sha256(), [], 0
                for turn in turns or ():
                    for part in (turn["role"] or "", turn["text"] or ""):
                        data = part.encode()
                        digest.update(b"%d:%b" % (len(data), data))
                    size += len(turn["text"] or "")
                    path.append({"key": digest.digest()[:16], "size": size})
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, kind)], ["conv_id", "path"])

    kind = pa.list_(pa.struct([("key", pa.binary()), ("size", pa.int64())]))
    return conversations.select("conv_id", "turns").mapInArrow(hashed, "conv_id long, path array<struct<key:binary,size:long>>")


def _at(path: str, depth: Column, part: str, root: Column) -> Column:
    """What a path says of the node at ``depth``; ``root`` at depth 0."""
    return F.coalesce(F.get(path, depth - 1)[part], root)


def _sequences(paths: DataFrame) -> DataFrame:
    """The distinct paths with their smallest member, their number of members, and ``shared``: how deep another path goes along."""
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = distinct.select("conv_id", F.explode("path.key").alias("key"))
    alone = (nodes.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
             .groupBy("conv_id").agg(F.count("*").cast("int").alias("alone")))
    return distinct.join(alone, "conv_id", "left").withColumn("shared", F.size("path") - F.coalesce("alone", F.lit(0))).drop("alone")


def digest_members(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each node's members, written in decimals with commas between them.

    ``members`` has ``key`` and ``conv_id``. Runs of neighbouring ids are written where range partitioning has put them, so
    a node with very many members is spread over tasks, and only its finished text passes through one, row by row.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, ids = None, None, []
        for batch in batches:
            for k, i in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (k != key or len(ids) == IDS_PER_ROW):
                    yield pa.RecordBatch.from_arrays([[key], [first], [",".join(ids)]], ["key", "first", "ids"])
                    ids = []
                if not ids:
                    key, first = k, i
                ids.append(str(i))
        if ids:
            yield pa.RecordBatch.from_arrays([[key], [first], [",".join(ids)]], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            found = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if running and k == key:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    found.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()),
                                              pa.array([d for _, d in found], pa.string())], ["key", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([[key], [running.hexdigest()]], ["key", "ends_sha256"])

    runs = members.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        write, "key binary, first long, ids string")
    return runs.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations``, which have a ``conv_id`` and an array ``turns`` of role and text.

    ``conv_id`` is the smallest member of the node: a conversation that starts with its turns. ``parent_conv_id`` is
    that of the node without the last turn, ``n_convs`` and ``n_children`` count members and direct children, ``n_leaves``
    the nodes without children at or below the node. ``saved_tokens`` adds up the characters of last turns at or below
    it that sharing them spares. ``ends_sha256`` is a digest of the members that end here. Conversations without
    turns are members of the root alone. Null roles and texts count as empty. No conversations have no nodes.
    """
    spark, folder = conversations.sparkSession, work_dir(conversations.sparkSession, "prefix_trie")
    _with_paths(conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    _sequences(paths).sortWithinPartitions("shared").write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")
    root, none, one = F.lit(b""), F.lit(0).cast("long"), F.lit(1).cast("long")
    length, copies = F.size("path"), F.col("n_convs") - 1
    saved_below = lambda depth: copies * (_at("path", length, "size", none) - _at("path", depth, "size", none))

    goes_on = (F.col("shared") < length).cast("long")
    entering = sequences.select(F.slice("path", F.lit(1), F.col("shared")).alias("path"), "shared", "conv_id", "n_convs",
                                goes_on.alias("n_children"), goes_on.alias("n_leaves"), saved_below(F.col("shared")).alias("saved_tokens"))
    surviving = None
    for depth in range(sequences.agg(F.max("shared")).first()[0] or 0, -1, -1):
        merged = entering.where(F.col("shared") == depth).drop("shared")
        if surviving is not None:
            merged = merged.unionByName(surviving)
        nodes = merged.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *(
            F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
        last_text = _at("path", F.lit(depth), "size", none) - _at("path", F.lit(depth - 1), "size", none)
        nodes.withColumns({
            "n_leaves": F.when(F.col("n_children") == 0, one).otherwise(F.col("n_leaves")),
            "saved_tokens": F.col("saved_tokens") + copies * last_text}).write.parquet(f"{folder}/nodes/depth={depth}")
        surviving = spark.read.parquet(f"{folder}/nodes/depth={depth}").select(
            F.slice("path", 1, max(depth - 1, 0)).alias("path"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_tokens")

    depth = F.col("depth").cast("int")
    shared = spark.read.parquet(f"{folder}/nodes").select(
        _at("path", depth, "key", root).alias("key"), F.when(depth > 0, _at("path", depth - 1, "key", root)).alias("parent"),
        depth.cast("long").alias("depth"), "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    own = sequences.where(F.col("shared") < length).select("conv_id", "n_convs", F.inline(F.transform(
        F.sequence(F.col("shared") + 1, length), lambda d: F.struct(
            _at("path", d, "key", root).alias("key"), _at("path", d - 1, "key", root).alias("parent"), d.cast("long").alias("depth"),
            (d < length).cast("long").alias("n_children"), one.alias("n_leaves"), saved_below(d - 1).alias("saved_tokens")))))
    nodes = shared.unionByName(own)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = digest_members(paths.select(_at("path", length, "key", root).alias("key"), "conv_id"))
    return nodes.join(parents, "parent", "left").join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(root, 256)).alias("ends_sha256"))
