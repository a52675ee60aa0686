"""A z-fast trie of conversations: which openings they share, and what sharing them saves.

A conversation is a string whose letters are turns.  Every prefix is known by a
16-byte key, so texts are read once and never compared.  The trie is a table
of compacted edges, each from one branching point or end to the next.  An edge
over the depths ``(top, bottom]`` is filed under the key of its prefix at the
one depth in there that divides by the largest power of two, its handle.

To find where a conversation leaves the trie, a fat binary search probes such
depths of its own prefixes: a few equality joins, whatever the conversation's
length.  Conversations are inserted in batches: of all that leave the trie at
one point with the same next turn, one is put in, and the rest are located
again below that point.  One picked at random follows the larger branches
more often, so the number of batches grows with the logarithm of the number of
conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import staged

ROOT = b""  # key of the empty prefix
# Conversation ids written into one string before hashing.
IDS_AT_ONCE = 4096


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn_key, chars`` of a table ``conv_id, turn, role, text``.

    ``place`` counts a conversation's turns from 1 in the order of ``turn``, null
    first; turns with the same number are ordered by their keys.  A null role or
    text is empty.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The role's length keeps the pair apart from others with the same letters.
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    keyed = turns.filter("conv_id is not null").select("conv_id", "turn", key.alias("turn_key"),
                                                       F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "turn_key")
    return keyed.select("conv_id", F.row_number().over(order).alias("place"), "turn_key", "chars")


def _prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, chars = [], []
        for turns in batch.column(1).to_pylist():
            prefix, total = hashlib.blake2b(digest_size=16), 0
            keys.append([])
            chars.append([])
            for turn in turns:
                prefix.update(turn["turn_key"])
                total += turn["chars"]
                keys[-1].append(prefix.digest())
                chars[-1].append(total)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))],
            names=["conv_id", "keys", "chars"])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``keys`` of all its prefixes, their ``chars``, and ``end``.

    ``turns`` has ``conv_id, place, turn_key, chars``, with any ascending
    places; a row with a null ``turn_key`` only says that the conversation
    exists.  ``end`` is the key of the whole conversation; the root's if it has no turn.
    """
    turn = F.when(F.col("turn_key").isNotNull(), F.struct("place", "turn_key", "chars"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paths = whole.mapInArrow(_prefix_keys, "conv_id long, keys array<binary>, chars array<long>")
    return paths.withColumn("end", F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(ROOT)))


def fattest(low: Column, high: Column) -> Column:
    """The number in ``(low, high]`` that divides by the largest power of two."""
    shift = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, shift), shift)


def _with_handles(edges: DataFrame) -> DataFrame:
    """Complete ``above, top, before, keys, chars``: the key, depth and characters at the top, then those along the edge."""
    bottom = F.col("top") + F.size("keys")
    return (edges.withColumns({"id": F.element_at("keys", -1), "bottom": bottom, "first": F.col("keys")[0]})
            .withColumn("handle", F.element_at("keys", fattest(F.col("top"), F.col("bottom")) - F.col("top"))))


def locate(edges: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """Add to ``paths`` how deep each one runs in the trie.

    ``paths`` has ``keys, length`` and ``depth``, a depth at which it is known
    to pass a node (0 at first); ``longest`` is the greatest length.
    ``depth`` then tells how many turns are in the trie, and ``cut`` names the
    edge inside which the path leaves it or ends; null at a node.
    """
    along = edges.select("handle", *[F.col(c).alias(f"_{c}") for c in ("id", "top", "bottom", "keys")])
    shared = F.col("_top") + F.aggregate(
        F.zip_with(F.slice("keys", F.col("_top") + 1, F.size("_keys")), "_keys", lambda a, b: a.eqNullSafe(b).cast("int")),
        F.lit(0), lambda n, same: n + same)

    def stepped(found: DataFrame, missed: Column) -> DataFrame:
        """Take in the edge joined: go on below it, leave inside it, or look higher up."""
        hit, depth = F.col("_id").isNotNull(), F.col("_shared")
        inside = hit & (depth < F.col("_bottom"))
        return (found.withColumn("_shared", F.when(hit, shared))
                .withColumns({"depth": F.when(hit, depth).otherwise(F.col("depth")),
                              "cut": F.when(inside, F.col("_id")).otherwise(F.col("cut")),
                              "_high": F.when(inside, depth).when(hit, F.col("_high")).otherwise(missed)})
                .select(*paths.columns, "cut", "_high"))

    found = paths.withColumns({"cut": F.lit(None).cast("binary"), "_high": F.col("length")})
    searching = F.col("depth") < F.col("_high")
    for _ in range(longest.bit_length()):
        probe = F.when(searching, fattest(F.col("depth"), F.col("_high")))
        found = found.withColumn("_probe", probe).withColumn("handle", F.try_element_at("keys", F.col("_probe")))
        found = stepped(found.join(along, "handle", "left"), F.when(searching, F.col("_probe") - 1).otherwise(F.col("_high")))
    # The exit can lie above the handle of the next edge, which its first turn tells.
    below = edges.select("first", *[F.col(c).alias(f"_{c}") for c in ("id", "top", "bottom", "keys")])
    next_key = F.when(F.col("cut").isNull(), F.try_element_at("keys", F.col("depth") + 1))
    return stepped(found.withColumn("first", next_key).join(below, "first", "left"), F.col("_high")).drop("_high")


def _split(edges: DataFrame, cuts: DataFrame) -> DataFrame:
    """Cut edges at the depths where paths leave them or end; ``cuts`` has ``cut, depth``."""
    at = cuts.groupBy(F.col("cut").alias("id")).agg(F.sort_array(F.collect_set("depth")).alias("at"))
    parts = F.transform(F.concat(F.array("top"), F.coalesce("at", F.array().cast("array<int>"))),
                        lambda d, i: F.struct(d.alias("from"), F.coalesce(F.get("at", i), F.col("bottom")).alias("to")))
    pieces = edges.join(at, "id", "left").withColumn("part", F.explode(parts))
    start, size = F.col("part.from") - F.col("top"), F.col("part.to") - F.col("part.from")
    return _with_handles(pieces.select(
        F.when(start > 0, F.try_element_at("keys", start)).otherwise(F.col("above")).alias("above"),
        F.col("part.from").alias("top"), F.when(start > 0, F.try_element_at("chars", start)).otherwise(F.col("before")).alias("before"),
        F.slice("keys", start + 1, size).alias("keys"), F.slice("chars", start + 1, size).alias("chars")))


def build_trie(paths: DataFrame) -> DataFrame:
    """The trie's edges: ``above, top, before, keys, chars, id, bottom, first, handle``.

    ``paths`` comes from ``conversation_paths``.  Equal conversations count
    once; those without turns end at the root, which has no edge.
    """
    waiting = staged(paths.filter(F.size("keys") > 0).groupBy("end").agg(
        F.any_value("keys").alias("keys"), F.any_value("chars").alias("chars")).select(
        "end", "keys", "chars", F.size("keys").alias("length"), F.lit(0).alias("depth")), "waiting")
    edges = None
    while True:
        longest = waiting.agg(F.max("length")).first()[0]
        if longest is None:
            break
        located = waiting.withColumn("cut", F.lit(None).cast("binary")) if edges is None else staged(
            locate(edges, waiting, longest), "located")
        # Whoever is entirely in the trie is done; of those with the same next turn one goes in now.
        leaving = located.filter("depth < length").withColumn("next", F.element_at("keys", F.col("depth") + 1))
        chosen = leaving.groupBy("next").agg(
            F.min_by(F.struct("end", "keys", "chars", "depth"), F.xxhash64("end")).alias("c")).select("c.*")
        chosen = staged(chosen, "chosen")
        rest = F.col("depth") + 1
        added = _with_handles(chosen.select(
            F.when(F.col("depth") > 0, F.try_element_at("keys", F.col("depth"))).otherwise(F.lit(ROOT)).alias("above"),
            F.col("depth").alias("top"),
            F.when(F.col("depth") > 0, F.try_element_at("chars", F.col("depth"))).otherwise(F.lit(0)).alias("before"),
            F.slice("keys", rest, F.size("keys")).alias("keys"), F.slice("chars", rest, F.size("keys")).alias("chars")))
        if edges is not None:
            added = _split(edges, located.filter("cut is not null").select("cut", "depth")).unionByName(added)
        edges = staged(added, "trie")
        waiting = staged(leaving.join(chosen.select("end"), "end", "left_anti").select(*waiting.columns), "waiting")
    return edges if edges is not None else _with_handles(paths.filter("false").select(
        F.col("end").alias("above"), F.lit(0).alias("top"), F.lit(0).cast("long").alias("before"), "keys", "chars"))


SUMS = {"n_convs": F.sum, "low": F.min, "n_leaves": F.sum, "told": F.sum, "held": F.sum}


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Add up the columns of SUMS over each node's subtree; ``up`` is a node's parent.

    Every round adds what lies as far below a node as it has already added up,
    so the number of rounds is the logarithm of the trie's height.
    """
    while not nodes.filter("up is not null").isEmpty():
        below = nodes.filter("up is not null").groupBy(F.col("up").alias("id")).agg(
            *[f(c).alias(f"_{c}") for c, f in SUMS.items()])
        higher = nodes.filter("up is not null").select(F.col("id").alias("up"), F.col("up").alias("_up"))
        total = {c: F.coalesce(F.col(c) + F.col(f"_{c}"), F.col(c), F.col(f"_{c}")) for c in SUMS if c != "low"}
        nodes = staged(nodes.join(below, "id", "left").join(higher, "up", "left").select(
            "id", F.col("_up").alias("up"), *[v.alias(c) for c, v in total.items()], F.least("low", "_low").alias("low")), "subtrees")
    return nodes


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the conversations, the empty one included.

    ``key, depth``; ``conv_id``, the smallest conversation with it, and
    ``parent_conv_id``, that of the prefix one turn shorter; ``n_convs``, the
    conversations with it; ``n_children``; ``n_leaves`` below it; and
    ``saved_chars``, what is read less often in its subtree if the
    conversations there share their common turns.  No conversations, no rows.
    """
    edges = build_trie(paths)
    ends = staged(paths.groupBy(F.col("end").alias("id")).agg(F.count("*").alias("_n"), F.min("conv_id").alias("low")), "ends")
    children = edges.groupBy(F.col("above").alias("id")).agg(F.count("*").alias("n_children"))
    points = edges.select("id", F.col("above").alias("up"), F.element_at("chars", -1).alias("chars"), "before")
    root = ends.agg(F.count("*").alias("n")).filter("n > 0").select(
        F.lit(ROOT).alias("id"), F.lit(None).cast("binary").alias("up"), F.lit(0).cast("long").alias("chars"),
        F.lit(0).cast("long").alias("before"))
    # Told: characters of all conversations that end here. Held: characters of the edge above, stored once.
    nodes = staged(points.unionByName(root).join(ends, "id", "left").join(children, "id", "left").select(
        "id", "up", F.coalesce("_n", F.lit(0)).alias("n_convs"), "low", F.col("n_children").isNull().cast("long").alias("n_leaves"),
        (F.coalesce("_n", F.lit(0)) * F.col("chars")).alias("told"), (F.col("chars") - F.col("before")).alias("held"),
        F.coalesce("n_children", F.lit(0)).alias("n_children")), "nodes")
    sums = _subtrees(nodes.drop("n_children")).drop("up")
    whole = sums.join(nodes.select("id", "n_children"), "id")
    above = sums.select(F.col("id").alias("above"), F.col("low").alias("_parent"))
    inner = edges.join(whole, "id").join(above, "above").select("*", F.posexplode("keys").alias("at", "key"))
    before = F.when(F.col("at") > 0, F.try_element_at("chars", F.col("at"))).otherwise(F.col("before"))
    last = F.col("at") == F.size("keys") - 1
    saved = F.col("told") - F.col("n_convs") * before - (F.col("held") - (before - F.col("before")))
    out = inner.select(
        "key", (F.col("top") + F.col("at") + 1).cast("long").alias("depth"), F.col("low").alias("conv_id"),
        F.when(F.col("at") > 0, F.col("low")).otherwise(F.col("_parent")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(F.lit(1)).alias("n_children"), "n_leaves", saved.alias("saved_chars"))
    top = whole.filter(F.col("id") == F.lit(ROOT)).select(
        F.col("id").alias("key"), F.lit(0).cast("long").alias("depth"), F.col("low").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("told") - F.col("held")).alias("saved_chars"))
    return top.unionByName(out)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's strings, joined by commas; rows come sorted by key."""
    current, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != current or digest is None:
                if digest is not None:
                    keys.append(current)
                    found.append(digest.hexdigest())
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(found, pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([current], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def ended_conversations(paths: DataFrame) -> DataFrame:
    """``key, ends_sha256``: a digest of the ids of the conversations that end at a prefix.

    The ids are taken in ascending order, in decimal, joined by commas.  They are
    first joined in groups of neighbouring ids, so even for a prefix where most
    conversations end, one task only streams finished strings.
    """
    some = paths.groupBy("end", F.floor(F.col("conv_id") / F.lit(IDS_AT_ONCE)).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (some.repartition("end").sortWithinPartitions("end", "part").select("end", "ids")
            .mapInArrow(_digests, "key binary, ends_sha256 string"))
