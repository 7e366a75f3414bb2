"""Shared beginnings of conversations, as a trie of turns.

Conversations that start with the same turns share the path of these turns in
the trie, so a model that keeps its state after a prefix reads it once. A node
is known by 128 bits of hash of its turns. Tasks sort the paths of a share of
the conversations and write their trie as balanced parentheses: "(" when a
node begins, ")" when its subtree ends. Where a subtree ends is then a search
for the first position of smaller excess, which a range-minimum tree over
blocks answers, and every sum over a subtree is a difference of two running
totals. Nodes on the spine between two shares appear in both, and their sums
are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuyer.operators.ordering import ranks
from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

#: Longest stretch of a conversation, in turns, that a task takes in one row.
SPAN = 4096
#: Turns whose trie is written at once.
TURNS = 1 << 20
#: Places of a sequence in the smallest block of the range-minimum tree.
BLOCK = 64


def find_close(opens: np.ndarray) -> np.ndarray:
    """For each "(" of a balanced sequence, given as True, the position of its
    ")": the next one where the excess of "(" is smaller than at the "(". A tree
    with the least excess of each block, each two blocks and so on up to the
    whole leads to the block that holds it."""
    at, excess = np.flatnonzero(opens), np.cumsum(np.where(opens, 1, -1))
    blocks = 1 << max(0, -(-opens.size // BLOCK) - 1).bit_length()
    padded = np.full(blocks * BLOCK, -1)
    padded[: excess.size] = excess
    tree = [padded.reshape(blocks, BLOCK).min(1)]
    while tree[-1].size > 1:
        tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
    target, close = excess[at] - 1, np.full(at.size, -1)

    def scan(who: np.ndarray, place: np.ndarray) -> None:
        """Look from ``place`` to the end of its block."""
        end = (place // BLOCK + 1) * BLOCK
        while who.size:
            met = padded[place] == target[who]
            close[who[met]] = place[met]
            on = ~met & (place + 1 < end)
            who, place, end = who[on], place[on] + 1, end[on]

    inside = np.flatnonzero((at + 1) % BLOCK)
    scan(inside, at[inside] + 1)
    who = np.flatnonzero(close < 0)
    node, found = at[who] // BLOCK + 1, []
    for low in tree:  # up: a right child is looked at itself, a left one with its sibling
        hit = (node % 2 == 1) | (low.size == 1)
        hit[hit] = low[node[hit]] <= target[who[hit]]
        found.append((who[hit], node[hit]))
        who, node = who[~hit], (node[~hit] + 1) // 2
    for level in range(len(tree) - 1, -1, -1):  # down: the first child that goes low enough
        who, node = np.r_[who, found[level][0]], np.r_[node, found[level][1]]
        if level:
            node = 2 * node
            node += tree[level - 1][node] > target[who]
    scan(who, node * BLOCK)
    return close


def subtree_sums(paths: list[bytes], width: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trie of ``paths``, each the joined names, of ``width`` bytes, of its
    nodes from the top down: for each node, the number of one of the steps that
    reach it and the sums over its subtree. ``weights`` has a row for each step
    of the paths in order; a node weighs what its steps weigh together."""
    first = np.cumsum([0, *(len(p) // width for p in paths)])
    order = sorted(range(len(paths)), key=paths.__getitem__)
    bits, steps, before, open_now = [], [], b"", 0
    node_of = np.zeros(first[-1], int)
    path: list[int] = []
    for i in order:
        mine = paths[i]
        n = min(len(mine), len(before))
        a, b = np.frombuffer(mine, np.uint8, n), np.frombuffer(before, np.uint8, n)
        differ = np.flatnonzero(a != b)
        shared = (int(differ[0]) if differ.size else n) // width
        bits += [np.zeros(open_now - shared, bool), np.ones(len(mine) // width - shared, bool)]
        del path[shared:]
        path += range(len(steps), len(steps) + len(mine) // width - shared)
        steps += range(first[i] + shared, first[i + 1])
        node_of[first[i] : first[i + 1]] = path
        before, open_now = mine, len(mine) // width
    opens = np.concatenate([*bits, np.zeros(open_now, bool)])
    own = np.zeros((len(steps), weights.shape[1]), weights.dtype)
    np.add.at(own, node_of, weights)
    # nodes are numbered by their "(", so a subtree is a run of numbers
    totals = np.vstack([np.zeros((1, own.shape[1]), own.dtype), np.cumsum(own, 0)])
    begun = np.cumsum(opens)
    return np.array(steps, int), totals[begun[find_close(opens)]] - totals[: len(steps)]


def _sum_tries(paths: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of each node (a, b), summed over what stands
    below it in the ``steps`` of any row."""

    def trie(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        steps = pa.concat_arrays([b.column("steps") for b in held])
        a, b, *weights = (steps.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
        names, ends = np.column_stack([a, b]).astype(">i8").tobytes(), 16 * np.cumsum(steps.value_lengths().to_numpy())
        found, sums = subtree_sums([names[i:j] for i, j in zip([0, *ends], ends)], 16, np.column_stack(weights))
        columns = [a[found], b[found], *sums.T]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "leaves", "saved"])

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("steps").flatten())
            if size >= TURNS:
                yield trie(held)
                held, size = [], 0
        if size:
            yield trie(held)

    found = paths.mapInArrow(tries, "a long, b long, leaves long, saved long")
    return found.groupBy("a", "b").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _subtrees(steps: DataFrame, span: int, folder: str) -> DataFrame:
    """``leaves`` and ``saved`` summed over the subtree of each node (a, b).
    ``steps`` holds the nodes that each conversation ``conv`` passes, from
    ``depth`` 1 on, and what they weigh; a node weighs something in one of its
    conversations only, its ``own``.

    Conversations are cut into stretches of ``span`` nodes. Where some are
    longer, the first nodes of later stretches make a trie of their own. Its
    sums are found first and hung on the stretches before them."""

    def sums(hung: DataFrame | None) -> DataFrame:
        rows = steps.withColumn("part", F.expr(f"(depth - 1) div {span}"))
        rows = rows.unionByName(hung) if hung else rows
        cells = F.sort_array(F.collect_list(F.struct("depth", "a", "b", "leaves", "saved")))
        cut = rows.groupBy("conv", "part").agg(cells.alias("steps")).where("exists(steps, x -> x.leaves + x.saved > 0)")
        cut = cut.withColumn("steps", F.expr("transform(steps, x -> struct(x.a, x.b, x.leaves, x.saved))"))
        # neighbours in the trie go to the same task, however many share a beginning
        return _sum_tries(cut.repartitionByRange(*(F.expr(f"get(steps, {i}).a") for i in range(3)), "conv").select("steps"))

    seams = steps.where((F.col("depth") % span == 1) & (F.col("depth") > 1))
    if not seams.take(1):
        return sums(None)
    alone = stage(sums(None), folder, "stretches").withColumnsRenamed({"leaves": "l", "saved": "s"})
    owned = {"leaves": F.expr("if(own, coalesce(l, 0L), 0L)"), "saved": F.expr("if(own, coalesce(s, 0L), 0L)")}
    upper = seams.join(alone, ["a", "b"], "left").withColumns({**owned, "depth": F.expr(f"(depth - 1) div {span}")})
    upper = stage(upper.select(steps.columns), folder, "seams")
    whole = stage(_subtrees(upper, span, f"{folder}/seams-of"), folder, "below").withColumnsRenamed({"leaves": "l", "saved": "s"})
    hung = seams.join(whole, ["a", "b"], "left").withColumns({**owned, "part": F.expr(f"(depth - 1) div {span} - 1")})
    found = sums(hung.select(*steps.columns, "part"))
    # a first node stands in two stretches and has its sum already
    return found.join(whole, ["a", "b"], "left").selectExpr("a", "b", "coalesce(l, leaves) AS leaves", "coalesce(s, saved) AS saved")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids ``conv`` of each node (a, b), in ascending order,
    joined by commas. Ids are gathered in blocks, which a task hashes in order."""
    blocks = ends.groupBy("a", "b", F.expr("conv div 4096").alias("block")).agg(F.sort_array(F.collect_list("conv")).alias("convs"))
    blocks = blocks.selectExpr("a", "b", "convs[0] AS first", "array_join(convs, ',') AS ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) != now:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or ([], [], []), (pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "ends_sha256"])
            done = []
        if now:
            yield pa.RecordBatch.from_pydict({"a": [now[0]], "b": [now[1]], "ends_sha256": [state.hexdigest()]})

    dealt = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "first").select("a", "b", "ids")
    return dealt.mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, span: int = SPAN, folder: str | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    A beginning, or node, of depth d is the first d turns, compared by role and
    text; its members are the conversations that start with it. The node of
    depth 0 has no turns and all members. Columns: ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``, that of the node one turn shorter;
    ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children in
    its subtree, itself included; ``saved_tokens``, the bytes of text in its
    subtree that need not be read again, each turn's once for every further
    member; ``ends_sha256``, of the members that end there.

    Turns are taken in order of ``turn``, null first, then of role and text. A
    null role or text is an empty one. Equal rows are separate turns. Turns
    without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` (``conv_id``) may name further ones that have no turns.
    Without any conversation the result is empty.

    ``span`` is how many turns of a conversation stand in one row; longer ones
    are cut and their parts joined again."""
    folder = folder or work_dir(turns.sparkSession, "prefixes")
    said = turns.where("conv_id IS NOT NULL").selectExpr("conv_id AS conv", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
    said = ranks(said, ["conv"], ["turn", "role", "text"]).withColumn("depth", F.col("rank"))
    said = said.selectExpr("conv", "depth", "xxhash64(depth, role, text) AS x", "xxhash64(text, role, depth, 1) AS y", "octet_length(text) AS size", f"(depth - 1) div {span} AS band")
    said = stage(said, folder, "turns")

    # a node's name is the exclusive-or of the hashes of its turns with their places
    bands = said.groupBy("conv", "band").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"))
    earlier = Window.partitionBy("conv").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("conv", "band", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("bx", "by")])
    here = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = said.join(bands, ["conv", "band"]).withColumns({"a": F.bit_xor("x").over(here).bitwiseXOR(F.col("bx")), "b": F.bit_xor("y").over(here).bitwiseXOR(F.col("by"))})
    named = named.selectExpr("conv", "depth", "a", "b", "a ^ x AS pa", "b ^ y AS pb", "size")
    everyone = said.select("conv").distinct()
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id IS NOT NULL").selectExpr("conv_id AS conv")).distinct()
    root = everyone.selectExpr("conv", "0L AS depth", "0L AS a", "0L AS b", "NULL AS pa", "NULL AS pb", "0 AS size")
    named = stage(named.unionByName(root), folder, "named")

    nodes = named.groupBy("a", "b").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "pa", "pb", "size")]
    )
    nodes = stage(nodes, folder, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), folder, "parents")

    # each node weighs something only in the path of its smallest member
    weight = nodes.where("depth > 0").selectExpr("conv", "depth", "true AS own", "if(n_children = 0, 1L, 0L) AS leaves", "(n_convs - 1) * size AS saved")
    steps = named.where("depth > 0").select("conv", "depth", "a", "b").join(weight, ["conv", "depth"], "left")
    steps = stage(steps.fillna(0, ["leaves", "saved"]).fillna(False, ["own"]), folder, "steps")
    sums = stage(_subtrees(steps, span, folder), folder, "sums")

    # the root's sums are those of the first turns together
    first = nodes.where("depth = 1").select("a", "b").join(sums, ["a", "b"])
    top = first.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).selectExpr("0L AS a", "0L AS b", "coalesce(leaves, 1L) AS leaves", "coalesce(saved, 0L) AS saved")
    ends = named.groupBy("conv").agg(F.max_by(F.struct("a", "b"), "depth").alias("end")).select("conv", "end.*")
    parents = nodes.selectExpr("a AS pa", "b AS pb", "conv AS parent_conv_id")
    out = nodes.join(parents, ["pa", "pb"], "left").join(sums.unionByName(top), ["a", "b"], "left").join(_digests(ends), ["a", "b"], "left")
    return out.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
