"""Near-duplicate documents by a Hamming join of MinHash signatures.

Each text's set of word shingles is sketched as SYMBOLS MinHash symbols of 16
bits. Signatures are compared by the number of symbols that differ. They are
cut into CHUNKS chunks; if at most MAX_DISTANCE symbols differ, some chunk has
at most one error (pigeonhole), so it agrees once the right symbol is left
out. Every chunk is therefore indexed with each of its symbols left out, and
two texts within the distance always share a key.

Texts that share a key are first compared by parity bits of their sets: bits
that differ are never more than the shingles that differ, so this rules out
pairs without losing any. The rest is confirmed on the full shingle sets.

Texts with equal sets are one entry from the start. Texts that share a key are
first compared with the smallest of them only, which joins a large group in
linear work; the rest are compared with each other, in blocks, only where
their key still holds texts of different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.components import connected_components, part
from rebuyer.llm.words import mix, shingles, slices, words
from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

SYMBOLS, CHUNKS = 60, 12
WIDTH = SYMBOLS // CHUNKS
#: One error is allowed in each chunk, so pairs up to this distance are all
#: found. Sets that are 0.85 similar are further apart about once in 500,000
#: pairs, and even then most of them share a key.
MAX_DISTANCE = 2 * CHUNKS - 1
#: Parity bits of each shingle set.
PARITY = 1024
#: Most texts of one key that are compared within one group.
BLOCK = 512

_SEEDS = np.random.default_rng(60_12).integers(0, 2**64, (2, SYMBOLS), np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case."""
    hashes, offsets = shingles(words(texts, lower=True), n)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set that is not empty, one row per set."""
    joined = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for i, (flip, spread) in enumerate(_SEEDS.T):
        out[:, i] = np.minimum.reduceat((joined ^ flip) * spread, first) & np.uint64(0xFFFF)
    return out


def parities(sets: list[np.ndarray]) -> list[bytes]:
    """For each set, whether the number of its hashes is odd in each of PARITY
    classes."""
    return [np.packbits(np.bincount((s & np.uint64(PARITY - 1)).astype(np.int64), minlength=PARITY) & 1).tobytes() for s in sets]


def may_be_similar(size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets of ``size`` hashes in all can be similar enough, by
    their parity bits."""
    return np.bitwise_count(a ^ b).sum(1, dtype=np.int64) * (100 + percent) <= size * (100 - percent)


def _bits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, PARITY // 64)


def _sketches(docs: DataFrame, text: str, n: int) -> DataFrame:
    """Per row of ``docs`` (``id`` and the text): size and 128-bit sum of the
    shingle set, its signature and its parity bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                sets = shingle_sets(rows.column(text), n)
                full = [s for s in sets if s.size]
                codes = iter(signatures(full) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array([s.size for s in sets], pa.int64()),
                        pa.array([int(mix(s).sum().view(np.int64)) if s.size else 0 for s in sets], pa.int64()),
                        pa.array([int(mix(~s).sum().view(np.int64)) if s.size else 0 for s in sets], pa.int64()),
                        pa.array([next(codes).tobytes() if s.size else None for s in sets], pa.binary()),
                        pa.array(parities(sets), pa.binary()),
                    ],
                    names=["id", "n_shingles", "sum1", "sum2", "signature", "parity"],
                )

    kind = "id long, n_shingles long, sum1 long, sum2 long, signature binary, parity binary"
    return docs.select("id", text).mapInArrow(sketch, kind)


def _keys() -> Column:
    """The signature's chunks, each with one symbol left out."""
    keys = []
    for at in range(SYMBOLS):
        begin = at // WIDTH * WIDTH
        left = F.substring("signature", 2 * begin + 1, 2 * (at - begin))
        right = F.substring("signature", 2 * at + 3, 2 * (begin + WIDTH - at - 1))
        keys.append(F.xxhash64(F.lit(at), left, right))
    return F.array(*keys)


def _near_pairs(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The pairs that their parity bits don't rule out."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = may_be_similar(batch.column("size").to_numpy(), _bits(batch.column("pa")), _bits(batch.column("pb")), percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    one, other = (entries.select(F.col("id").alias(x), F.col("parity").alias(f"p{x}"), F.col("n_shingles").alias(f"n{x}")) for x in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "pa", "pb", (F.col("na") + F.col("nb")).alias("size"))
    return joined.mapInArrow(near, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, text: str, n: int, percent: int, folder: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                sets = [s.tobytes() for s in shingle_sets(rows.column(text), n)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("xa"), batch.column("xb"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(x.size, y.size) < percent * max(x.size, y.size):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (both.size - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stage(pairs, folder, "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stage(docs.select("id", text).join(named, "id", "left_semi").mapInArrow(collect, "id long, shingles binary"), folder, "sets")
    one, other = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"x{x}")) for x in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "xa", "xb")
    return stage(joined.mapInArrow(confirm, "a long, b long"), folder, "links")


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For pairs of signatures, given by rows of symbols, the number of the
    first key that both have."""
    differ = x != y
    wrong = differ.reshape(len(x), CHUNKS, WIDTH).sum(2).repeat(WIDTH, 1)
    return np.argmax(wrong == differ, 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches, cut so that no group of rows is divided."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            group = table.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield table.slice(0, cut)
            rest = table.slice(cut)
    if rest is not None:
        yield rest


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be similar enough among the rows
    (``key``, its number ``at``, ``n`` rows of that key, ``id``, ``component``,
    size, parity and signature). Rows of a key are dealt into blocks of about
    BLOCK, and each two blocks are one group. A pair that shares several keys
    is returned for the first of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            group, own, component, ids, at = (table.column(c).to_numpy() for c in ("group", "own", "component", "id", "at"))
            symbols = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            size, bits = table.column("n_shingles").to_numpy(), _bits(table.column("parity"))
            left, step = np.arange(group.size - 1), 1
            while left.size:
                left = left[left + step < group.size]
                left = left[group[left] == group[left + step]]
                i = left[(component[left] != component[left + step]) & ((own[left] != own[left + step]) | (own[left] < 0))]
                i = i[may_be_similar(size[i] + size[i + step], bits[i], bits[i + step], percent)]
                i = i[_first_shared(symbols[i], symbols[i + step]) == at[i]]
                if i.size:
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[i + step])], names=["a", "b"])
                step += 1

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    # -1 marks a block that is compared within itself
    dealt = dealt.select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("own"),
        "id",
        "component",
        "at",
        "n_shingles",
        "parity",
        "signature",
    )
    found = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle: int = 5, doc_id: str = "doc_id", text: str = "text", folder: str | None = None
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (distinct runs of
    ``shingle`` words, A-Z in lower case), ``component_id`` (smallest id
    reachable over links of at least ``percent`` similarity, intersection over
    union) and ``kept`` (whether it is that document).

    A text with fewer words has one shingle, its whole sequence. Null texts
    and texts without words have none and are linked with nothing. Rows that
    share an id are one document: a link of one of them is a link of all. A
    row without id has no component and is kept."""
    folder = folder or work_dir(docs.sparkSession, "near")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stage(_sketches(docs, "text", shingle), folder, "sketches")
    filled = sketches.where("n_shingles > 0 and id is not null")
    sets = filled.groupBy("n_shingles", "sum1", "sum2").agg(F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("signature", "parity")])
    sets = stage(sets, folder, "equal")
    entries = sets.select(F.col("first").alias("id"), "signature", "parity", "n_shingles")

    keyed = entries.select("id", F.posexplode(_keys()).alias("at", "key"))
    hubs = stage(keyed.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1"), folder, "hubs")
    shared = stage(keyed.join(hubs, "key"), folder, "shared")
    stars = shared.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = _confirmed(_near_pairs(stars, entries, percent), docs, "text", shingle, percent, part(folder, "stars"))
    found = connected_components(links, part(folder, "first"))

    placed = shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stage(placed, folder, "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = stage(mixed.select("key"), folder, "mixed")
    members = placed.join(mixed, "key").join(entries, "id")
    more = _confirmed(_across(members, percent), docs, "text", shingle, percent, part(folder, "across"))

    found = stage(connected_components(links.unionByName(more), part(folder, "all")), folder, "components")
    placed = sets.drop("signature", "parity").join(found.withColumnRenamed("id", "first"), "first", "left")
    placed = stage(placed.select("n_shingles", "sum1", "sum2", F.coalesce("component", "first").alias("component_id")), folder, "groups")
    out = sketches.drop("signature", "parity").join(placed, ["n_shingles", "sum1", "sum2"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one
    that stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
