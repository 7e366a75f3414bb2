"""Documents that contain texts of a benchmark, also with passages reordered.

Runs of SEED words shared with a benchmark text find the pairs worth a look.
For those, greedy string tiling marks the longest shared run of words that
overlaps no earlier one, again and again; the runs are found by Karp-Rabin
hashes. A document is contaminated if the tiles cover enough of the benchmark
text, in whatever order they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.words import slices, windows, words

#: Words of the shortest tile.
SEED = 5
#: Share of the benchmark text's words that the tiles must cover.
COVERAGE = 0.8
#: Benchmark text that is sent to the tasks at once; more takes more passes.
BLOCK_BYTES = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """A block of benchmark texts, indexed by their runs of SEED words."""

    def __init__(self, ids: list, texts: list[str | None]):
        w = words(pa.array(texts, pa.string()), lower=True)
        self.ids, self.words = ids, [w.hashes[a:b] for a, b in zip(w.row[:-1], w.row[1:], strict=True)]
        place = np.flatnonzero(np.arange(w.hashes.size) + SEED <= np.repeat(w.row[1:], w.counts))
        order = np.argsort(windows(w, SEED)[place], kind="stable")
        place, owner = place[order], w.owner[place[order]]
        self.item, self.at = owner, place - w.row[owner]
        self.seeds, self.first = np.unique(windows(w, SEED)[place], return_index=True)
        self.first = np.r_[self.first, place.size]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds >> np.uint64(44)] = True


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Tiles (start in ``text``, start in ``item``, length) of two sequences of
    word hashes: the longest common run of unmarked words first, until none of
    ``least`` words is left."""
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(item.size, _BASE)])
    free = [np.ones(text.size, bool), np.ones(item.size, bool)]

    def runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the unmarked runs of this length."""
        seq = (text, item)[side]
        if seq.size < length:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        marked = np.r_[0, np.cumsum(~free[side])]
        start = np.flatnonzero(marked[length:] == marked[:-length])
        code = np.zeros(seq.size - length + 1, np.uint64)
        for j in range(length):
            code += seq[j : seq.size - length + 1 + j] * power[j]
        return code[start], start

    def common(length: int) -> tuple[int, int, int] | None:
        (a, at), (b, bt) = runs(0, length), runs(1, length)
        hit = np.flatnonzero(np.isin(b, a))
        return (int(at[np.flatnonzero(a == b[hit[0]])[0]]), int(bt[hit[0]]), length) if hit.size else None

    tiles, most = [], int(item.size)
    while found := common(least):
        low, high = least, most  # a common run of some length holds shorter ones
        while low < high:
            middle = (low + high + 1) // 2
            longer = common(middle)
            if longer:
                found, low = longer, middle
            else:
                high = middle - 1
        i, j, most = found
        free[0][i : i + most] = False
        free[1][j : j + most] = False
        tiles.append(found)
    return tiles


def find_passages(texts: pa.Array, passages: Passages, coverage: float = COVERAGE) -> list[list[dict]]:
    """The benchmark texts found in each text."""
    w = words(texts, lower=True)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if not passages.seeds.size or not w.hashes.size:
        return found
    seeds = windows(w, SEED)
    place = np.flatnonzero(passages.maybe[seeds >> np.uint64(44)])
    place = place[place + SEED <= w.row[1:][np.searchsorted(w.row, place, "right") - 1]]
    near = np.minimum(np.searchsorted(passages.seeds, seeds[place]), passages.seeds.size - 1)
    same = passages.seeds[near] == seeds[place]
    place, near = place[same], near[same]
    # one row for each benchmark text that holds the seed
    times = passages.first[near + 1] - passages.first[near]
    posting = np.repeat(passages.first[near] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(int(times.sum()))
    place = np.repeat(place, times)
    row, item, at = np.searchsorted(w.row, place, "right") - 1, passages.item[posting], passages.at[posting]
    order = np.lexsort((place, item, row))
    row, item, at, place = row[order], item[order], at[order], place[order]
    borders = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]), True]) if row.size else []
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        target = passages.words[item[a]]
        covered = np.zeros(target.size, bool)
        covered[(at[a:b, None] + np.arange(SEED)).ravel()] = True
        if covered.sum() < coverage * target.size:
            continue
        # only words of shared seeds can be in a tile; a gap is one word that matches nothing
        held = np.unique((place[a:b, None] + np.arange(SEED)).ravel())
        gap = np.flatnonzero(np.diff(held) > 1) + 1
        text, spot = np.insert(w.hashes[held], gap, np.uint64(0)), np.insert(held, gap, -1)
        tiles = greedy_tiles(text, target)
        matched = sum(n for *_, n in tiles)
        if matched >= coverage * target.size:
            r = int(row[a])
            spans = [{"word": int(spot[i] - w.row[r]), "item_word": j, "words": n} for i, j, n in tiles]
            found[r].append({"item_id": passages.ids[item[a]], "coverage": matched / target.size, "tiles": spans})
    return found


LEAKS = "array<struct<item_id:long,coverage:double,tiles:array<struct<word:int,item_word:int,words:int>>>>"


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the column ``leaks``: the benchmark texts that the whole
    text contains, each with the share of its words covered and the tiles.

    A-Z count as lower case. Null and empty texts contain nothing. Benchmark
    texts of fewer than SEED words are too short to tell and match nothing;
    repeated ones are each reported. The benchmark goes to the tasks in blocks
    of bounded size, one pass over ``docs`` for each. A column ``leaks`` in
    ``docs`` is replaced."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    docs = docs.drop("leaks")
    columns = docs.columns
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        passages = docs.sparkSession.sparkContext.broadcast(Passages([r.id for r in part], [r.text for r in part]))
        name = f"_leaks{block}"

        def search(batches: Iterator[pa.RecordBatch], passages=passages, name=name) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch, text):
                    found = pa.array(find_passages(rows.column(text), passages.value), kind)
                    yield pa.RecordBatch.from_arrays([*rows.columns, found], names=[*rows.schema.names, name])

        schema = docs.withColumn(name, F.lit(None).cast(LEAKS)).schema
        kind = pa.list_(
            pa.struct(
                [
                    ("item_id", pa.int64()),
                    ("coverage", pa.float64()),
                    ("tiles", pa.list_(pa.struct([("word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))),
                ]
            )
        )
        docs = docs.mapInArrow(search, schema)
    return docs.select(*columns, F.concat(*[f"_leaks{b}" for b in range(blocks)]).alias("leaks"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark text, with that text's id, the
    share of it that was found and the number of tiles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks")).select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"), "tiles")
