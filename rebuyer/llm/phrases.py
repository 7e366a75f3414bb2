"""Collocations: phrases of two to four words that keep together.

A phrase scores high where its parts seldom stand apart. No phrase is more
frequent than what it begins with, so the counts of a beginning bound the score
of everything that grows from it. Phrases grow by a word with each pass over
the texts: the pass counts only what frequent phrases can grow to, and the last
one only what can still reach the scores that are settled by then.

Tasks count phrases by hash and combine them before they are shuffled. Which
phrases may grow is told to them by bit tables of a fixed size; a false hit in
one costs a count but changes no result, as counts are kept by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuyer.llm.words import Words, mix, slices, windows, words
from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\v\f\r")] = True
CLASSES = np.where(BREAKS, 0, 1).astype(np.uint8)
CLASSES[list(b" \t")] = 0

#: Phrases that a task holds before it passes them on.
HELD = 1 << 21
NAMED = 1 << 19
COUNTS = "lang string, size int, phrase string, key long, a long"


def _grams(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch, the hash of each word's language, and for each
    word how many more follow it in its piece of text, up to three."""
    w = words(batch.column("text"), lower=True, classes=CLASSES)
    langs = batch.column("lang").dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()]
    owner = w.owner
    piece = np.cumsum(BREAKS[w.data])[w.start]
    joined = np.zeros(w.start.size, np.int8)
    joined[:-1] = (owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1])
    follow = joined.copy()
    for _ in range(2):
        follow[:-1] = np.where(joined[:-1] == 1, np.minimum(follow[1:] + 1, 3), 0)
    return w, np.array(names, np.uint64)[langs.indices.to_numpy()][owner], follow


def _keys(w: Words, lang: np.ndarray, size: int) -> np.ndarray:
    return mix(windows(w, size) + mix(lang + np.uint64(size)))


def _frequent_keys(docs: DataFrame, sizes: tuple[int, ...], least: int, frequent: np.ndarray | None = None, growing: np.ndarray | None = None) -> DataFrame:
    """Hashes of the phrases of ``sizes`` words that occur ``least`` times. With
    a bit table ``frequent``, only phrases count of which both parts that lack
    one word are in it, and one of them in ``growing``, if that is given."""
    tables = docs.sparkSession.sparkContext.broadcast((frequent, growing))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, growing), held, size = tables.value, [], 0

        def counts() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "a"])

        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                w, lang, follow = _grams(part)
                for length in sizes:
                    may = follow >= length - 1
                    if frequent is not None:
                        shorter = _keys(w, lang, length - 1)
                        both = _hits(frequent, shorter)
                        may[:-1] &= both[1:] & both[:-1]
                        if growing is not None:
                            either = _hits(growing, shorter)
                            may[:-1] &= either[1:] | either[:-1]
                    held.append(_keys(w, lang, length)[may])
                    size += held[-1].size
                if size > HELD:
                    yield counts()
                    held, size = [], 0
        if size:
            yield counts()

    return docs.mapInArrow(count, "key long, a long").groupBy("key").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _bit_table(keys: DataFrame) -> np.ndarray:
    """2^26 bits, 8 MB, with those set that the hashes in ``key`` point to."""
    slot, bit = "shiftrightunsigned(key, 44)", "shiftleft(1L, cast(shiftrightunsigned(key, 38) & 63 AS int))"
    rows = keys.selectExpr(f"{slot} AS slot", f"{bit} AS bit").groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << 20, np.int64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _hits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (table[keys >> np.uint64(44)] >> ((keys >> np.uint64(38)) & np.uint64(63))) & np.uint64(1) == 1


class _Tally:
    """Counts of phrases, each named when it is first met."""

    def __init__(self) -> None:
        self.keys, self.counts, self.names = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

    def add(self, w: Words, lang: list[str], size: int, keys: np.ndarray, at: np.ndarray) -> None:
        """Count the phrases of ``size`` words from the words ``at`` on."""
        found, first, n = np.unique(keys[at], return_index=True, return_counts=True)
        place = np.searchsorted(self.keys, found)
        known = np.r_[self.keys, np.uint64(0)][place] == found
        known &= place < self.keys.size
        self.counts[place[known]] += n[known]
        new, start = place[~known], at[first[~known]]
        data, owner = w.data.tobytes(), np.searchsorted(w.row, start, "right") - 1
        names = np.empty(new.size, object)
        spans = zip(owner.tolist(), w.start[start].tolist(), w.end[start + size - 1].tolist())
        names[:] = [(lang[o], size, b" ".join(data[a:b].split())) for o, a, b in spans]
        self.keys = np.insert(self.keys, new, found[~known])
        self.counts = np.insert(self.counts, new, n[~known])
        self.names = np.insert(self.names, new, names)

    def batch(self) -> pa.RecordBatch:
        lang, size, phrase = zip(*self.names)
        columns = [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(self.keys.view(np.int64)), pa.array(self.counts)], names=["lang", "size", "phrase", "key", "a"])


def _counted(docs: DataFrame, sizes: tuple[int, ...], frequent: np.ndarray, least: int) -> DataFrame:
    """Exact counts of the phrases of ``sizes`` words that are in the bit table
    ``frequent`` and occur ``least`` times. A row of size 0 has the number of
    all words."""
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, total = _Tally(), {}
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                w, hashed, follow = _grams(part)
                lang = part.column("lang").to_pylist()
                for name, n in zip(lang, w.counts.tolist()):
                    total[name] = total.get(name, 0) + n
                for size in sizes:
                    keys = _keys(w, hashed, size)
                    tally.add(w, lang, size, keys, np.flatnonzero(_hits(table.value, keys) & (follow >= size - 1)))
                if tally.keys.size > NAMED:
                    yield tally.batch()
                    tally = _Tally()
        if tally.keys.size:
            yield tally.batch()
        if total:
            names, n = zip(*total.items())
            yield pa.RecordBatch.from_pydict({"lang": names, "size": pa.array([0] * len(n), pa.int32()), "phrase": [""] * len(n), "key": [0] * len(n), "a": n})

    found = docs.mapInArrow(count, COUNTS).groupBy("lang", "size", "phrase").agg(F.first("key").alias("key"), F.sum("a").alias("a"))
    return found.where((F.col("size") == 0) | (F.col("a") >= least))


def _ratio(a: str, both: str) -> str:
    """SQL for floor(2000000 * a / both), exact for every count."""
    return f"(CAST(2000000 AS DECIMAL(7, 0)) * CAST({a} AS DECIMAL(20, 0))) div CAST({both} AS DECIMAL(20, 0))"


def _surviving(counts: DataFrame, longest: int, within: int) -> DataFrame:
    """Score and best cut of each phrase of 2 to ``longest`` words that no
    longer one contains nearly as often."""
    phrases = counts.where("size > 1")
    # a much longer phrase is no more frequent than one that is a word longer
    parts = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    longer = phrases.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    left = phrases.where(f"size <= {longest}").join(longer, ["lang", "phrase"], "left").where(f"most IS NULL OR 100 * most < {within} * a")

    cuts = left.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - size)")})
    part = counts.where("size > 0")
    cuts = cuts.join(part.selectExpr("lang", "phrase AS head", "a AS l"), ["lang", "head"])
    cuts = cuts.join(part.selectExpr("lang", "phrase AS tail", "a AS r"), ["lang", "tail"])
    cut = F.expr(f"min(struct({_ratio('a', 'l + r')} AS score, k, l, r))")
    return cuts.groupBy("lang", "phrase", "a").agg(cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their ``rank``. Shares
    of a language are ranked first, so no task gets all of its phrases."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.expr("pmod(xxhash64(phrase), 16)")).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(share)).where(f"rank <= {top}")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(f"rank <= {top}")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, within: int = 80, folder: str | None = None) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``lang``, ``text``;
    other columns are ignored).

    A phrase is 2 to 4 words in a row that occur ``least`` times, ``a``. Words
    end at spaces and tabs, and no phrase goes over ``.,;:!?`` or the end of a
    line; A-Z count as a-z. Cut in two, the parts occur ``l`` and ``r`` times,
    and the score is floor(2000000 * a / (l + r)) at the cut where that is
    lowest, the first of such. A phrase is left out if a longer one that
    contains it occurs at least ``within`` percent as often. ``n`` is the number
    of all words of the language. ``rank`` orders by score and ``a``, highest
    first, then by phrase.

    A null language is ``und``; null and empty texts have no words, repeated
    rows count again, and a table without words has no phrases."""
    folder = folder or work_dir(docs.sparkSession, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = _bit_table(_frequent_keys(docs, (1, 2), least))
    short |= _bit_table(_frequent_keys(docs, (3,), least, short))
    counts = stage(_counted(docs, (1, 2, 3), short, least), folder, "short")

    # scores that are settled: of pairs, as all phrases of three words are known
    settled = _best(_surviving(counts, 2, within), top).where(f"rank = {top}").selectExpr("lang", "score AS least_score")
    three = counts.where("size = 3").withColumn("head", F.expr("substring_index(phrase, ' ', 1)"))
    three = three.join(counts.where("size = 1").selectExpr("lang", "phrase AS head", "a AS l"), ["lang", "head"]).join(settled, "lang", "left")
    three = stage(three.selectExpr("key", f"least_score IS NULL OR {_ratio('a', 'l + a')} >= least_score AS grows"), folder, "growing")
    growing = _bit_table(three.where("grows"))
    if growing.any():
        four = _bit_table(_frequent_keys(docs, (4,), least, _bit_table(three), growing))
        counts = counts.unionByName(stage(_counted(docs, (4,), four, least).where("size = 4"), folder, "long"))

    totals = counts.where("size = 0").selectExpr("lang", "a AS n")
    return _best(_surviving(counts, 4, within), top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
