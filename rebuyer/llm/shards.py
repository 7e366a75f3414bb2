"""Shards of equal size by histogram sort.

Documents are ordered by a hash of their text, so equal texts stand together
and the order is otherwise random. The borders between shards are found by
counting: each round counts the exact bytes below a few candidate borders per
shard, on a narrow table, and closes in on the even split until it is within
the tolerance. Only then are the documents exchanged, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

#: Low bits of the order that tell equal texts apart, so that a very large
#: group of copies can be divided.
TIE_BITS = 23
#: Candidate borders per round and unsettled border.
PROBES = 15


def order_key(doc_id: str, text: str) -> Column:
    """The place of a document: by text, then by id."""
    ties = (1 << TIE_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~ties)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(ties)))


def count_below(sized: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact bytes and rows of ``sized`` (``place``, ``size``) below each of the
    sorted ``probes``. Tasks add up their own rows; the driver gets one row for
    each probe at most."""
    borders = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros((2, borders.size + 1), np.int64)
        for batch in batches:
            cell = np.searchsorted(borders, batch.column("place").to_numpy(), "right")
            np.add.at(size, cell, batch.column("size").to_numpy())
            rows += np.bincount(cell, minlength=rows.size)
        cells = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(size[cells]), pa.array(rows[cells])], names=["cell", "size", "rows"])

    found = sized.mapInArrow(count, "cell long, size long, rows long").groupBy("cell").agg(F.sum("size"), F.sum("rows"))
    total = np.zeros((borders.size + 1, 2), np.int64)
    for cell, size, rows in found.collect():
        total[cell] = size, rows
    return [tuple(map(int, x)) for x in np.cumsum(total, 0)[:-1]]


def even_borders(sized: DataFrame, parts: int, total: tuple[int, int], tolerance: float) -> list[tuple[int, int]]:
    """The ``parts`` - 1 borders that split the bytes evenly, each with the
    rows below it. A border is settled when it is off by no more than
    ``tolerance`` of a part, or when one document alone stands between the
    candidates around it."""
    known = {-(2**63): (0, 0), 2**63: total}
    targets = [total[0] * i / parts for i in range(1, parts)]
    while True:
        at = sorted(known)
        sizes = np.array([known[p][0] for p in at])
        chosen, probes = [], set()
        for target in targets:
            i = int(np.clip(np.searchsorted(sizes, target), 1, len(at) - 1))
            low, high = at[i - 1], at[i]
            best = low if target - sizes[i - 1] < sizes[i] - target else high
            chosen.append(best)
            if abs(known[best][0] - target) > tolerance * total[0] / parts and high - low > 1 and known[high][1] - known[low][1] > 1:
                step = [low + (high - low) * j // (PROBES + 1) for j in range(1, PROBES + 1)]
                if high - low > (PROBES + 1) << TIE_BITS:  # between texts, not within a group of copies
                    step = [p >> TIE_BITS << TIE_BITS for p in step]
                probes.update(p for p in step if low < p < high)
        if not probes:
            return [(p, known[p][1]) for p in chosen]
        probes = sorted(probes)
        known.update(zip(probes, count_below(sized, probes), strict=True))


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
    tolerance: float = 0.001,
    part_bytes: int = 64 << 20,
    folder: str | None = None,
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0
    without gaps). The shards are of nearly equal size: UTF-8 bytes of the text
    plus one for each document. Equal texts stand side by side and share a
    shard unless a border must divide them.

    A null text counts as empty. Repeated rows get slots of their own. An empty
    table stays empty. Columns named ``shard`` or ``slot`` are replaced."""
    folder = folder or work_dir(docs.sparkSession, "shards")
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    sized = stage(docs.select(order_key(doc_id, text).alias("place"), size.alias("size")), folder, "sizes")
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    each = max(1, -(-total[0] // (shards * part_bytes)))  # parts that one task numbers, per shard
    borders = even_borders(sized, shards * each, tuple(total), tolerance) if total[1] else []
    # a border at the very end lies beyond the largest key
    places = np.array([min(p, 2**63 - 1) for p, _ in borders], np.int64)
    below = np.array([0, *(n for _, n in borders)], np.int64)
    before = below - below[np.arange(below.size) // each * each]

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy(), "right").astype(np.int32))

    @F.pandas_udf("long")
    def first_slot(part: pd.Series) -> pd.Series:
        return pd.Series(before[part.to_numpy()])

    placed = docs.withColumn("_place", order_key(doc_id, text)).withColumn("_part", part_of("_place"))
    row = F.row_number().over(Window.partitionBy("_part").orderBy("_place", doc_id)).cast("long") - 1
    placed = placed.withColumn("_row", row)
    return placed.withColumns({"shard": F.floor(F.col("_part") / each).cast("int"), "slot": F.col("_row") + first_slot("_part")}).drop(
        "_place", "_part", "_row"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with size and checksum of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
