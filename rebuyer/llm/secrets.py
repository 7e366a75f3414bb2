"""Spans of likely secrets in texts, by pattern and by randomness.

Three patterns find assignments, access keys and hexadecimal strings. Other
strings are judged by whether their characters could be drawn at random from
the alphabet of their encoding: by how evenly the alphabet is used, by runs in
its upper and lower half, and by the correlation of neighbours. Everything
runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
#: Kind, pattern, and what a match must fulfil. The order breaks ties.
PATTERNS = {
    "assign": (ASSIGN, lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 12),
    "access": (r"AKIA[A-Z0-9]{14,}", None),
    "hex": (r"[0-9a-f]{16,}", None),
}
KINDS = [*PATTERNS, "random"]

#: Strings that may be encoded secrets: shorter ones can't be told from names.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings from narrow to wide: all characters of a string of the encoding,
#: what random strings of this length nearly always hold, and the alphabet.
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", r"^(?=.*[a-fA-F])(?=.*[0-9])", DIGITS + "abcdef"),
    "base32": (r"^[A-Z2-7]+=*$", r"^(?=.*[A-Z])(?=.*[2-7])", UPPER + "234567"),
    "base36": (r"^([0-9a-z]+|[0-9A-Z]+)$", r"^(?=.*[a-zA-Z])(?=.*[0-9].*[0-9])", DIGITS + LOWER),
    "base62": (r"^[0-9A-Za-z]+$", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", DIGITS + UPPER + LOWER),
    "base64": (r"^[0-9A-Za-z+/]+=*$", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", UPPER + LOWER + DIGITS + "+/"),
    "base64url": (r"^[0-9A-Za-z_-]+=*$", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", UPPER + LOWER + DIGITS + "-_"),
}
#: Share of truly random strings among those dismissed as not random, at most.
FALSE_DISMISSALS = 0.01
#: Lower bounds of the length bands that are judged apart.
BANDS = (20, 32, 64, 128)


def match_spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and string of each leftmost match, in code
    points. What lies between the matches gives their places. They are added up
    in blocks of about the root of their number and then block by block, as an
    array is copied whenever it grows."""
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,found:string>>)")

    def span(start: Column, end: Column, found: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), found.alias("found"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span(start, end, pair["found"]))).alias("spans"))

    def join(so_far: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + so_far["at"], s["end"] + so_far["at"], s["found"]))
        return F.struct((so_far["at"] + block["at"]).alias("at"), F.concat(so_far["blocks"], F.array(moved)).alias("blocks"))

    def placed(pairs: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(1), F.size(pairs), step),
            lambda i: F.aggregate(F.slice(pairs, i, step), F.struct(F.lit(0).alias("at"), none.alias("spans")), add),
        )
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("blocks")), join, lambda done: F.flatten(done["blocks"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(  # in an array of one, so that the matches are found once
        F.array(found), lambda f: F.zip_with(f, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(f)), lambda f, b: F.struct(b.alias("between"), f.alias("found")))
    )
    return F.when(text.rlike(pattern), F.transform(pairs, placed)[0]).otherwise(none)


def upper_tail(z: str) -> Column:
    """The chance that a standard normal value exceeds column ``z``, within
    0.0002."""
    return 1 / (1 + F.exp(F.col(z) * 1.5976 + F.col(z) * F.col(z) * F.col(z) * 0.07056))


def with_randomness(strings: DataFrame) -> DataFrame:
    """The rows whose string ``found`` fits an encoding, with ``p``: how well it
    passes for random in the narrowest such encoding. That is the smallest
    p-value of the three tests, times three."""
    encoding = alphabet = F.lit(None).cast("string")
    for name, (pattern, holds, letters) in reversed(ENCODINGS.items()):
        fits = F.col("found").rlike(pattern)
        encoding = F.when(fits, F.when(F.col("found").rlike(holds), F.lit(name))).otherwise(encoding)
        alphabet = F.when(F.col("encoding") == name, letters).otherwise(alphabet)
    rows = strings.withColumn("encoding", encoding).where("encoding IS NOT NULL").withColumn("alphabet", alphabet)
    # encodings of one case are judged in the case of their alphabet
    letters = F.when(F.col("encoding").isin("hex", "base36"), F.lower("found")).otherwise(F.col("found"))
    rows = rows.withColumn("x", letters)
    rows = rows.withColumn("x", F.expr("transform(split(trim(TRAILING '=' FROM x), ''), c -> instr(alphabet, c) - 1.0D)"))
    rows = rows.withColumns({"n": F.size("x").cast("double"), "size": F.length("alphabet").cast("double")})
    rows = rows.withColumns(
        {
            "squares": F.expr("aggregate(array_distinct(x), 0D, (s, v) -> s + power(size(filter(x, y -> y = v)), 2))"),
            "turns": F.expr("size(filter(sequence(1, size(x) - 1), i -> (2 * x[i] < size) != (2 * x[i - 1] < size)))"),
            "product": F.expr("aggregate(sequence(1, size(x) - 1), 0D, (s, i) -> s + (x[i] - (size - 1) / 2) * (x[i - 1] - (size - 1) / 2))"),
        }
    )
    rows = rows.withColumns(
        {  # as standard normal values: the chi-squared value by its cube root
            "uneven": F.expr("(cbrt(greatest(0D, squares * size / n - n) / (size - 1)) - 1 + 2 / (9 * (size - 1))) / sqrt(2 / (9 * (size - 1)))"),
            "runs": F.expr("abs(turns - (n - 1) / 2) / sqrt((n - 1) / 4)"),
            "serial": F.expr("abs(product) / (sqrt(n - 1) * (size * size - 1) / 12)"),
        }
    )
    rows = rows.withColumns({z: F.expr(f"greatest(-8D, least(8D, {z}))") for z in ("uneven", "runs", "serial")})
    return rows.withColumn("p", F.least(F.lit(1.0), 3 * F.least(upper_tail("uneven"), 2 * upper_tail("runs"), 2 * upper_tail("serial"))))


def dismissal_levels(strings: DataFrame) -> dict[int, float]:
    """Per length band, the p-value below which strings are dismissed as not
    random (Benjamini and Hochberg's procedure over all strings of the band).
    Works on counts of p-values in steps of a tenth of a power of e."""
    step = F.floor(F.least(-F.log("p"), F.lit(60.0)) * 10)
    counts = strings.groupBy("band", step.alias("step")).agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    ranked = counts.withColumns({"all": F.sum("n").over(band), "below": F.sum("n").over(band.orderBy(F.desc("step")))})
    level = F.exp(-F.col("step") / 10)
    fits = ranked.where(level <= FALSE_DISMISSALS * F.col("below") / F.col("all"))
    return dict(fits.groupBy("band").agg(F.max(level)).collect())


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Per row of ``docs``: its id and ``secrets``, all spans found as an array
    of (start, kind, end), in code points with the end exclusive, sorted by
    start and then in the order of ``KINDS``.

    Null and empty texts have none. Repeated rows each get a row."""
    folder = folder or work_dir(docs.sparkSession, "secrets")
    body = F.coalesce(text, F.lit(""))
    found = {}
    for kind, (pattern, holds) in PATTERNS.items():
        spans = match_spans(body, pattern)
        found[f"_{kind}"] = F.filter(spans, lambda s: holds(s["found"])) if holds else spans
    found["_tested"] = match_spans(body, CANDIDATE)
    # written with a row number, so that the numbers stay the same from here on
    held = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id), *[c.alias(k) for k, c in found.items()])
    held = stage(held, folder, "spans")

    length = F.col("end") - F.col("start")
    band = F.greatest(*[F.when(length >= low, low).otherwise(0) for low in BANDS])
    strings = held.where(F.size("_tested") > 0).select("_row", F.inline("_tested")).withColumn("band", band)
    strings = stage(with_randomness(strings).select("_row", "start", "end", "band", "p"), folder, "strings")
    level = F.lit(0.0)
    for low, value in dismissal_levels(strings).items():
        level = F.when(F.col("band") == low, value).otherwise(level)
    random = strings.where(F.col("p") > level).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_random"))

    parts = []
    for order, kind in enumerate(KINDS):
        parts.append(
            F.transform(
                F.coalesce(f"_{kind}", F.array()),
                lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
            )
        )
    ordered = F.array_sort(F.concat(*parts))
    secrets = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return held.join(random, "_row", "left").select(doc_id, secrets.alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each pattern, a digest of
    their spans, and all spans."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count(k) for k in PATTERNS], F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans")
    )
