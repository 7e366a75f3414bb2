"""Text operators against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rebuyer.llm import bpe, components, language, near, ngrams, quality, rules, secrets, shards, tiling
from rebuyer.llm.trie import Level, pack_level

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_rule_measures(texts):
    found = rules.measure_texts(pa.array(texts))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        grams = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        times = Counter(grams)
        filled = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert {k: int(v[i]) for k, v in found.items()} == {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_lines": len(filled),
            "n_dup_lines": len(filled) - len(set(filled)),
            "n_repeat_words": len({j + k for j, g in enumerate(grams) if times[g] > 1 for k in range(3)}),
        }


def test_rule_ablation_counts_documents(docs):
    ledger = rules.rule_ledger(docs)
    masks = [r.failures for r in ledger.collect()]
    for row in rules.rule_ablation(ledger).collect():
        bit = 1 << list(rules.RULES).index(row.rule)
        assert row.failing == sum(bool(m & bit) for m in masks)
        assert row.failing_only_this == sum(m == bit for m in masks)
        assert row.kept_without == sum(not m & ~bit for m in masks)


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:  # pass the smallest id on along the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(sets))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))
    ]
    assert any(g != i for i, g in enumerate(group))


def test_components_of_a_chain_and_a_star(spark, scratch):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), scratch)
    assert dict(found.collect()) == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_shards_are_even_and_gapless(docs):
    found = shards.shard_documents(docs.unionByName(docs.where("doc_id < 3")), shards=3).toPandas()
    assert len(found) == docs.count() + 3
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_shards_divide_a_large_group_of_copies(spark):
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    size = F.octet_length("text") + 1
    sizes = [r[1] for r in shards.shard_documents(copies, shards=4).groupBy("shard").agg(F.sum(size)).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 0.01 * sum(sizes)


def test_secret_patterns(spark):
    # all of these are made up for the test
    texts = [
        'password = "abcdefghijkl" and token: short',
        "secret=token: abcdefghijklmnop",
        "é😀 AKIA" + "Z9" * 8 + " AKIASHORT",
        "x" + "0123456789abcdef" * 2 + "g deadbeef",
        "api_key=0123456789abcdef0123 Passwd:\x20'AAAAAAAAAAAAAAA'",
        None,
        "",
    ]
    patterns = {
        "assign": re.compile(secrets.ASSIGN[4:-1], re.I | re.A),
        "access": re.compile("AKIA[A-Z0-9]+"),
        "hex": re.compile("[0-9a-f]+"),
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    found = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        want = [
            (m.start(), kind, m.end())
            for kind, p in patterns.items()
            for m in p.finditer(texts[row.doc_id] or "")
            if len(m[2] if kind == "assign" else m[0]) >= least[kind]
        ]
        order = lambda s: (s[0], secrets.KINDS.index(s[1]))
        assert [tuple(s) for s in row.secrets if s.kind != "random"] == sorted(want, key=order)


def test_random_strings_are_told_from_patterned_ones(spark):
    draw = np.random.default_rng(3)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    drawn = ["".join(draw.choice(letters, 40)) for _ in range(50)]  # made up
    patterned = ["Ab1" * 14 + "x" * i for i in range(50)]
    rows = [(i, f"see {s} here") for i, s in enumerate(drawn + patterned)]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hit = {r.doc_id for r in found if any(s.kind == "random" for s in r.secrets)}
    assert len(hit & set(range(50))) >= 45 and not hit & set(range(50, 100))


def test_text_with_very_many_hashes(spark):
    draw = random.Random(8)
    made_up = [f"{draw.getrandbits(64):016x}" for _ in range(100_000)]
    began = time.monotonic()
    (row,) = secrets.secret_spans(spark.createDataFrame([(1, "é " + " ".join(made_up))], "doc_id long, text string")).selectExpr(
        "size(secrets) AS n", "secrets[0] AS first", "secrets[99999] AS last"
    ).collect()
    assert (row.n, tuple(row.first), tuple(row.last)) == (100_000, (2, "hex", 18), (2 + 99_999 * 17, "hex", 18 + 99_999 * 17))
    assert time.monotonic() - began < 60


def test_tiles_find_reordered_passages(spark):
    item = " ".join(f"w{i}" for i in range(30))
    half = item.split(" ")
    rows = [(0, "start " + item.upper() + " end"), (1, " ".join(half[15:] + ["x"] + half[:15])), (2, " ".join(half[:20])), (3, None), (4, "w1 w2")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "w1 w2")], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in tiling.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert [[(x.item_id, x.coverage, len(x.tiles)) for x in found[i]] for i in range(5)] == [[(7, 1.0, 1)], [(7, 1.0, 2)], [], [], []]


def test_encoding_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    coder = bpe.Encoder(open(path, encoding="utf-8").read())
    hard = ["<|endoftext|>a <|endoftext|> ", "  a   b \n\n c", "x\x00y \x00z", "it's we'll ' s", "²½ 12٣\x1c\x85", "aaaa" * 30]
    draw = random.Random(3)
    parts = [*hard, "It's", "'", "''s", " 's", "é", "İ", " ", "  ", "\n\n", "\n ", " \n", "\xa0", "»", ",", "('s", "　", "\0", "12", "½", "日本", "😀", "a1b2", "...", "word"]
    hard += ["".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(3000)]
    ids, edges = coder.encode(pa.array(hard))
    assert [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])] == [library.encode(t, add_special_tokens=False).ids for t in hard]
    for row in bpe.encode_texts(docs, path).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")


def test_long_word_takes_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = bpe.Encoder(open(path, encoding="utf-8").read())
    word = "".join(random.Random(1).choices("abcdefghiou", k=100_000))
    tracemalloc.start()
    ids, _ = coder.encode(pa.array([word]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert coder.decode(ids) == word and most < 50 << 20


@pytest.mark.parametrize("n,top", [(0, 1), (1, 5), (500, 600), (3000, 10**9)])
def test_trie_level_finds_its_keys(n, top):
    draw = np.random.default_rng(n)
    keys = np.unique(draw.integers(0, top, n))
    asked = np.r_[keys, draw.integers(0, top + 9, 1000)]
    place = {int(k): i for i, k in enumerate(keys)}
    level = Level(memoryview(pack_level(keys, np.zeros(keys.size), np.zeros(keys.size))))
    assert level.find(asked).tolist() == [place.get(int(k), -1) for k in asked]


def test_word_scores(docs, texts):
    tokens = [[*WORD.findall(lower(t)), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(counts.values())
    for row in ngrams.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))


def test_context_scores_use_every_ngram(spark):
    # made up: one word fills the table, and what follows "rare" stands there once
    rows = [(i, "the " * 40 + f"w{i}") for i in range(300)] + [(300, "rare words count"), (301, "Rare words count"), (302, "words rare count"), (303, None)]
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in rows}
    seen = Counter(tuple(own[j : j + n]) for i, own in tokens.items() if i != 301 for n in (1, 2, 3) for j in range(len(own) - n + 1))
    total, distinct = sum(n for g, n in seen.items() if len(g) == 1), sum(len(g) == 1 for g in seen)

    def probability(word, before):
        if not before:
            return (seen[(word,)] + 1) / (total + distinct + 1)
        prior = ngrams.PRIOR[len(before) - 1]
        return (seen[(*before, word)] + prior * probability(word, before[1:])) / (seen[before] + prior)

    found = {r.doc_id: r.score for r in ngrams.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 301).collect()}
    for i, own in tokens.items():
        assert found[i] == pytest.approx(sum(math.log10(probability(w, tuple(own[max(0, j - 2) : j]))) for j, w in enumerate(own)))


def test_held_out_languages_and_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert {i % 1 == 0 and zlib.crc32(str(i).encode()) % 3 for i in held.doc_id} == {1}
    assert (held.lang == held.lang_pred).mean() > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = quality.document_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert held.score[held.quality == 1].mean() > held.score[held.quality == 0].mean() + 0.3


def test_rare_languages_are_learned(spark):
    # made-up languages, each with words of its own
    rows = [(i, f"the house and the garden of number {i}", "common") for i in range(2000)]
    rows += [(i, f"zyx qwv jkq zyx vwq {i}", "rare") for i in range(2000, 2004)] + [(2004, "ööö üüü äää ööü", "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_languages(docs, F.lit(True), fit_rows=50).where("lang != lang_pred")
    assert found.count() == 0
