"""Collocations against a plain count of every phrase. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rebuyer.llm.phrases import collocations


def plain(rows, least, top, within):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {}
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in often.items():
        longer = [b for (other, q), b in often.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if not any(100 * b >= within * a for b in longer):
            cuts = [(2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {
        (lang, rank): (p.decode(), -a, left, right, total[lang], -score)
        for lang, all_ in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(all_)[:top], 1)
    }


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, top):
    draw = random.Random(6)
    words = ["the", "Of", "new", "york", "city", "é", "a|b", "x", "hall"]
    rows = []
    for i in range(400):
        text = "".join(draw.choice(words[: 4 + i % 6]) + draw.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(draw.randint(0, 30)))
        rows.append((draw.choice(["en", "de", "und", None]), text + draw.choice(["", "new york city hall", "one fixed passage of words"])))
    rows += [("en", None), (None, ""), ("fr", "never often"), *rows[:3]]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'taken' AS a", "'taken' AS key")
    found = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, least=5, top=top).collect()}
    assert found == plain(rows, 5, top, 80)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")).count() == 0
