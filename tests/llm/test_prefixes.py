"""The trie of conversations against a plain one. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from rebuyer.llm.prefixes import find_close, prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(rows, extra=()):
    """Every beginning of every conversation, by brute force."""
    said = {c: [] for c in extra}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    saved = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    out = {}
    for p, m in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in below)]
        ends = ",".join(str(c) for c in sorted(m) if len(said[c]) == len(p))
        out[min(m), len(p)] = (min(members[p[:-1]]) if p else None, len(m), len(children), len(leaves), sum(saved[q] for q in below), hashlib.sha256(ends.encode()).hexdigest())
    return out


def result(tree):
    rows = tree.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def talks(seed: int, convs: int, longest: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(c, t, draw.choice(["user", "assistant"]) if t % 5 == 4 else "user", draw.choice(["a", "bé", ""])) for c in range(convs) for t in range(draw.randint(1, longest))]


def test_find_close():
    draw = random.Random(4)
    for size in (1, 3, 40, 700, 5000):
        bits, now = [], 0
        while len(bits) < 2 * size:
            left = 2 * size - len(bits)
            up = now == 0 or (now < left and draw.random() < 0.55)
            bits.append(up)
            now += 1 if up else -1
        stack, close = [], {}
        for i, up in enumerate(bits):
            if up:
                stack.append(i)
            else:
                close[stack.pop()] = i
        assert find_close(np.array(bits)).tolist() == [close[i] for i in sorted(close)]


@pytest.mark.parametrize("span", [4096, 2])
def test_prefix_tree(spark, span):
    odd = [(None, 0, "user", "lost"), (50, None, None, None), (50, None, "user", "x"), (50, 3, "user", "x"), (50, 3, "user", "x"), (51, 1, "", "")]
    rows = talks(1, 40, 7) + odd
    more = spark.createDataFrame([(70,), (71,), (3,), (None,)], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'taken' AS depth", "'taken' AS a")
    assert result(prefix_tree(turns, more, span=span)) == plain_tree(rows, (70, 71))


def test_long_conversation_is_cut(spark):
    rows = [(c, t, "user", str(t) if t < 30 + c else f"{c} {t}") for c in range(4) for t in range(60)] + talks(2, 5, 3)
    rows = [(c + 10 * (i >= 240), *rest) for i, (c, *rest) in enumerate(rows)]
    assert result(prefix_tree(spark.createDataFrame(rows, TURNS), span=3)) == plain_tree(rows)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
    only = spark.createDataFrame([(5,)], "conv_id long")
    assert result(prefix_tree(spark.createDataFrame([], TURNS), only)) == plain_tree([], (5,))
