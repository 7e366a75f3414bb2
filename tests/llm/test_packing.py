"""Word-wise encoding against the library, and packing by its laws. All texts
are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rebuyer.llm.packing import Index, fill_windows, pack_documents
from rebuyer.llm.wordcodes import WordCoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_coder_equals_the_library(vocabulary, texts):
    library, coder = Tokenizer.from_file(vocabulary), WordCoder(open(vocabulary, encoding="utf-8").read())
    draw = random.Random(2)
    parts = ["It's", "they'LL", "'", "''s", "don't", "é", "É", "é", "İ", "Σ", "ΑΣ", "ß", "»", ",", "(", "('s", "≠", " ", "　", "\x1c", "\x85", "\0", "3", "٣", "½", "日本", "😀", "a1b2", "...", "_", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", " ", "\n", "\t ", "word", "Łódź", "x" * 300]
    odd = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 12))) for _ in range(3000)]
    for some in (odd, [*texts, *parts], odd[::-1], [None], [""], []):
        ids, edges = coder.encode(pa.array(some, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in some]


def test_index_scores_like_bm25():
    draw = np.random.default_rng(1)
    docs = [draw.integers(0, 12, n).astype(np.uint32) for n in (9, 4, 15, 1)]
    rarity, mean = draw.random(12), np.mean([d.size for d in docs])
    for i, scores in enumerate(Index(docs, rarity).scores(j) for j in range(4)):
        for d, score in zip(docs, scores):
            times = {t: (d == t).sum() for t in set(docs[i].tolist())}
            assert score == pytest.approx(sum(rarity[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * d.size / mean)) for t, n in times.items()))


def test_windows_take_the_nearest():
    docs = [np.full(6, i % 3, np.uint32) for i in range(9)]
    found = list(fill_windows(docs, np.ones(3), 16))
    assert [sum(b - a for _, a, b in w) for w in found] == [16, 16, 16, 6]
    assert [d for d, *_ in found[0]] == [0, 3, 6]


def test_packing(spark, vocabulary, docs, clashing):
    library = Tokenizer.from_file(vocabulary)
    for table, window in ((docs, 2048), (clashing, 64), (docs.limit(0), 64)):
        pieces = pack_documents(table, vocabulary, window=window).collect()
        want = sorted((r.doc_id or -1, tuple([*library.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in table.collect())
        sequences, found = {}, {}
        for r in pieces:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert len(ids) == r.length > 0
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
            found.setdefault((r.doc_id or -1, r.doc_tokens), []).append((r.start, ids))
        for spans in sequences.values():
            spans.sort()
            assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
            total = sum(n for _, n in spans)
            assert total <= window and total & (total - 1) == 0, "no padding"
        got = []
        for (doc, size), parts in found.items():
            copies = sum(len(ids) for _, ids in parts) // size
            parts.sort()
            flat = [i for _, ids in parts for i in ids]
            got += [(doc, tuple(flat))] if copies == 1 else [w for w in want if w[0] == doc and len(w[1]) == size]
            assert copies == 1 or sorted(flat) == sorted(list(next(w[1] for w in want if w[0] == doc)) * copies)
        assert sorted(got) == want
