"""Aligned tokenizers, compared with a plain reading of every text by both whole tokenizers."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from quarry.llm import token_alignment as alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Fragments made up for the test: spaces of all kinds, special tokens as plain text, and characters that models change.
PARTS = [" ", "  ", "\n", "\t", "\r", "　", " ", "a", "b ", "the", "'s", "İ", "é", "é", "日本", "▁", "<s>", "<|endoftext|>", "\0", "…", "12", "👍🏽", "ﬁ", "​", ";\r\n", " }", "--"]


@pytest.fixture(scope="module")
def sides():
    with open(FIRST, "rb") as first, open(SECOND, "rb") as second:
        return alignment.ByteTokens(first.read()), alignment.PieceTokens(second.read())


def groups(sides, text):
    """Token ids of both sides between the bytes where both end a token, or None."""
    if not text:
        return None
    first, second = sides
    ids = [first.tokenizer.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)]
    spelt = [[side.spelling[n] for n in own] for side, own in zip(sides, ids)]
    if any(b"".join(own) != (" " + text).encode() for own in spelt):
        return None
    ends = [list(accumulate(map(len, own))) for own in spelt]
    shared = sorted(set(ends[0]) & set(ends[1]))
    found = [([], []) for _ in shared]
    for side in (0, 1):
        for n, end in zip(ids[side], ends[side]):
            found[bisect_left(shared, end)][side].append(n)
    return found


def plain(sides, texts):
    """What every text should have, and the documents of every pair."""
    rows, documents = [], Counter()
    for text in texts:
        found = groups(sides, text) or []
        links = Counter()
        for a, b in found:
            for x, n in Counter(a).items():
                for y, m in Counter(b).items():
                    links[x, y] += n * m
        documents.update(links.keys())
        rows.append((found, links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = []
    for found, links in rows:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.append((
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), links.total(),
            sum(n for pair, n in links.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    return expected, documents


def test_alignments_equal_those_of_whole_texts(spark, sides):
    rng = random.Random(5)
    texts = [None, "", " ", "a ", "a  ", " a", "ab" * 900, "日本語" * 700]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 127), rng.randint(128, 0x24F), rng.randint(0x370, 0x2FFF), rng.randint(0x1F300, 0x1F9FF)])) for _ in range(15)) for _ in range(500)]
    texts += texts[:40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, n_a STRING").repartition(3)
    found, pairs = alignment.align_tokenizers(docs, FIRST, SECOND)
    expected, documents = plain(sides, texts)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()} == dict(enumerate(expected))
    assert {(r["a"], r["b"]): r["documents"] for r in pairs.collect()} == documents


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    found, pairs = alignment.align_tokenizers(docs, FIRST, SECOND)
    assert found.count() == pairs.count() == 0


def test_a_group_without_shared_ends_is_counted_by_distinct_tokens():
    # Two sides of one long group: 300 tokens of two kinds against 200 of one.
    a, b = (object.__new__(alignment._Tokens) for _ in range(2))
    a.ids, b.ids = np.array([1, 2] * 150), np.array([7] * 200)
    a.groups, b.groups = np.zeros(300, dtype=int), np.zeros(200, dtype=int)
    _, pair, times = alignment._links(a, b, np.array([300]), np.array([200]))
    assert dict(zip(pair.tolist(), times.tolist())) == {1 << 16 | 7: 30_000, 2 << 16 | 7: 30_000}


def test_runs_merge_block_by_block(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_ROWS", 7)
    rng, runs, total = np.random.default_rng(3), [], Counter()
    for size in (1, 40, 100, 0, 63):
        pair = np.unique(rng.integers(0, 150, size)).astype(np.uint32)
        documents = rng.integers(1, 9, len(pair))
        total.update(dict(zip(pair.tolist(), documents.tolist())))
        runs.append(alignment.packed(pair=pair, documents=documents))
    merged = list(alignment.merged_counts(runs))
    assert len(merged) > 10
    pair, documents = (np.concatenate(c).tolist() for c in zip(*merged))
    assert pair == sorted(total) and dict(zip(pair, documents)) == total
