"""Exact and near duplicates against brute force, on rows made up for the tests."""

import random

import numpy as np
import xxhash

from quarry.llm import exact_duplicates, near_duplicates
from quarry.llm.components import connected_components

DOCS = "doc_id BIGINT, text STRING, _id STRING, kept INT"


def docs(spark, *texts):
    """Documents numbered from 1, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts, 1)], DOCS)


def index(spark, tmp_path):
    return exact_duplicates.open_index(spark, str(tmp_path / "index"))


def test_the_longest_then_first_of_equal_texts_stays(spark, tmp_path):
    out = exact_duplicates.deduplicate(docs(spark, "a b", "a  b", "ab", " a b", None, "", "\t\n", "A b"), index(spark, tmp_path))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in out.collect()} == {
        1: (2, 4, False), 2: (2, 4, True), 3: (2, 4, False), 4: (2, 4, False), 5: (7, 3, False), 6: (7, 3, False), 7: (7, 3, True), 8: (8, 1, True)}


def test_later_batches_lose_to_earlier_ones_and_reruns_change_nothing(spark, tmp_path):
    stored = index(spark, tmp_path)
    first = docs(spark, "one", "two")
    later = spark.createDataFrame([(8, "t w o", "", 0), (9, "new", "", 0)], DOCS)
    for _ in range(2):
        assert {r["doc_id"]: r["keep_id"] for r in exact_duplicates.deduplicate(first, stored).collect()} == {1: 1, 2: 2}
        assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_duplicates.deduplicate(later, stored).collect()} == {8: (2, False), 9: (9, True)}
    assert spark.table(stored).count() == 3


def test_an_index_opened_anew_knows_all_its_texts_whatever_is_asked_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "LEAST_BUCKETS", 3)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id BIGINT, text STRING")
    name = exact_duplicates.open_index(spark, str(tmp_path / "index"), rows=7_000_000)
    assert exact_duplicates._bucket_count(spark, name) == 5
    assert exact_duplicates.deduplicate(docs, name).where("kept").count() == 200
    # Another session knows the files only.
    spark.sql(f"DROP TABLE {name}")
    name = exact_duplicates.open_index(spark, str(tmp_path / "index"), rows=1)
    assert exact_duplicates._bucket_count(spark, name) == 5
    again = docs.selectExpr("doc_id + 1000 doc_id", "text")
    assert exact_duplicates.deduplicate(again, name).where("kept").count() == 0
    assert spark.table(name).count() == 200


def test_repeated_rows_and_null_ids_leave_one_row_with_all_columns(spark, tmp_path):
    again = docs(spark, "same", "other").unionByName(docs(spark, "same")).unionByName(spark.createDataFrame([(None, "lost id", "", 0)], DOCS))
    left = exact_duplicates.drop_duplicates(again, index(spark, tmp_path))
    assert left.columns == again.columns
    assert sorted(r["text"] for r in left.collect()) == ["lost id", "other", "same"]
    assert exact_duplicates.drop_duplicates(again.limit(0), index(spark, tmp_path)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one", "É two three four five", "x " * 30_000]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    table = docs(spark, *texts)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    out = near_duplicates.near_duplicate_groups(table)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in out.collect()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(texts)
    assert near_duplicates.near_duplicate_groups(table.limit(0)).count() == 0


def components(pairs, size):
    parent = list(range(size))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(int(a)), root(int(b))
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(size)]


def test_the_tree_finds_the_same_components_at_any_leaf_size():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 3), dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 40, 3000)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    expected = components(np.argwhere(np.triu(near, 1)), len(prints))
    for leaf in (16, 300, 5000):
        found = np.concatenate([np.empty((0, 2), int), *near_duplicates.tree_links(prints, 4, leaf)])
        assert components(found, len(prints)) == expected


def test_linked_fingerprints_always_share_a_shard():
    rng = random.Random(1)
    for points in (10, 10**9, 10**13):
        masks = near_duplicates._part_choices(points, 4)
        for _ in range(300):
            change = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(change & mask == 0 for mask in masks)


def test_components_of_chains_rings_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (52, 51), (50, 52), (60, 60), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT"))
    assert {r["node"]: r["component"] for r in found.collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50, 52: 50}
