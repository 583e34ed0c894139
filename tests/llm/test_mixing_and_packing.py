"""Source mixture and packing, on rows made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm import mixture, packing


def test_every_source_stays_within_a_block_of_its_share(spark):
    sizes = {"a": 600, "b": 300, "c": 100}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id BIGINT, source STRING")
    weights = spark.createDataFrame([(s, float(n)) for s, n in sizes.items()], "source STRING, weight DOUBLE")
    out = mixture.mix_sources(docs, weights, block=4).collect()
    order = [r["source"] for r in sorted(out, key=lambda r: (r["mix_slot"], r["mix_place"]))]
    assert len(order) == 1000 and len({r["mix_slot"] for r in out}) == 500
    served = Counter()
    for place, source in enumerate(order, 1):
        served[source] += 1
        assert all(abs(served[s] - place * n / 1000) < 4 for s, n in sizes.items())


def test_shares_hold_over_long_schedules_with_odd_weights(spark):
    for weights in ([1 / 3, 1 / 7, 11 / 21], [20.0] + [2.0] * 20, [1.0, 2**0.5, 3**0.5, 0.0004]):
        share = np.array(weights) / sum(weights)
        sizes = [(str(i), int(30_000 * w) + 2) for i, w in enumerate(share)]
        given = spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "source STRING, weight DOUBLE")
        rows = mixture.run_slots(spark.createDataFrame(sizes, "_source STRING, runs BIGINT"), given).orderBy("mix_slot").collect()
        assert [r["mix_slot"] for r in rows] == list(range(sum(n for _, n in sizes)))
        turns = Counter()
        for r in rows:
            assert r["_run"] == turns[r["_source"]]
            turns[r["_source"]] += 1
        served = np.array([int(r["_source"]) for r in rows[:30_000]])
        counts = np.cumsum(served[:, None] == np.arange(len(weights)), axis=0)
        # Two runs are one block.
        assert np.abs(counts - np.arange(1, 30_001)[:, None] * share).max() < 2


def test_stretches_keep_exact_shares_and_a_bounded_number():
    rng = random.Random(5)
    for _ in range(60):
        weights = [rng.choice((1.0, 1e-3, 1e-6)) * rng.uniform(0.1, 9) for _ in range(rng.randint(1, 30))]
        runs = [rng.choice((1, 50, 4000, 3_000_000)) + rng.randint(0, 99) for _ in weights]
        done, slot, end = np.zeros(len(runs), int), 0, 0
        found = list(mixture.stretches(runs, weights))
        assert len(found) <= mixture.MOST_STRETCHES + 2 * len(runs)
        for first, sources, starts, quotas in found:
            assert first == slot and (starts == done[sources]).all() and (quotas > 0).all()
            if slot == end:
                # Shares hold until the first source's last run is due, and then count anew without it.
                since, base, active = slot, done.copy(), np.flatnonzero(done < runs)
                share = np.array(weights)[active] / np.array(weights)[active].sum()
                end += int(np.ceil(((np.array(runs) - done)[active] / share).min() - 1e-6))
            done[sources] += quotas
            slot += int(quotas.sum())
            assert np.abs((done - base)[active] - (slot - since) * share).max() < 1.001
        assert (done == runs).all()


def test_exhausted_sources_odd_weights_and_nulls(spark):
    rows = [(i, s, 0) for s, n in ((None, 5), ("big", 50), ("small", 3), ("unknown", 2)) for i in range(n)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id BIGINT, source STRING, mix_slot INT")
    weights = spark.createDataFrame([("big", 0.5), ("small", 0.5), (None, -1.0)], "source STRING, weight DOUBLE")
    out = mixture.mix_sources(docs, weights, block=1).collect()
    assert sorted(r["mix_slot"] for r in out) == list(range(61))
    assert mixture.mix_sources(docs.limit(0), weights).count() == 0


TEXTS = [None, "", " \n", "It's <|endoftext|> étude, ÉTÉ... a.b,c 12.5!?", "<|STARTOFTEXT|> don't.", "word, " * 3000, "Ünï " * 9000, "ﬁn İs 日本。", "#tag$$$ (x)."]


def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences_without_gaps(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, piece INT")
    out = packing.pack_documents(docs, file).collect()
    tokenizer, sequences = Tokenizer.from_file(file), {}
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for at in range(0, len(ids), 4096):
            expected[i, at // 4096] = (at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in out} == expected
    for r in sorted(out, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_ids_equal_the_whole_tokenizer_s_for_any_characters():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = packing.WordTokens(tokenizer)
    rng = random.Random(11)
    spans = [(32, 126), (32, 126), (0xA1, 0x24F), (0x300, 0x36F), (0x370, 0x5FF), (0x600, 0x1FFF), (0x2000, 0x2FFF), (0xF900, 0xFDFF), (0x1F300, 0x1F6FF)]
    texts = ["SON DAKİKA: İSTANBUL VALİLİĞİ, KARARI DEĞİŞTİRDİ."]
    for _ in range(20_000):
        own = [chr(rng.randint(*rng.choice(spans))) + rng.choice(["", "", "", ".", "!?", ", ", " "]) for _ in range(rng.randint(1, 12))]
        texts.append("".join(own))
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = [ids[:-1].tolist() for ids in words.encode(pa.array(texts))]
    assert [t for t, a, b in zip(texts, found, expected) if a != b] == []


def test_sequences_follow_the_mixture(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "ab"[i % 4 == 0], "word " * (900 if i % 4 else 300 + i % 50)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source STRING, weight DOUBLE")
    mixed = mixture.mix_sources(docs, weights, block=5)
    out = packing.pack_in_order(mixed, file, ["mix_slot", "mix_place"], stretch=40).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(2000))
    last = max(r["sequence_id"] for r in out)
    assert {r["sequence_id"] for r in out} == set(range(last + 1))
    filled = Counter()
    for r in sorted(out, key=lambda r: r["offset"]):
        assert filled[r["sequence_id"]] == r["offset"]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 4096
    for part in range(5):
        own = [r["doc_id"] % 4 == 0 for r in out if r["sequence_id"] * 5 // (last + 1) == part]
        assert 0.18 < sum(own) / len(own) < 0.32
    assert packing.pack_in_order(mixed.limit(0), file, ["mix_slot", "mix_place"], stretch=40).count() == 0


def test_a_smallest_document_gives_way_to_two_that_fit_better():
    # 6 leaves room for 3 (total 9); in its place 2 and 2 fill the bin.
    plan = packing.packing_plan({6: 1, 3: 1, 2: 2}, 10)
    lengths, ranks = np.array([6, 3, 2, 2]), np.array([0, 0, 0, 1])
    sequence, _ = packing.places(plan, lengths, ranks)
    assert sequence.tolist() == [0, 1, 0, 0]


def test_plans_place_every_document_once_and_fill_bins_well():
    rng = random.Random(2)
    for _ in range(20):
        lengths = Counter(rng.randint(1, 100) for _ in range(rng.randint(1, 3000)))
        plan = packing.packing_plan(dict(lengths), 100)
        length = np.repeat(list(lengths), list(lengths.values()))
        rank = np.concatenate([np.arange(n) for n in lengths.values()])
        sequence, offset = packing.places(plan, length, rank)
        filled = np.zeros((sequence.max() + 1, 101), dtype=int)
        for s, o, n in zip(sequence, offset, length):
            filled[s, o : o + n] += 1
        assert filled.max() == 1 and not filled[:, 100].any()
        assert len(filled) <= 1.1 * length.sum() / 100 + 2
