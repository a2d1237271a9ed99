"""Near-duplicate classes against all pairs of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from pawhouse.llm import order_minhash
from pawhouse.llm.components import connected_components
from pawhouse.llm.order_minhash import _all_pairs, keep_one, labelled_shingles, near_duplicates, similarity
from pawhouse.llm.scratch import Scratch
from pawhouse.llm.words import word_hashes
from tests.llm.helpers import ODD_TEXTS, words


def corpus():
    """Made-up texts in groups of edited copies, with one passage that many of them share."""
    r, texts, passage = random.Random(9), [], words(99, 40)
    for group in range(25):
        base = words(group, 80 + 10 * group)
        if group % 2:
            base = base[:30] + passage + base[30:]
        texts.append(base)
        for _ in range(group % 5):
            copy = list(base)
            for _ in range(r.randrange(0, 4)):
                copy[r.randrange(len(copy))] = "edited"
            texts.append(copy)
    return [" ".join(t) for t in texts]


def shingle_set(text):
    ws = (text or "").lower().split()
    return {tuple(ws[k:k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set()


def test_finds_all_similar_pairs_and_no_others(spark):
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, node string").repartition(4)
    classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    sets = [shingle_set(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        alike = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if alike >= 0.8:
            assert classes[a] == classes[b]
        elif alike < 0.4:
            assert classes[a] != classes[b]
    assert all(classes[c] == c <= k for k, c in classes.items())


def test_hundreds_of_edited_copies_are_one_class(spark):
    # Made-up copies: each is similar to the original, but few are to each other.
    r, original = random.Random(3), words(7, 200)
    texts = [" ".join(original)]
    for k in range(400):
        copy = list(original)
        first = r.randrange(10, 50)
        for at in range(first, first + 160, 40):
            copy[at] = f"edit{k}x{at}"
        texts.append(" ".join(copy))
    # Others share a long passage with them and are similar to none.
    texts += [" ".join(original[:100] + words(1000 + k, 100)) for k in range(200)]
    docs = spark.createDataFrame([(len(texts) - k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    assert len({classes[k] for k in range(201, len(texts) + 1)}) == 1
    assert all(classes[k] == k for k in range(1, 201))


def test_pairs_among_hundreds_that_share_a_long_passage(spark):
    # Made-up texts: all share a passage, and every two share most of the rest, so they alone are similar.
    passage, texts = words(5, 158), []
    for k in range(250):
        shared = words(2000 + k, 21)
        texts += [" ".join(passage + shared + words(5000 + 2 * k + twin, 21)) for twin in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    assert classes == {k: k - k % 2 for k in range(len(texts))}


def test_large_group_of_copies_leads_to_few_pairs(spark, monkeypatch):
    # Made-up copies: half are edited too much to be similar to the original; some of those share their edits.
    r, original, texts = random.Random(4), words(11, 200), []
    for k in range(560):
        copy, edits = list(original), 3 if k % 2 else r.randrange(6, 12)
        for at in r.sample(range(5, 195), edits):
            copy[at] = r.choice(["", f"edit{k}x{at}", f"edit{k}x{at} more"])
        texts.append(copy)
        if k % 14 == 0:
            texts.append([*copy[:100], "twin", *copy[101:]])
    # The same halves in another order: alike to each other only.
    texts += [[*original[100:], *original[:100 - k]] for k in range(12)]
    texts = [" ".join(original), *(" ".join(filter(None, t)) for t in texts)]
    compared, similar = [], order_minhash._similar
    monkeypatch.setattr(order_minhash, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}

    cut = [labelled_shingles(word_hashes(pa.array([t]))[0]) for t in texts]
    expected = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if expected[a] != expected[b] and similarity(cut[a], cut[b]) >= 0.8:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    assert classes == dict(enumerate(expected))
    assert 100 < len(set(expected)) < 300
    assert sum(compared) < 20 * len(texts)


def test_groups_of_copies_with_a_common_passage_take_few_passes(spark, monkeypatch):
    # Made-up copies: the passage brings all groups into the same buckets.
    passage, texts = words(21, 100), []
    for group in range(12):
        base = passage + words(3000 + group, 60)
        texts += [" ".join([*base[:5 + 12 * k], f"edit{group}x{k}", *base[6 + 12 * k:]]) for k in range(12)]
    written, write = [], Scratch.write
    monkeypatch.setattr(Scratch, "write", lambda self, frame: written.append(frame) or write(self, frame))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    assert classes == {k: k - k % 12 for k in range(len(texts))}
    assert len(written) <= 32


def test_buckets_of_one_class_are_finished_with_one_leader(spark, monkeypatch):
    # Made-up copies: most are similar to the original, the others keep half of it, so their buckets have several leaders.
    r, original = random.Random(5), words(31, 200)
    texts = [original]
    for k in range(300):
        copy = list(original)
        for at in r.sample(range(5, 195), 3 if k % 3 else 9):
            copy[at] = f"edit{k}x{at}"
        texts.append(copy)
    listed, differences = [], order_minhash._differences
    monkeypatch.setattr(order_minhash, "_differences", lambda led, *rest: listed.extend(led.collect()) or differences(led, *rest))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    assert all(classes[k] == 0 for k in range(len(texts)) if k % 3 != 1)
    assert 100 < len(listed) == len({r.node for r in listed})


def test_most_texts_without_a_partner_are_not_shuffled(spark, monkeypatch):
    # Made-up texts: two in a hundred are copies with one edit.
    texts = [words(k, 60) for k in range(200)]
    texts += [[*t[:30], "edited", *t[31:]] for t in texts[:2]]
    planned, write = [], Scratch.write
    monkeypatch.setattr(Scratch, "write", lambda self, frame: planned.append(frame._jdf.queryExecution().optimizedPlan().toString()) or write(self, frame))
    monkeypatch.setitem(order_minhash.EARLY_FILTER, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
        classes = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert classes == {**{k: k for k in range(200)}, 200: 0, 201: 1}
    assert any("might_contain" in plan for plan in planned)


def test_all_pairs_of_a_large_cell(spark):
    rows = [(1, k, k % 300, 10 + k % 2) for k in range(600)] + [(2, k, 0, 10) for k in range(5)]
    cells = spark.createDataFrame(rows, "cell long, node long, root long, shingles int")
    got = sorted(tuple(sorted(r)) for r in _all_pairs(cells, 0.95).collect())
    assert got == [(a, b) for a, b in combinations(range(600), 2) if (b - a) % 2 == 0 and b - a != 300]


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, "to " * 500, "b"]
    rows = [(k, t) for k, t in enumerate(texts)] + [(4, "a"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(spark, docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[k] == k for k in range(4))
    assert classes[5] == classes[4] == 4 and classes[len(texts) - 2] == ODD_TEXTS.index("to " * 500)
    kept = keep_one(spark, docs).collect()
    assert sorted(r.text for r in kept if r.text in ("a", "A", "b")) == ["a", "b"]
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_similarity_follows_order():
    ids = [labelled_shingles(word_hashes(pa.array([t]))[0]) for t in ("a b c d e f g h i j k l m n o p q r s t u v", "l m n o p q r s t u v a b c d e f g h i j k")]
    assert similarity(ids[0], ids[0]) == 1 and similarity(*ids) < 0.8
    assert len(np.unique(labelled_shingles(word_hashes(pa.array(["to " * 50]))[0]))) == 46


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "components")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}
