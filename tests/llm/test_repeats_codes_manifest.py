"""Repeated bytes, vector codes and dataset manifests against brute-force
versions, on small made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.manifest import prove_records, record_hash
from tarmac.llm.repeats import intervals, remove_repeats
from tarmac.llm.vector_codes import compress_vectors, nearest


def without_repeats(texts, length):
    """Bytes removed, runs of them, and what is left, comparing all strings."""
    data = [(text or "").encode() for text in texts]
    seen, again = set(), set()
    for own in data:
        for k in range(len(own) - length + 1):
            string = own[k : k + length]
            (again if string in seen else seen).add(string)
    out = []
    for own in data:
        gone = [any(own[k : k + length] in again for k in range(max(0, i - length + 1), min(i, len(own) - length) + 1)) for i in range(len(own))]
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(own), sum(gone), runs, bytes(b for b, g in zip(own, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def repeating():
    """Few letters, so that repeats of all lengths abound; copies, texts that
    repeat themselves, multi-byte characters, and texts shorter than a string."""
    rng = random.Random(3)
    shared = ["".join(rng.choices("abé", k=n)) for n in (60, 45, 39, 200)]
    texts = [None, "", "a", "ab" * 70, "x" * 45, shared[0], shared[0], shared[0][:41], "é" * 30]
    for _ in range(40):
        texts.append("".join(rng.choice([*shared, "".join(rng.choices("abcdefgé \n", k=rng.randrange(30)))]) for _ in range(4)))
    return texts


@pytest.mark.parametrize("largest_family", [1 << 14, 2])
def test_repeats(spark, repeating, largest_family):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(repeating)], "doc_id BIGINT, text STRING, n_bytes INT")
    rows = remove_repeats(docs, length=40, largest_family=largest_family).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in rows] == without_repeats(repeating, 40)


def test_repeats_with_nul_characters(spark):
    """A text that ends is not one that goes on with NUL characters (made up for
    this test), on either side of what the texts share."""
    rng = random.Random(11)
    texts = []
    for _ in range(20):
        shared = "".join(rng.choices("abcdefgh", k=50))
        texts += ["\0" * rng.randrange(4) + shared + "\0" * rng.randrange(4) + tail for tail in ("", "1", "2", "3", "4")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    rows = remove_repeats(docs, length=40).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in rows] == without_repeats(texts, 40)


def test_repeats_of_rows_that_share_an_id(spark):
    text = "".join(random.Random(5).choices("abcdef", k=100))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "z" + text[:50]), (2, text[::-1]), (None, None)], "doc_id BIGINT, text STRING")
    rows = remove_repeats(docs, length=40).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in rows) == [(0, 0, 0), (51, 50, 1), (100, 0, 0), (100, 100, 1), (100, 100, 1)]
    assert remove_repeats(docs.where("false")).count() == 0


def test_long_texts_are_read_in_segments(spark):
    """A text of over 200,000 bytes whose end stands in another one."""
    text = "".join(random.Random(7).choices("abcdefghij ", k=270_000))
    docs = spark.createDataFrame([(1, text), (2, "start " + text[-1000:]), (3, text[131_000:131_500])], "doc_id BIGINT, text STRING")
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()) == [(1, 1500, 2), (2, 1000, 1), (3, 500, 1)]


def test_intervals_of_a_sorted_table():
    words = ["a", "an", "and", "ant", "b", "ba"]
    common = [-1, *(len([1 for k in range(min(len(a), len(b))) if a[: k + 1] == b[: k + 1]]) for a, b in zip(words, words[1:]))]
    assert sorted(intervals(common)) == [(0, 0, 5), (1, 0, 3), (1, 4, 5), (2, 1, 3)]


VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, error STRING"


@pytest.mark.parametrize("kept", [300, 5])
def test_vector_codes(spark, kept):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=16) / 4).astype(np.float32).tolist(), None if i % 7 == 0 else i % 3, "mine") for i in range(kept)]
    rows[4] = (4, rows[3][1], 2, "mine")
    bad = [(-1, None, 1, ""), (-2, [], 1, ""), (-3, [0.5] * 15 + [None], 1, ""), (-4, [0.5] * 15 + [math.nan], 1, ""),
           (-5, [0.5] * 15 + [math.inf], 1, ""), (-6, [0.5] * 8, 1, "")]
    got, books = compress_vectors(spark.createDataFrame(rows + bad, VECTORS), parts=4, rounds=3)
    x = np.array([[math.floor(4096 * v) for v in vector] for _, vector, _, _ in rows]).reshape(kept, 4, 4)
    wanted = x[:16].transpose(1, 0, 2).copy()
    for _ in range(3):
        which = ((x[:, :, None] - wanted[None]) ** 2).sum(axis=3).argmin(axis=2)
        for part in range(4):
            for entry in set(which[:, part]):
                wanted[part, entry] = np.floor(x[which[:, part] == entry, part].mean(axis=0))
    assert (books == wanted).all()
    distances = ((x[:, :, None] - wanted[None]) ** 2).sum(axis=3)
    assert [(r.vec_id, r.codes, r.error) for r in got.orderBy("vec_id").collect()] == [
        (i, d.argmin(axis=1).tolist(), d.min(axis=1).sum()) for i, d in enumerate(distances)]


def test_no_vectors(spark):
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "")], VECTORS)).rows.count() == 0


def test_nearest_prefers_the_lower_of_equals():
    """Entries with equal sums, and equal distances on both sides."""
    book = np.array([[4, 0], [0, 4], [2, 2], [2, 2], [9, 9]])
    parts = np.array([[2, 2], [3, 3], [0, 0], [100, -100], [2, 0]])
    distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    which, best = nearest(parts, book)
    assert which.tolist() == distances.argmin(axis=1).tolist() and best.tolist() == distances.min(axis=1).tolist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of a list of hashes, and each one's siblings on the way up."""
    siblings, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in held[k]:
                    siblings[leaf].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        nodes, held = [sha("".join(nodes[k] for k in run)) for run in runs], [sum((held[k] for k in run), []) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("landing", [1, 3, 5])
def test_manifest(spark, landing):
    """Sources of 1 to 30 records, one of them NULL; every fifth record arrives damaged."""
    rows = [(source, 100 * n + i, f"{source} {i}") for n, source in ((30, "b"), (1, "a"), (9, None), (2, "é"), (4, "z")) for i in range(n)]
    hashes = [(source, key, sha(text), sha(text + "!" * (key % 5 == 0)), 1) for source, key, text in rows]
    got = {r.key: r for r in prove_records(spark.createDataFrame(hashes, "source STRING, key BIGINT, leaf STRING, received STRING, row INT"),
                                           "source", "key", "leaf", "received", landing).collect()}
    groups = {source: sorted(h for h in hashes if h[0] == source) for source in (None, "a", "b", "z", "é")}
    trees = [climb([h[2] for h in group]) for group in groups.values()]
    root, above = climb([subroot for subroot, _ in trees])
    assert len(got) == len(rows)
    for group, (subroot, siblings), up in zip(groups.values(), trees, above):
        for (_, key, leaf, received, _), own in zip(group, siblings):
            folded, proof = received, ""
            for left, right in own + up:
                folded, proof = sha("".join([*left, folded, *right])), proof + "".join(left + right)
            assert tuple(got[key]) == (key, leaf, subroot, root, sha(proof), folded, key % 5 != 0)


def test_manifests_of_little(spark):
    schema = "source STRING, key BIGINT, leaf STRING, received STRING"
    one = prove_records(spark.createDataFrame([(None, None, sha("a"), sha("a"))], schema), "source", "key", "leaf", "received").collect()
    assert [tuple(r) for r in one] == [(None, sha("a"), sha("a"), sha("a"), sha(""), sha("a"), True)]
    twice = prove_records(spark.createDataFrame([("s", 1, sha("b"), sha("b")), ("s", 1, sha("a"), sha("c"))], schema), "source", "key", "leaf", "received")
    root = sha("".join(sorted([sha("a"), sha("b")])))
    assert sorted((r.leaf == sha("a"), r.root == root, r.verified) for r in twice.collect()) == [(False, True, True), (True, True, False)]
    assert prove_records(spark.createDataFrame([], schema), "source", "key", "leaf", "received").count() == 0


def test_record_hash_keeps_values_apart(spark):
    row = spark.createDataFrame([("é", None, "", 12)], "a STRING, b STRING, c STRING, d INT").select(record_hash("a", "b", "c", F.col("d"))).first()
    assert row[0] == sha("2:é-0:2:12")
