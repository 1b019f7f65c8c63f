"""Exact copies and hard negatives against brute force.  All rows are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import exact_copies, hard_negatives

DOCS = "doc_id long, text string, size string, kept string"


def texts():
    random.seed(8)
    long = " ".join(random.choices(["one", "two", "drei", "été"], k=30_000))
    rows = ["a  b", "a b", "a\n\tb", " a b", "A b", "", None, " ", " ", "é", "é", long, long.replace(" ", "\n"),
            long[:-1] + "x", "x" * 65_536, "x" * 65_537, "x" * 65_536] + ["copy"] * 50
    ids = random.sample(range(1000), len(rows))
    return [*zip(ids, rows, rows, rows), (ids[0], rows[0], "", ""), (ids[0], rows[0], "", ""), (None, "copy", "", ""),
            (None, "alone", "", ""), (None, "alone", "", "")]


def check_copies(docs):
    groups = defaultdict(list)
    for i, text, *_ in texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = defaultdict(list)
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[hashlib.sha256(text.encode()).hexdigest()].append((str(i), keep, len(ids)))
    got, kept = defaultdict(list), defaultdict(int)
    for row in exact_copies.find_copies(docs).collect():
        got[row.text_sha256].append((str(row.doc_id), row.keep_id, row.group_size))
        kept[row.text_sha256] += row.kept
        assert not row.kept or row.doc_id == row.keep_id
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    assert set(kept.values()) == {1}


def test_copies_equal_brute_force(spark):
    check_copies(spark.createDataFrame(texts(), DOCS))
    assert exact_copies.find_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_different_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    good, attempts = exact_copies.piece_hashes, []

    def poor_at_first(attempt):
        attempts.append(attempt)
        zeros = F.array(*[F.lit(0).cast("long")] * len(exact_copies.PRIMES))
        return good(attempt) if attempt else lambda piece, after: zeros

    monkeypatch.setattr(exact_copies, "piece_hashes", poor_at_first)
    check_copies(spark.createDataFrame(texts(), DOCS))
    assert attempts == [0, 1]


def test_hashes_of_pieces_add_up(spark):
    data = bytes(range(256)) * 3
    hashes = exact_copies.piece_hashes(0)
    rows = spark.createDataFrame([(data, 0), (data[:100], len(data) - 100), (data[100:], 0), (b"", 0)], "piece binary, after int")
    whole, first, second, empty = [r[0] for r in rows.select(hashes("piece", "after")).collect()]
    assert whole == [(a + b) % p for a, b, p in zip(first, second, exact_copies.PRIMES)] and empty == [0, 0, 0]


VECTORS = "vec_id long, embedding array<float>, label int, score string"


def vectors():
    """Vectors of three labels with ties, repeated rows and rows that can't take part."""
    random.seed(4)
    rows = [(i, [random.choice([-.5, -.1, 0., .3, .7]) for _ in range(40)], random.randrange(3), "") for i in range(400)]
    rows += [(i, rows[7][1], i % 3, "") for i in range(400, 440)] + rows[:3]
    rows += [(440, None, 1, ""), (441, [], 1, ""), (442, [float("nan")] * 40, 1, ""), (443, [None] * 40, 1, ""),
             (444, rows[0][1], None, ""), (None, rows[0][1], 1, ""), (445, [.7, .7], 1, ""), (500, rows[7][1], 77, "")]
    return rows


@pytest.mark.parametrize(("anchors", "tile"), [(16_384, 1024), (8, 50)])
def test_negatives_equal_brute_force(spark, monkeypatch, anchors, tile):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = {i: (np.floor(256 * np.float32([*v, *[0] * (40 - len(v))]).astype(float)).astype(int), label)
            for i, v, label, _ in vectors() if i is not None and v and None not in v and v[0] == v[0] and label is not None}
    expected = []
    for anchor in [i for i in rows if i % 20 == 0]:
        scores = sorted((-int(v @ rows[anchor][0]), i) for i, (v, _) in rows.items() if i != anchor)
        for score, positive in [s for s in scores if rows[s[1]][1] == rows[anchor][1]][:5]:
            near = [s for s in scores if rows[s[1]][1] != rows[anchor][1] and -80 * score <= -100 * s[0] <= -100 * score][:5]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(vectors(), VECTORS), F.col("vec_id") % 20 == 0)
    assert len(expected) > 300 and sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0


def test_products_by_strassen():
    random_numbers = np.random.default_rng(2)
    for shape in [(1, 1, 1), (70, 41, 97), (33, 130, 65)]:
        a, b = random_numbers.integers(-2**20, 2**20, shape[:2]), random_numbers.integers(-2**20, 2**20, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()
