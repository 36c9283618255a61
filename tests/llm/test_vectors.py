"""Vector compression and exact search against plain restatements, on small made-up vectors."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import jobs, nearest, vector_codes, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, distance string, codes long"


def made_up_vectors():
    """Made-up vectors: clusters, many equal ones, unusable ones, a shorter one and ties."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(32)] for _ in range(4)]
    found = [[c + draw.gauss(0, 0.1) for c in draw.choice(centres)] for _ in range(240)]
    found += [[0.25] * 32] * 130 + [[0.0] * 32, [1.5, -2.0], [], [-0.001] * 32]
    return found + [None, [0.1] * 31 + [None], [math.nan] + [0.0] * 31, [math.inf] * 32]


@pytest.fixture(scope="module")
def rows():
    found = made_up_vectors()
    random.Random(4).shuffle(found)
    return [(7 * i, v, [None, 1, 2, 1][i % 4]) for i, v in enumerate(found)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", 0) for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def whole(rows):
    usable = {}
    for i, v, _ in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = np.array([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (32 - len(v)))
    return usable


def test_nearest_entry_by_slices(rows):
    draw = np.random.default_rng(5)
    for entries, spread in ((1, 10), (7, 2), (64, 40), (64, 3)):
        book = draw.integers(-spread, spread, (entries, 3))
        parts = np.concatenate([draw.integers(-spread, spread, (300, 3)), [[10**6, 0, -(10**6)]]])
        gaps = ((parts[:, None] - book[None]) ** 2).sum(2)
        best, distance = vector_codes.Slices(book).nearest(parts)
        assert (best == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def test_codes_and_codebooks(table, whole):
    ids = sorted(whole)
    parts = np.array([whole[i] for i in ids]).reshape(len(ids), 16, 2)
    books = parts[:64].transpose(1, 0, 2).copy()
    gaps = lambda k: ((parts[:, k, None] - books[k][None]) ** 2).sum(2)
    for _ in range(2):
        nearest_entry = [gaps(k).argmin(1) for k in range(16)]
        for k in range(16):
            for e in set(nearest_entry[k]):
                mine = parts[nearest_entry[k] == e, k]
                books[k, e] = mine.sum(0) // len(mine)
    found = vector_codes.fit(table)
    assert (found == books).all()
    got = {r.vec_id: (list(r.codes), r.error) for r in vector_codes.encode(table, found).collect()}
    assert got == {i: ([int(gaps(k)[n].argmin()) for k in range(16)], sum(int(gaps(k)[n].min()) for k in range(16))) for n, i in enumerate(ids)}
    codes = np.array([got[i][0] for i in ids])
    error = ((vector_codes.decode(codes, found) * vectors.SCALE - parts.reshape(len(ids), -1)) ** 2).sum(1)
    assert [got[i][1] for i in ids] == error.round().astype(int).tolist()


def test_errors_of_a_label_are_added_up(spark, table, scratch):
    table.write.parquet(f"{scratch}/embeddings.parquet")
    rows = jobs.compressed_vectors(spark, scratch).collect()
    books = vector_codes.fit(table)
    coded = {r.vec_id: r for r in vector_codes.encode(table, books).collect()}
    by_label = Counter()
    for r in coded.values():
        by_label[r.label] += r.error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert None in by_label and len(rows) == len(coded)
    for r in rows:
        mine = coded[r.vec_id]
        assert tuple(r) == (r.vec_id, bytes(mine.codes).hex(), mine.error, by_label[mine.label], digest)


@pytest.mark.parametrize("held", [nearest._HELD, 32 * 20])
def test_search_finds_the_best(table, whole, monkeypatch, held):
    """The same results with cells in one block and in many."""
    monkeypatch.setattr(nearest, "_HELD", held)
    expected = set()
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    got = nearest.search(table, F.col("vec_id") % 5 == 0, pivots=6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_repeated_rows_and_few_candidates(spark):
    few = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [0.5]), (None, [9.0])], "vec_id long, embedding array<float>")
    got = nearest.search(few, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 256 * 128), (1, 2, 2, 256 * 128)]


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1, "", "", 0)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert vector_codes.encode(table, vector_codes.fit(table)).isEmpty()
        assert nearest.search(table, F.lit(True)).isEmpty()
    blank = spark.createDataFrame([(1, [], None, "", "", 0)], SCHEMA)
    assert vector_codes.encode(blank, vector_codes.fit(blank)).first().error == 0
