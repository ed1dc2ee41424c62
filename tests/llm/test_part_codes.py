"""Vector codes against a plain restatement with one distance at a time."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import types as T

from tsumiki.llm.part_codes import codebooks_digest, compress, nearest_entries, with_label_error

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                       T.StructField("label", T.IntegerType()), T.StructField("code", T.StringType())])


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks of {key: vector}, worked out vector by vector."""
    scaled = {k: [int(np.floor(256 * float(x))) for x in v] for k, v in sorted(rows.items())}
    width = len(next(iter(scaled.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in scaled.items()}
    books = [[cut[k][p] for k in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    found = {k: [nearest(part, book) for part, book in zip(v, books)] for k, v in cut.items()}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("parts,width", [(16, 4), (2, 1), (1, 3)])
def test_codes_match_one_distance_at_a_time(spark, parts, width):
    r = np.random.default_rng(parts)
    # coarse steps, so that parts repeat and distances tie
    rows = {int(i): (r.integers(-6, 7, parts * width) / 16 + 0.001).astype(np.float32).tolist() for i in r.permutation(300)}
    data = [(k, v, k % 3 if k % 7 else None, "clash") for k, v in rows.items()]
    out = compress(spark.createDataFrame(data, SCHEMA).repartition(5), parts=parts, entries=20)
    expected, books = _plain(rows, parts, 20, 2)
    got = with_label_error(out.vectors).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected and len(got) == 300
    assert out.codebooks.tolist() == books
    for row in got:
        assert row["label_error"] == sum(expected[k][1] for k, _, label, _ in data if label == row["label"])


def test_unusable_and_repeated_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [1.0, None], 1), (3, [nan, 0.0], 1), (4, [0.0, -inf], 1), (5, [0.5, 0.5], 1), (5, [0.5, 0.5], 1),
            (6, [0.25, -0.001], None), (None, [9.0, 9.0], None), (7, [1.0, 2.0, 3.0, 4.0], 2), (8, [], 2), (9, [1e30, 0.0], 2)]
    out = compress(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), parts=2, rounds=0)
    got = sorted((r["vec_id"] or 0, r["code"], r["error"], r["label_error"]) for r in with_label_error(out.vectors).collect())
    unfit = [(i, None, None, None) for i in (7, 8, 9)]
    assert got == [(0, "0202", 0, 0), (5, "0000", 0, 0), (5, "0000", 0, 0), (6, "0101", 0, 0), *unfit]
    assert out.codebooks.tolist() == [[[128], [64], [2304]], [[128], [-1], [2304]]]


def test_no_vectors_and_unfit_lengths(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).vectors.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, "")], SCHEMA), parts=2)


def test_deep_tries_in_runs_of_siblings(monkeypatch):
    monkeypatch.setattr("tsumiki.llm.part_codes.SIBLINGS", 3)
    r = np.random.default_rng(5)
    parts, entries = np.unique(r.integers(0, 4, (400, 5)), axis=0), r.integers(0, 4, (9, 5))
    best, distance = nearest_entries(parts, entries)
    squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (best == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_digest_names_components_in_order():
    assert codebooks_digest(np.arange(4).reshape(2, 1, 2)) == hashlib.sha256(b"0,1,2,3").hexdigest()
