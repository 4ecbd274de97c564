"""Neighbour search against the exact answer."""

import numpy as np
import pytest

from tableprep.llm import neighbours as module
from tableprep.llm.neighbours import nearest_vectors, neighbours


def exact(ids, vectors, k=20):
    for q in np.flatnonzero(ids % 20 == 0):
        score = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
        yield from ((int(ids[q]), rank + 1, int(ids[i]), float(score[i])) for rank, i in enumerate(order))


def test_recall_on_embeddings(spark, data_dir, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 700)
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").collect()
    want = {(q, i): s for q, _, i, s in exact(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64))}
    got = {(r.query_id, r.vec_id): r.score for r in nearest_vectors(spark, f"{data_dir}/sf0.1").collect()}
    assert len(got) == len(want) and len(got.keys() & want.keys()) >= 0.9 * len(want)
    assert all(abs(got[x] - want[x]) < 1e-12 for x in got.keys() & want.keys())


@pytest.mark.parametrize("spread", ["one long", "all differ"])
def test_recall_on_vectors_of_different_length(spark, data_dir, spread):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    factor = np.random.default_rng(1).lognormal(0, 0.3, len(ids)) if spread == "all differ" else np.where(np.arange(len(ids)) == 7, 100, 1)
    vectors *= factor[:, None]
    table = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "vec_id long, embedding array<double>")
    want = {(q, i) for q, _, i, _ in exact(ids, vectors)}
    got = {(r.query_id, r.vec_id) for r in neighbours(table, table.where("vec_id % 20 = 0")).collect()}
    print("recall", len(got & want) / len(want))
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_odd_vectors_and_ties(spark):
    same = [3.0, 4.0]
    rows = [(i, same) for i in (5, 3, 9, 0, 7)] + [(11, None), (12, [0.0, 0.0]), (13, [float("nan"), 1.0]), (14, [1.0, None]), (15, [1.0]), (None, same), (20, [0.3, 0.4])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, rank string")
    got = neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, i + 1, v) for i, v in enumerate((3, 5, 7, 9))] + [(20, i + 1, v) for i, v in enumerate((0, 3, 5, 7))]
    assert neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
