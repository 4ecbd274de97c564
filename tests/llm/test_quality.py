"""Quality scores against labels that training never sees."""

import numpy as np

from tableprep.llm.quality import accuracies, document_quality, learn, scored


def test_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality as truth")
    rows = document_quality(spark, root).join(labels, "doc_id").collect()
    good = np.array([r.truth for r in rows]) == 1
    score = np.array([r.quality for r in rows])
    rank = score.argsort().argsort()
    auc = (rank[good].sum() - good.sum() * (good.sum() - 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.97 and (score[good] >= 0.5).mean() > 0.98 and (score[~good] < 0.5).mean() > 0.8


def test_votes_reveal_accuracy():
    rng = np.random.default_rng(4)
    truth = rng.random(20000) < 0.7
    votes = np.column_stack([np.where(rng.random(20000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.8, 0.6)])
    patterns, where, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = accuracies(patterns, n.astype(float))[where.ravel()]
    assert abs(good.mean() - 0.7) < 0.03 and ((good > 0.5) == truth).mean() > 0.94


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (1, "", 2.0), (None, "A fine text.", None), (3, "word " * 40000, 0.0)], "doc_id long, text string, quality double")
    got = scored(docs, learn(docs)).collect()
    assert [r.quality for r in got[:2]] == [0, 0] and all(0 <= r.quality <= 1 for r in got)
    assert scored(docs.limit(0), learn(docs.limit(0))).count() == 0
