"""The manifest against digests joined level by level."""

import hashlib

import pytest

from tableprep.llm.merkle_manifest import folded, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, size string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows):
    """(doc_id, leaf, siblings on the way up, subroot, root) of each row."""

    def climb(nodes):
        """The last node left, and for each first one its siblings."""
        beside, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            parents, held = [], []
            for at in range(0, len(nodes), 8):
                run = nodes[at : at + 8]
                for k, members in enumerate(groups[at : at + 8]):
                    for i in members:
                        beside[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
                parents.append(digest("".join(run)))
                held.append([i for members in groups[at : at + 8] for i in members])
            nodes, groups = parents, held
        return nodes[0], beside

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for doc, source, lang, n, text, *_ in rows:
        trees.setdefault((lang is not None, (lang or "").encode()), []).append((doc is not None, doc, digest("".join(map(field, (doc, source, lang, n, text))))))
    found = []
    for name in sorted(trees):
        leaves = sorted(trees[name])
        found.append((leaves, *climb([x[-1] for x in leaves])))
    root, upper = climb([top for _, top, _ in found])
    return [(x[1], x[2], side + up, top, root) for (leaves, top, sides), up in zip(found, upper) for x, side in zip(leaves, sides)]


def made_up_rows(count):
    rows = [(i * 7 % count, "s", "en" if i % 3 else f"l{i % 10}", i, f"Text é {i}", "x", None) for i in range(count)]
    return rows + [(count, None, None, None, None, None, None), (count + 1, "", "", 0, "", None, None), (None, "s", "en", 1, "-", None, None), (3, "s", "en", 1, "t" * 300_000, None, None)] + rows[:3]


@pytest.mark.parametrize("levels", [4, 1, 2])
def test_proofs_match_plain_trees(spark, levels):
    rows = made_up_rows(300)
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), keep=["tree"], levels=levels).collect()
    assert sorted(map(repr, ((r.doc_id, r.leaf, [tuple(s) for s in r.proof], r.subroot, r.root) for r in got))) == sorted(map(repr, plain(rows)))


def test_proofs_lead_to_the_root_and_expose_changes(spark):
    docs = spark.createDataFrame(made_up_rows(100), SCHEMA)
    got = manifest(docs).selectExpr(f"{folded('leaf')} = root as same", f"{folded('sha2(leaf, 256)')} = root as changed").distinct().collect()
    assert list(map(tuple, got)) == [(True, False)]


def test_single_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "en", 4, "Text", None, None)], SCHEMA)
    row = manifest(docs).first()
    assert row.leaf == row.subroot == row.root == digest("1:1" "1:s" "2:en" "1:4" "4:Text") and row.proof == []
    assert manifest(docs.limit(0)).count() == 0
