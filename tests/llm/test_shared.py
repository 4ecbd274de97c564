"""Connected components and the bitmap before a join, against plain versions."""

import random

import pytest

from tableprep.llm import shared
from tableprep.llm.shared import components, loaded
from tableprep.operators.rows import maybe_among


@pytest.mark.parametrize("task_links", [1 << 18, 7])
def test_components_match_a_plain_search(spark, monkeypatch, task_links):
    monkeypatch.setattr(shared, "TASK_LINKS", task_links)
    rng = random.Random(3)
    path = rng.sample(range(1000, 1040), 40)
    links = [*zip(path, path[1:]), *((5, i) for i in range(6, 30)), (-4, -9), (-9, -4), (-4, -9), (2, 2)]
    rng.shuffle(links)
    least = {n: n for pair in links for n in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    del least[2]  # linked with nothing but itself
    got = components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_the_bitmap_keeps_every_key(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in [*range(-3000, 3000), None]], "id int, text string")
    keys = spark.createDataFrame([(i,) for i in [*range(-3000, 3000, 40), None]], "key long")
    got = [r.id for r in maybe_among(rows, "id", keys, "key").collect()]
    assert {*range(-3000, 3000, 40), None} <= set(got)
    assert len(got) < 200
    assert maybe_among(rows, "id", keys.limit(0), "key").collect() == []


def test_many_nodes_are_not_broadcast(spark):
    rows = spark.range(10_000_000).withColumnRenamed("id", "node")

    def plan(pairs):
        links = spark.range(pairs).selectExpr("2 * id as a", "2 * id + 1 as b")
        return rows.join(components(links), "node")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(100)
    assert "BroadcastHashJoin" not in plan(100_000)


def test_a_worker_keeps_one_table_at_a_time():
    alive = set()

    class Table:
        def __init__(self, name):
            assert not alive  # the last one is gone before the next is built
            self.name = name
            alive.add(name)

        def __del__(self):
            alive.discard(self.name)

    assert loaded(Table, "letters") is loaded(Table, "letters")
    assert loaded(Table, "pieces").name == "pieces"
    assert alive == {"pieces"}
