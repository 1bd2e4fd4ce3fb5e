import random

from stockroom.llm.components import _with_smallest, connected_components


def test_hubs_chains_and_repeated_links(spark):
    rng = random.Random(1)
    hub = [(5, n) for n in range(1000, 6000)]
    chain = [(n, n + 1) for n in range(100, 160)]
    pairs = [(rng.randrange(10_000, 10_400), rng.randrange(10_000, 10_400)) for _ in range(150)]
    edges = hub + chain + pairs + chain[:9] + [(8, 8)]
    group = {n: n for edge in edges if edge[0] != edge[1] for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(group) and dict(map(tuple, found)) == group


def test_rounds_leave_no_broadcasts_in_the_driver(spark, capsys):
    _with_smallest(spark.range(60).selectExpr("id % 3 AS a", "id AS b")).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
