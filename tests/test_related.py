"""Suggestions, related articles, cores and month ranges against plain Python."""

import random

import pytest
from linkgraph.operators import graph


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def article_table(spark, rows):
    return spark.createDataFrame([(*row, len(row[2])) for row in rows], "page_id long, page_title string, links array<string>, out_degree int")


@pytest.fixture(scope="module")
def web(spark):
    """Made up for the test: random links, one page that links to all, one that all link to, shared titles, self-links."""
    dice = random.Random(8)
    rows = [(i, f"T{i % 57}", sorted({f"T{dice.randrange(70)}" for _ in range(dice.randrange(9))} | ({"T0"} if i % 2 else set()))) for i in range(60)]
    return [*rows, (60, "all", [f"T{i}" for i in range(57)]), (61, None, ["T1", "all"]), (62, "alone", ["alone", "nowhere"])]


def test_values_of_a_round_are_not_broadcast(spark, web):
    edges = graph.DealtEdges(graph.article_graph(article_table(spark, web)), "src")
    plan = edges.join(spark.range(60).withColumnRenamed("id", "src"))._jdf.queryExecution().sparkPlan().toString()
    assert [line for line in plan.split("\n") if "Join" in line][0].count("ShuffledHashJoin") == 1
    edges.release()


def test_distances_keep_their_partitions(spark):
    """A chain of 30 articles takes as many rounds; the first has most links to it."""
    chain = [(i, f"t{i}", [f"t{i + 1}"]) for i in range(30)] + [(i, f"t{i}", ["t0"]) for i in range(40, 43)]
    hops = graph.hops_from_page(article_table(spark, chain))
    assert {r.page_id: r.hops for r in hops.collect()} == {i: i for i in range(30)}
    assert hops.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_core_numbers(spark, web):
    near = {i: set() for i, *_ in web}
    for i, _, links in web:
        for j, title, _ in web:
            if title in links and i != j:
                near[i].add(j)
                near[j].add(i)
    core, left = {}, {i: set(n) for i, n in near.items()}
    k = 0
    while left:
        low = [i for i, n in left.items() if len(n) <= k]
        k += not low
        for i in low:
            core[i] = k
            for j in left.pop(i):
                left[j].discard(i)
    got = {r.page_id: (r.neighbours, r.core) for r in graph.link_core(article_table(spark, web)).collect()}
    assert got == {i: (len(near[i]), core[i]) for i in near}
    assert graph.link_core(article_table(spark, web).where("false")).count() == 0


def test_rounds_do_not_move_edges(spark, web):
    """Only the joined values are shuffled; the edges come from where they were dealt to."""
    edges = graph.DealtEdges(graph.article_graph(article_table(spark, web)), "src")
    joined = edges.join(spark.range(60).withColumnRenamed("id", "src").hint("merge"))
    joined.count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("InMemoryTableScan")].split("\n")[-6:]
    assert "Join" in plan and not any("Exchange" in line for line in above)
    edges.release()
