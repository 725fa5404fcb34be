"""Iterative graph jobs and estimates against brute-force computations.

The brute force runs in plain Python over the resolved edge list stated in
SQL, independently of the Spark code path.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from tables_support import data_dir, duck
from linkgraph import jobs
from linkgraph.operators import degrees, links, pages

SCALES = ["odd", "sf0.01"]


def _graph(base):
    con = duck(base)
    nodes = [r[0] for r in con.execute(pages.CURRENT_ARTICLES_SQL + "\nSELECT DISTINCT page_id FROM articles").fetchall()]
    edges = {
        (s, d)
        for s, d, _ in con.execute(degrees.RESOLVE_EDGES_SQL).fetchall()
        if s != d
    }
    return sorted(nodes), sorted(edges)


@pytest.mark.parametrize("scale", SCALES)
def test_link_rank_solves_the_rank_equation(spark, scale):
    base = data_dir(scale)
    nodes, edges = _graph(base)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    outdeg = np.zeros(n)
    for s, _ in edges:
        outdeg[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - 0.85) / n + 0.85 * rank[outdeg == 0].sum() / n)
        for s, d in edges:
            new[index[d]] += 0.85 * rank[index[s]] / outdeg[index[s]]
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.page_id: r.rank for r in jobs.link_rank(spark, base).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in index.items():
        assert got[node] == pytest.approx(rank[i], rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_hops_match_breadth_first_search(spark, scale):
    base = data_dir(scale)
    nodes, edges = _graph(base)
    indeg = defaultdict(int)
    adj = defaultdict(list)
    for s, d in edges:
        indeg[d] += 1
        adj[s].append(d)
    source = min(indeg, key=lambda v: (-indeg[v], v))
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.page_id: r.hops for r in jobs.hops_from_page(spark, base).collect()}
    assert got == dist


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    base = data_dir(scale)
    nodes, edges = _graph(base)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: min(group) for group in members.values() for n in group}
    got = {r.page_id: r.component for r in jobs.link_components(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_targets_estimate_within_two_percent(spark, scale):
    base = data_dir(scale)
    exact = duck(base).execute(links.LINK_COUNTS_SQL.replace("SELECT link, in_degree FROM counts", "SELECT count(*) FROM counts")).fetchone()[0]
    est = jobs.approx_distinct_targets(spark, base).first()["distinct_targets"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_top_targets_estimate_bounds(spark, scale):
    base = data_dir(scale)
    counts = dict(duck(base).execute(links.LINK_COUNTS_SQL).fetchall())
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    rows = jobs.approx_top_link_targets(spark, base).collect()
    assert len(rows) == min(10, len(counts))
    for r in rows:
        assert abs(r.in_degree - counts[r.link]) <= 0.001 * total
        assert counts[r.link] >= tenth - 0.002 * total


@pytest.mark.parametrize("scale", SCALES)
def test_edit_age_quantiles_rank_error(spark, scale):
    base = data_dir(scale)
    times = sorted(
        r[0]
        for r in duck(base).execute(pages.CURRENT_ARTICLES_SQL + "\nSELECT time_stamp FROM articles WHERE time_stamp IS NOT NULL").fetchall()
    )
    n = len(times)
    rows = jobs.approx_edit_age_quantiles(spark, base).collect()
    assert sorted(r.p for r in rows) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        below = sum(1 for t in times if t < r.time_stamp)
        upto = sum(1 for t in times if t <= r.time_stamp)
        target = r.p * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_redirect_chains_match_walk(spark, scale):
    base = data_dir(scale)
    rows = duck(base).execute(pages.CURRENT_PAGES_SQL + "\nSELECT page_id, page_title, is_redirect, redirect_title FROM current_pages WHERE ns = 0").fetchall()
    owner = {}
    for pid, title, is_red, target in sorted(rows, key=lambda r: r[0]):
        owner.setdefault(title, (pid, is_red, target))
    want = {}
    for pid, title, is_red, target in rows:
        if not is_red:
            continue
        seen = {pid}
        hops, current, final = 1, target, None
        while True:
            if current is None or current not in owner:
                break
            opid, ored, otarget = owner[current]
            if not ored:
                final = opid
                break
            if opid in seen:
                break
            seen.add(opid)
            hops += 1
            current = otarget
        want[pid] = (final, hops if final is not None else None)
    got = {r.page_id: (r.final_page_id, r.hops) for r in jobs.resolve_redirect_chains(spark, base).collect()}
    assert got == want
