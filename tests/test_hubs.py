import numpy as np
import pytest

from oracle import assert_same, duck
from zonewise.operators import pagerank as pr
from zonewise.plans import hubs


def numpy_pagerank(edges, alpha=0.85, iters=2000):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                nxt += r[i] * m[i] / out[i]
        dangling = r[out == 0].sum()
        nxt = (1 - alpha) / n + alpha * (nxt + dangling / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_edges_and_size(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(hubs.od_edges(spark, d), duck(d), hubs.OD_EDGES_SQL)
    assert_same(hubs.graph_size(spark, d), duck(d), hubs.GRAPH_SIZE_SQL)


def test_pagerank_small_graph(spark):
    # A cycle, a self-loop, a dangling node, a destination-only node and tied ranks.
    edges = [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "a", 2), ("c", "d", 3),
             ("e", "f", 1), ("f", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.pagerank for r in pr.pagerank(df).collect()}
    want = numpy_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-4 * want[k]
    assert abs(got["e"] - got["f"]) < 1e-12


def test_large_graphs_keep_their_edges_in_place(spark, scratch, monkeypatch):
    edges = [(f"n{i}", f"n{i * 7 % 40}", i % 5 + 1) for i in range(50)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    monkeypatch.setattr(pr, "BROADCAST_MAX_NODES", 0)
    want = numpy_pagerank(edges)
    got = {r.node: r.pagerank for r in pr.pagerank(df).collect()}
    assert got == {k: pytest.approx(v, rel=1e-4) for k, v in want.items()}
    assert not [t.name for t in spark.catalog.listTables() if t.name.endswith("by_origin")]
    stored = pr.store_by_origin(df, f"{scratch}/edges", "edges_by_origin", ["src"])
    ranks = spark.range(50).selectExpr("concat('n', id) AS src", "1.0 AS rank")
    plan = stored.hint("merge").join(ranks, "src")._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE edges_by_origin")
    assert plan.count("Exchange") == 1  # that of the ranks


def test_weighted_pagerank_matches_numpy(spark, sf001):
    edges = [(r.src, r.dst, r.weight) for r in hubs.od_edges(spark, sf001).collect()]
    want = numpy_pagerank(edges)
    got = {r.node: r.pagerank for r in hubs.weighted_pagerank(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-4 * want[k]


def test_pagerank_by_period_matches_numpy(spark, sf001):
    from pyspark.sql import functions as F
    from zonewise.functions.geo import grid_cell, node_key
    from zonewise.plans.trips import load_cleaned_trips
    t = load_cleaned_trips(spark, sf001)
    rows = (t.select("time_period", node_key(grid_cell("pickup_lat"), grid_cell("pickup_lon")).alias("s"),
                     node_key(grid_cell("dropoff_lat"), grid_cell("dropoff_lon")).alias("d"))
            .groupBy("time_period", "s", "d").count().where(F.col("count") >= 50).collect())
    got = {(r.period, r.node): r.pagerank for r in hubs.hub_pagerank_by_period(spark, sf001).collect()}
    periods = {r.time_period for r in rows}
    assert {p for p, _ in got} == periods
    for p in periods:
        want = numpy_pagerank([(r.s, r.d, r["count"]) for r in rows if r.time_period == p])
        for k, v in want.items():
            assert abs(got[(p, k)] - v) <= 1e-4 * v


def test_hub_ranking_top(spark, sf001):
    top = hubs.hub_ranking_job(spark, sf001).orderBy("rank").collect()
    edges = hubs.od_edges(spark, sf001).collect()
    origins = {r.src: (r.origin_lat, r.origin_lon) for r in edges}
    ranks = numpy_pagerank([(r.src, r.dst, r.weight) for r in edges])
    expect = sorted([k for k in ranks if k in origins], key=lambda k: (-ranks[k], k))[:25]
    assert [r.node for r in top] == expect
    assert [r.rank for r in top] == list(range(1, len(expect) + 1))
    for r in top:
        assert (r.origin_lat, r.origin_lon) == origins[r.node]
