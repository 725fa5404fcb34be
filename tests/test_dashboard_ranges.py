"""Reports over date ranges, with expected rows worked out by hand."""

import datetime as dt

from linkgraph.operators import graph, reports


def _time(day, hour=0):
    return dt.datetime(2010, 1, day, hour)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, page_title string, time_stamp timestamp, out_degree int, in_degree long")


def test_daily_chart_per_request(spark):
    articles = _pages(spark, [(1, "a", _time(1, 5), 0, 0), (2, "b", _time(1), 0, 0), (3, "c", _time(3), 0, 0), (4, "d", _time(3, 9), 0, 0), (5, "e", _time(7, 1), 0, 0), (6, "f", None, 0, 0)])
    dates = [("2010-01-01", "2010-01-03"), ("2010-01-02", "2010-01-31"), ("2010-01-07", "2010-01-07"), ("2010-01-05", "2010-01-01"), ("2010/01/01", "2010-01-09"), (None, "2010-01-09"), ("2010-01-01", "2010-01-03")]
    requests = spark.createDataFrame([(i, *d) for i, d in enumerate(dates)], "request_id long, start_date string, end_date string")
    chart = lambda days: sorted((r.request_id, r.day.day, r.frequency) for r in reports.daily_freshness_by_request(articles, requests, days).collect())
    assert chart(20) == [(0, 1, 2), (0, 3, 1), (1, 3, 2), (1, 7, 1), (6, 1, 2), (6, 3, 1)]
    assert chart(1) == [(0, 1, 2), (1, 3, 2), (6, 1, 2)]


def test_searched_pages(spark):
    degrees = _pages(spark, [(1, "a", _time(1), 0, 3), (2, "a", _time(1), 0, 3), (3, "b", None, 0, 1), (4, "c", _time(2), 0, 1)])
    searches = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "A"), (4, "b"), (5, None), (6, "")], "search_id long, query string")
    assert [(r.page_id, r.in_degree, r.searches) for r in reports.stale_searched_pages(degrees, searches).collect()] == [(1, 3, 2)]


def test_link_rank_top(spark):
    degrees = _pages(spark, [(1, "a", _time(1), 0, 5), (2, "b", _time(1), 0, 0), (3, "c", _time(1), 0, 0), (4, "d", None, 0, 9), (5, "e", _time(1), 0, 5)])
    ranks = spark.createDataFrame([(1, 0.1), (2, 0.1), (3, 0.3), (4, 0.4), (5, 0.05)], "page_id long, rank double")
    rows = sorted((r.place, r.page_id, r.in_degree_place) for r in reports.link_rank_top(ranks, degrees, k=3).collect())
    assert rows == [(1, 3, 4), (2, 1, 1), (3, 2, 3)]


def test_hops_without_links_start_at_the_smallest_article(spark):
    articles = spark.createDataFrame([(7, "a", []), (3, "b", ["missing"])], "page_id long, page_title string, links array<string>")
    assert [tuple(r) for r in graph.hops_from_page(articles).collect()] == [(3, 0)]
