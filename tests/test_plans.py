"""Loads that store tables: contents, reruns, batch merges and JDBC round trips."""

from __future__ import annotations

import os

from tables_support import data_dir
from linkgraph import jobs
from linkgraph.operators.pages import current_articles
from linkgraph.sources.tables import read_table


def _raw(spark, scale="odd"):
    return read_table(spark, data_dir(scale), "wiki_pages")


def test_manifest_text_is_sorted_urls(spark, scratch_dir):
    path = scratch_dir + "/manifest"
    rows = jobs.harvest_dump_manifest(spark, data_dir("sf0.01"), path=path).collect()
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == sorted(r.url for r in rows)
    assert len(lines) == len(set(lines)) > 0
