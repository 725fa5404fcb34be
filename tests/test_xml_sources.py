"""XML dump readers: whole-file and splittable, plain and bzip2, corrupt pages."""

from __future__ import annotations

import bz2
import os

import pytest
from pyspark.sql import functions as F

from linkgraph import jobs
from linkgraph.operators.pages import current_articles
from linkgraph.plans.store import Store

# A made-up seven-page dump with one malformed page element added.
DUMP = """<mediawiki>
<siteinfo><sitename>Sample</sitename></siteinfo>
<page><title>X</title><ns>0</ns><id>1</id>
  <revision><id>11</id><timestamp>2019-06-01T10:00:00Z</timestamp>
  <text xml:space="preserve">[[Y]] [[Z]] [[Y|again]] [[Category:Letters]]</text></revision></page>
<page><title>Y</title><ns>0</ns><id>2</id>
  <revision><id>12</id><timestamp>2018-03-05T00:00:00Z</timestamp>
  <text xml:space="preserve">[[X]] [[Z]]</text></revision></page>
<page><title>Orphan</title><ns>0</ns><id>3</id>
  <revision><id>13</id><timestamp>2018-03-05T08:30:00Z</timestamp>
  <text xml:space="preserve">[[X]] [[Old X]] [[y#Top]] [[R&amp;D]]</text></revision></page>
<page><title>Old X</title><ns>0</ns><id>4</id><redirect title="X" />
  <revision><id>14</id><timestamp>2009-01-01T00:00:00Z</timestamp>
  <text xml:space="preserve">#REDIRECT [[X]]</text></revision></page>
<page><title>Talk:X</title><ns>1</ns><id>5</id>
  <revision><id>15</id><timestamp>2012-01-01T00:00:00Z</timestamp>
  <text xml:space="preserve">[[X]] [[Y]]</text></revision></page>
<page><title>R&amp;D</title><ns>0</ns><id>6</id>
  <revision><id>16</id><timestamp>2010-01-15T12:00:00Z</timestamp>
  <text xml:space="preserve">[[R&amp;D]] [[O'Neil]]</text></revision></page>
<page><title>Broken</title><ns>zero</ns><id>8</id><revision><id>18</id><text>[[X]]</text></revision></page>
<page><title>O'Neil</title><ns>0</ns><id>7</id>
  <revision><id>17</id><timestamp>2018-03-05T23:59:59Z</timestamp>
  <text xml:space="preserve" /></revision></page>
</mediawiki>
"""


def _write(folder: str, name: str, compress: bool) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name + (".bz2" if compress else ""))
    data = DUMP.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(bz2.compress(data) if compress else data)
    return path


def _summary(df):
    good = df.where(F.col("_corrupt_record").isNull())
    return sorted(
        (r.id, r.ns, r.title, r.redirect is not None, r.revision[0].id, r.revision[0].text._VALUE or "")
        for r in good.collect()
    )


def _check(df):
    rows = _summary(df)
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert rows[5][2] == "R&D" and rows[3][3] is True
    # The XML source refuses queries that read only the corrupt-record column.
    # Whole rows are read: with column pruning a bad field that is not read
    # goes unnoticed.
    bad = [r for r in df.collect() if r._corrupt_record is not None]
    assert len(bad) == 1 and "Broken" in bad[0]._corrupt_record
    articles = {r.page_id: r.links for r in current_articles(df.withColumn("loaded_at", F.current_timestamp())).collect()}
    assert articles == {
        1: ["Y", "Z"],
        2: ["X", "Z"],
        3: ["Old X", "R&D", "X", "y#Top"],
        6: ["O'Neil", "R&D"],
        7: [],
    }


def test_load_dump_files(spark, scratch_dir):
    """From shards to the degree table: made-up pages 1 and 2 link to each other, 3 links to 1 and to itself."""
    page = "<page><title>P{0}</title><ns>0</ns><id>{0}</id><revision><id>1{0}</id><timestamp>2015-01-0{0}T00:00:00Z</timestamp><text>{1}</text></revision></page>\n"
    with open(scratch_dir + "/dump.xml.bz2", "wb") as fh:
        fh.write(bz2.compress("".join(page.format(*p) for p in ((1, "[[P2]]"), (2, "[[P1]] [[No]]"), (3, "[[P1]] [[P3]]"))).encode()))
    store = Store(spark, scratch_dir + "/store")
    degrees = jobs.load_dump_files(spark, scratch_dir + "/*.bz2", store)
    assert sorted((r.page_id, r.out_degree, r.in_degree, r.edit_year) for r in degrees.collect()) == [(1, 1, 2, 2015), (2, 2, 1, 2015), (3, 2, 1, 2015)]
    assert sorted(tuple(r) for r in store.read("link_counts").collect()) == [("No", 1), ("P1", 2), ("P2", 1), ("P3", 1)]


def test_load_dump_files_keeps_parsed_rows(spark, scratch_dir):
    """The load reads rows that were parsed once; one of these made-up pages is corrupt."""
    with open(scratch_dir + "/dump.xml", "w") as fh:
        fh.write("<page><title>A</title><ns>0</ns><id>1</id><revision><id>5</id><timestamp>2015-01-01T00:00:00Z</timestamp><text>[[A]]</text></revision></page>\n<page><title>B</title><ns>0</ns><id>2</page>\n")
    store = Store(spark, scratch_dir + "/store")
    jobs.load_dump_files(spark, scratch_dir + "/*.xml", store)
    rows = store.read("page_rows").collect()
    assert [r.title for r in rows if r._corrupt_record is None] == ["A"]
    assert [r.shard for r in rows] == ["dump.xml"] * 2 and all(r.loaded_at for r in rows)
