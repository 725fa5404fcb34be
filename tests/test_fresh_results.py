"""Results belong to one call: a later call in the same session reads its input afresh."""

import os

import pytest
from tables_support import data_dir

from linkgraph import jobs
from linkgraph.functions.times import midnight_of


def test_changed_input_changes_the_answer(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.001"), "wiki_pages.parquet")
    target = os.path.join(scratch_dir, "wiki_pages.parquet")
    spark.read.parquet(source).where("ns = 0 and id % 2 = 0").coalesce(1).write.parquet(target)
    few = jobs.page_degrees_with_orphans(spark, scratch_dir).count()
    spark.read.parquet(source).coalesce(1).write.mode("overwrite").parquet(target)
    assert jobs.page_degrees_with_orphans(spark, scratch_dir).count() > few


def test_malformed_bound_is_refused():
    with pytest.raises(ValueError):
        midnight_of("2019-7-1")
