"""Link rules on random bracket-heavy text, against a plain-Python statement of them."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkgraph.functions.wikitext import link_targets, link_tokens

ALPHABET = ["[", "]", "|", ":", "#", "a", "B", " ", "_", "\n", "ü"]


def expected_links(text):
    found = re.findall(r"\[\[([^\[\]]+)\]\]", text or "")
    kept = [body.split("|", 1)[0] for body in found if ":" not in body]
    return sorted(set(kept))


def expected_tokens(text):
    return re.findall(r"\[\[[^\[\]]+\]\]", text or "")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join), min_size=200, max_size=200))
def test_links_and_tokens_match_plain_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", link_targets(F.col("text")).alias("links"), link_tokens(F.col("text")).alias("tokens")).collect()
    got = {r.i: (r.links, r.tokens) for r in rows}
    for i, text in enumerate(texts):
        assert got[i] == (expected_links(text), expected_tokens(text)), repr(text)
