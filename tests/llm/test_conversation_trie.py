"""The conversation trie against one built from whole texts in plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkgraph.llm import queries
from linkgraph.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, head):
    """All nodes from whole rebuilt conversations; turn numbers must not repeat."""
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    built = {c: own.get(c - c % 5, [])[: head(c)] + own[c][head(c) :] for c in list(own)}
    members = defaultdict(list)
    for conv, turns in built.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(map(str, sorted(c for c in convs if len(built[c]) == len(node))))
        found.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def made_up_rows():
    """Made up for the test: shared openings, copies, gaps in the ids, nulls, one long conversation."""
    rows = []
    for conv in [*range(0, 23), 31, 32, 44]:
        for turn in range(conv % 11):
            rows.append((conv, turn if turn else None, ["user", "bot", None][turn % 3], [f"t{turn}", None, f"é{conv % 3}", ""][(turn + conv // 6) % 4]))
    return rows + [(3, 100 + k, "user", str(k % 7)) for k in range(60)] + [(7, 10_000, "user", "end")]


@pytest.mark.parametrize("block", [4, 1000])
def test_equals_trie_of_whole_texts(spark, monkeypatch, block):
    monkeypatch.setattr("linkgraph.llm.conversation_trie.BLOCK", block)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1)).withColumn("depth", F.lit("x"))
    got = conversation_trie(table, F.col("conv_id") - F.col("conv_id") % 5, F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, lambda c: zlib.crc32(str(c).encode()) % 9)


def test_ties_repeats_and_rows_without_conversation(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "x"), (1, 0, None, "y"), (None, 0, "a", "x"), (2, 0, None, "y"), (2, 1, "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r)[:7] for r in conversation_trie(table, F.col("conv_id"), F.lit(0)).collect())
    assert got == [(1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 2, 1, 1, 1), (1, 3, 1, 1, 0, 1, 0)]
    assert conversation_trie(table.filter("false"), F.col("conv_id"), F.lit(0)).count() == 0


def test_registered_job(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").write.parquet(str(tmp_path / "conversations.parquet"))
    got = queries.conversation_prefixes(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, lambda c: zlib.crc32(str(c).encode()) % 9)
