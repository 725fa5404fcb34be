"""Iterative algorithms over the resolved article graph.

Nodes are current articles; an edge u -> v exists when u has a link equal to
v's title, u != v, counted once.  Each algorithm is a loop of DataFrame joins
and aggregates.  The loop state is cached between rounds and its lineage is
cut every few rounds with ``DataFrame.checkpoint()``, which writes to the
shared folder named by ``spark.checkpoint.dir``, so a lost executor costs at
most a few rounds of recomputation.  The driver only reads one scalar per
round (a change count or an error sum) to decide when to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.degrees import resolve_edges
from linkgraph.session import checkpoint_dir, cut_lineage

CHECKPOINT_EVERY = 5


class DealtEdges:
    """An edge list dealt out to tasks by one end, once, so that rounds move only what they join with it.

    A node with more edges than a task's share is split over several tasks.
    There are fewer such nodes than tasks, so the list of them is small, and
    so are the copies of their values that every join makes.
    """

    def __init__(self, edges: DataFrame, key: str):
        spark = edges.sparkSession
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.key, edges = key, cut_lineage(edges)
        share = max(1, -(-edges.count() // tasks))
        crowded = edges.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
        self.split = F.broadcast(cut_lineage(crowded.select(key, F.ceil(F.col("n") / share).cast("int").alias("parts"))))
        part = F.coalesce(F.pmod(F.xxhash64(*edges.columns), F.col("parts")).cast("int"), F.lit(0))
        dealt = edges.join(self.split, key, "left").select(*edges.columns, part.alias("part"))
        self.edges = dealt.repartition(tasks, key, "part").persist(StorageLevel.MEMORY_AND_DISK)

    def join(self, values: DataFrame) -> DataFrame:
        """Every edge with the columns that ``values`` has for its key.

        Values are dealt out like the edges.  Sent to all executors instead, they
        would pass through the driver once a round.
        """
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        dealt = values.join(self.split, self.key, "left").select(*values.columns, parts)
        return self.edges.join(dealt.hint("shuffle_hash"), [self.key, "part"])

    def release(self) -> None:
        self.edges.unpersist()


def article_graph(articles: DataFrame) -> DataFrame:
    """Distinct (src, dst) article pairs, self-links removed."""
    return (
        resolve_edges(articles)
        .select(F.col("page_id").alias("src"), F.col("link_id").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


class _Rounds:
    """Caches each round's state and checkpoints every few rounds."""

    def __init__(self, every: int = CHECKPOINT_EVERY):
        self.every = every
        self.count = 0
        self.previous: DataFrame | None = None

    def keep(self, df: DataFrame, stat=None) -> DataFrame:
        """Cache (or every few rounds checkpoint) the round's state.

        ``stat`` is an aggregate column evaluated over the kept rows in the
        same job that fills the cache; its value is left in ``self.stat``
        (the row count when no column is given).
        """
        self.count += 1
        if self.count % self.every == 0:
            kept = cut_lineage(df)
        else:
            kept = df.cache()
        agg = stat if stat is not None else F.count(F.lit(1))
        self.stat = kept.agg(agg).first()[0]
        # The new state is materialised before the old one is released.
        if self.previous is not None:
            self.previous.unpersist()
        self.previous = kept
        return kept

    def finish(self, df: DataFrame) -> DataFrame:
        """The final state, checkpointed, with the last cached round released."""
        final = cut_lineage(df)
        if self.previous is not None:
            self.previous.unpersist()
            self.previous = None
        return final


def link_rank(
    articles: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 300,
) -> DataFrame:
    """(page_id, rank): the stationary distribution of random link following.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + dangling/N),
    where dangling is the total rank of articles without resolved out-edges.
    Power iteration until the L1 change of a round is below ``tolerance``.
    """
    checkpoint_dir(articles.sparkSession)
    nodes = articles.select("page_id").distinct()
    edges = article_graph(articles)
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = DealtEdges(edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")), "src")
    info = cut_lineage(
        nodes.join(outdeg, nodes["page_id"] == outdeg["src"], "left").select(
            "page_id", F.col("outdeg").isNull().alias("dangling")
        )
    )
    n = info.count()
    if n == 0:
        return info.select("page_id", F.lit(0.0).alias("rank"))
    ranks = info.withColumn("rank", F.lit(1.0 / n)).persist(StorageLevel.MEMORY_AND_DISK)
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        contrib = (
            weighted.join(ranks.select(F.col("page_id").alias("src"), "rank"))
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib.hint("shuffle_hash"), ranks["page_id"] == contrib["dst"], "left").select(
            "page_id",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            new = cut_lineage(new)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        # One job per round: the statistics read every row, which also fills
        # the cache of the new ranks before the old ones are released.
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks.unpersist()
        ranks = new.drop("old")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"link ranks still change by {stats['change']} after {max_rounds} rounds")
    result = cut_lineage(ranks.select("page_id", "rank"))
    new.unpersist()
    weighted.release()
    return result


def in_degree_source(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """One-row DataFrame: the article with most incoming edges (ties, or no edges at all: smallest id)."""
    linked = edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("n"))
    every = articles.select("page_id").distinct().join(linked, "page_id", "left")
    return every.orderBy(F.desc_nulls_last("n"), F.asc("page_id")).limit(1).select("page_id")


def hops_from_page(articles: DataFrame) -> DataFrame:
    """(page_id, hops): breadth-first distances from the most linked-to article.

    Each round joins the articles found last with the edge list and adds those
    not seen before to the one table of distances; the loop ends when there are
    none.  That table keeps its number of partitions, however many rounds it takes.
    """
    checkpoint_dir(articles.sparkSession)
    edges = DealtEdges(article_graph(articles), "src")
    rounds = _Rounds()
    reached = rounds.keep(in_degree_source(articles, edges.edges).withColumn("hops", F.lit(0)))
    for depth in count(1):
        frontier = reached.where(F.col("hops") == depth - 1).select(F.col("page_id").alias("src"))
        found = edges.join(frontier).select(F.col("dst").alias("page_id")).distinct()
        reached = reached.join(found.withColumn("found", F.lit(depth)), "page_id", "full").select("page_id", F.coalesce("hops", "found").alias("hops"))
        reached = rounds.keep(reached, F.count(F.when(F.col("hops") == depth, 1)))
        if rounds.stat == 0:
            break
    result = rounds.finish(reached)
    edges.release()
    return result


def _both_ways(directed: DataFrame) -> DataFrame:
    """(a, b) for every two articles that a link joins, in both directions, once each."""
    back = directed.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return directed.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(back).distinct()


def link_components(articles: DataFrame) -> DataFrame:
    """(page_id, component): smallest page id in each undirected component.

    Each round every article takes the smallest label among itself and its
    neighbours, then jumps to the label of its label (pointer jumping), which
    shortens long chains geometrically.  Stops when no label changes.
    """
    checkpoint_dir(articles.sparkSession)
    edges = DealtEdges(_both_ways(article_graph(articles)), "b")
    rounds = _Rounds()
    labels = rounds.keep(articles.select("page_id").distinct().withColumn("label", F.col("page_id")))
    while True:
        neighbour_min = (
            edges.join(labels.select(F.col("page_id").alias("b"), F.col("label").alias("nl")))
            .groupBy("a")
            .agg(F.min("nl").alias("nmin"))
        )
        hooked = labels.join(neighbour_min, labels["page_id"] == neighbour_min["a"], "left").select(
            "page_id",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("nmin"), F.col("label"))).alias("label"),
        )
        parent = labels.select(F.col("page_id").alias("p"), F.col("label").alias("plabel"))
        jumped = hooked.join(parent, hooked["label"] == parent["p"], "left").select(
            "page_id", "old", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label")
        )
        jumped = rounds.keep(jumped, F.count(F.when(F.col("label") != F.col("old"), 1)))
        labels = jumped.drop("old")
        if rounds.stat == 0:
            break
    result = rounds.finish(labels.select("page_id", F.col("label").alias("component")))
    edges.release()
    return result


def link_core(articles: DataFrame) -> DataFrame:
    """(page_id, neighbours, core): how many articles each is joined to, and its core number.

    The core number is the greatest k for which an article belongs to a set of
    articles that each have k neighbours in the set.  Each article starts with
    its number of neighbours and then takes the greatest h for which h of its
    neighbours have at least h; when nothing changes any more, these are the
    core numbers.  Neighbours are counted per value before they are compared,
    so an article with very many of them is no burden.
    """
    checkpoint_dir(articles.sparkSession)
    edges = DealtEdges(_both_ways(article_graph(articles)), "b")
    rounds = _Rounds()
    degree = edges.edges.groupBy(F.col("a").alias("page_id")).agg(F.count(F.lit(1)).alias("neighbours"))
    cores = rounds.keep(degree.select("page_id", "neighbours", F.col("neighbours").alias("core"), F.lit(1).alias("changed")), F.count(F.lit(1)))
    at_least = Window.partitionBy("a").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    while rounds.stat:
        values = edges.join(cores.select(F.col("page_id").alias("b"), F.col("core").alias("value"))).groupBy("a", "value").agg(F.count(F.lit(1)).alias("n"))
        best = values.withColumn("h", F.least("value", F.sum("n").over(at_least))).groupBy("a").agg(F.max("h").alias("h"))
        core = F.least("core", "h")
        cores = cores.join(best, cores["page_id"] == best["a"]).select("page_id", "neighbours", core.alias("core"), (core < F.col("core")).cast("int").alias("changed"))
        cores = rounds.keep(cores, F.sum("changed"))
    found = articles.select("page_id").distinct().join(cores, "page_id", "left")
    result = rounds.finish(found.select("page_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core")))
    edges.release()
    return result
