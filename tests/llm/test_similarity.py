"""Similarity joins equal brute force over all pairs."""

import random

import numpy as np
import pandas as pd
from linkgraph.llm.similar_sets import joining_links, least_differences, possible_members, set_sizes, similar_documents
from linkgraph.llm.similar_vectors import similar_vectors


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_similar_documents(spark):
    random.seed(4)
    texts = [None, "", "one two", "ONE two", "one two three"]
    for size in (5, 6, 7, 8, 9, 10, 12, 30, 60, 200):
        words = [f"w{random.randint(0, 10**6)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 4):
            copy = list(words)
            for _ in range(changes):
                copy[random.randrange(size)] = f"n{random.randint(0, 10**6)}"
            texts += [" ".join(copy), " ".join(copy[: size - changes])]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, entry long")
    got = similar_documents(docs).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == components(sets, links)
    assert similar_documents(docs.filter("false")).count() == 0


def test_outlines_never_exceed_the_difference(spark):
    words = [f"w{k}" for k in range(9000)]
    texts = [" ".join(words[low:high]) for low, high in ((0, 9000), (0, 8000), (3000, 9000), (0, 40), (10, 60), (0, 0))]
    sets = [shingles(t) for t in texts]
    rows = set_sizes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").toArrow()
    outlines = rows.column("details").combine_chunks()
    pairs = [(a, b) for a in range(len(texts)) for b in range(len(texts))]
    gaps = least_differences(outlines.take([a for a, _ in pairs]), outlines.take([b for _, b in pairs]))
    assert all(gap <= len(sets[a] ^ sets[b]) for gap, (a, b) in zip(gaps, pairs))


def test_a_frame_yields_a_forest_of_exact_links():
    """Two tiles with the same documents; one document is in the component of another from the start."""
    random.seed(3)
    sets = []
    for _ in range(3):
        base = random.sample(range(-(10**9), 10**9), 3000)
        sets += [np.array(sorted(base[k * 60 :]), np.int64) for k in range(12)]
    n = len(sets)
    frame = pd.DataFrame({"doc": range(n), "component": [0, 0, *range(2, n)], "shingles": sets, "n_shingles": [len(s) for s in sets]})
    widths = [128 if len(s) < 2600 else 1024 for s in sets]
    frame["details"] = [np.bincount(s & (w - 1), minlength=w).astype(np.uint8).tobytes() for s, w in zip(sets, widths)]
    for column, value in (("tiles", [7, 8]), ("parts", [0, 0]), ("inner", [True, True])):
        frame[column] = [np.array(value)] * n
    found = joining_links(frame, 75)
    exact = [(a, b) for a in range(n) for b in range(a) if 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))]
    links = list(found.itertuples(index=False, name=None))
    assert {tuple(sorted(link, reverse=True)) for link in links} <= set(exact)
    assert components(range(n), [*links, (0, 1)]) == components(range(n), exact)
    assert len(links) == n - 3 - 1
    lone = frame.assign(doc=frame["doc"] + n, tiles=[np.array([k, k + n]) + 100 for k in range(n)])
    kept = possible_members(pd.concat([frame, lone], ignore_index=True), 75)
    assert set(kept["doc"]) == set(range(n))


def test_similar_documents_in_tiles(spark):
    """Chains of copies, each alike to its neighbours only, so that the last comparison has links left to find."""
    random.seed(5)
    texts = []
    for _ in range(3):
        words = [f"w{random.randint(0, 10**6)}" for _ in range(120)]
        for _ in range(25):
            texts.append(" ".join(words))
            at = random.randrange(110)
            words[at : at + 8] = [f"n{random.randint(0, 10**6)}" for _ in range(8)]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs, tile=4).collect()} == components(sets, links)


def test_similar_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [float("nan")] + [1.0] * 7, 1), (3, [1.0] * 8, None), (4, [1.0] * 8, 1), (5, [2.0] * 8, 1), (6, [1.0] * 8, 1)]
    for k in range(40):
        middle = random.standard_normal(8)
        rows += [(10 + 5 * k + i, (middle + 0.25 * random.standard_normal(8)).tolist(), k % 2) for i in range(5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = {r.vec_id: (np.array(r.embedding, float), r.label) for r in vectors.collect() if r.embedding and r.label is not None and np.isfinite(r.embedding).all() and any(r.embedding)}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and cosine(good[a][0], good[b][0]) >= 0.93]
    for tile in (8, 2048):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors, 0.93, tile=tile).collect()}
        groups = components([r[0] for r in rows], links)
        assert got == {i: (sum(i in pair for pair in links), c, i == c) for i, c in groups.items()}
