"""The divergence report against a plain count of all terms."""

import re
from collections import Counter, defaultdict

import pytest

from linkgraph.llm import queries
from linkgraph.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string"


def plain_report(rows, most=200):
    """Every term of every document counted in dictionaries."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = Counter(t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(terms.keys())
    report = []
    for lang in holders.keys() | {lang for lang, _ in groups}:
        kept = {t for t, n in holders[lang].items() if n >= 3}
        counts = {s: {t: c[t] for t in kept} for (other, s), c in groups.items() if other == lang}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        shares, q = {s: share(c) for s, c in counts.items()}, share(whole)
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in shares.items():
            pairs = [(o, sum(far(p[t], shares[o][t]) for t in kept)) for o in shares if o != source]
            terms = [(t, far(p[t], q[t])) for t in kept if counts[source][t] and p[t] > q[t]]
            for part, found, limit in (("pair", pairs, len(pairs)), ("term", terms, most)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                report += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(found[:limit])]
    return sorted(report)


def made_up_rows():
    """Made up for the test: common and rare words, mixed case, other scripts, nulls, a source without terms, a long text."""
    words = ["the", "THE", "theatre", "theatrical", "theatrics", "été", "日本語", "x1y", "a-b", "È", "ab\u0080c", "ſ", "long" * 9]
    rows = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 4 + i % 9)), ["en", "de", None][i % 3], f"s{i % 4}" if i % 5 else None) for i in range(60)]
    return rows + [(90, None, "en", "none"), (91, "12 34", "xx", "a"), (92, "once", "xx", "b"), (93, "the " * 5000, "en", "s1"), (93, "the " * 5000, "en", "s1")]


@pytest.mark.parametrize("lengths", [(5, 9), (1, 2, 3, 4)])
def test_equals_plain_count(spark, lengths):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", place int, term string")
    got = sorted(map(tuple, source_divergence(docs, lengths=lengths).collect()))
    assert got == plain_report(rows)
    assert source_divergence(docs.filter("false")).count() == 0


def test_registered_job(spark, tmp_path):
    """More than 200 terms that one source prefers: only the strongest 200 are listed."""
    rows = [(i, " ".join(chr(97 + k % 26) * (1 + k // 26) for k in range(260)), "en", "many") for i in range(3)] + [(9, "a b c", "en", "few")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.divergence_of_sources(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_report(rows)
