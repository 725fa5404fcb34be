"""Classifiers are accurate on held-out texts and define odd rows; language-model scores equal hand-made sums."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from linkgraph.llm import language, lattice_lm, line_rules, quality, textarrays, toxicity

#: Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["ta", "ro", "mi", "ken", "sul"], "bb": ["sch", "wer", "und", "ig", "ott"], "cc": ["при", "вет", "мир", "дом", "лес"]}


def sentence(lang, size=40):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4))) for _ in range(size))


@pytest.fixture()
def labelled(spark):
    random.seed(6)
    rows = []
    for i in range(600):
        lang, toxic, good = random.choice(list(SYLLABLES)), int(i % 4 == 0), int(i % 3 > 0)
        words = sentence(lang).split()
        if toxic:
            words[random.randrange(len(words))] = "zxfoul" + random.choice(SYLLABLES[lang])
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), lang, good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def accuracy(scores, labelled, label, limit):
    rows = scores.join(labelled.select("doc_id", label), "doc_id")
    return rows.agg(F.avg(((F.col("score") >= limit).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_classifiers_on_held_out_texts(labelled, odd_docs):
    train, held = labelled.filter("doc_id % 5 != 0"), labelled.filter("doc_id % 5 = 0")
    model = quality.fit_quality_model(train)
    assert accuracy(quality.score_quality(held, model), held, "quality", 0.3) > 0.95
    assert quality.score_quality(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    model = toxicity.fit_toxicity_model(train)
    assert accuracy(toxicity.score_toxicity(held, model), held, "toxic", 0.5) > 0.9
    odd = {r.doc_id: r for r in toxicity.score_toxicity(odd_docs, model).collect()}
    assert odd[0].score == 0 and odd[0].worst_window is None and len(odd) == odd_docs.count()
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns


def test_languages_and_spans(labelled, odd_docs, no_docs):
    model = language.fit_language_model(labelled.filter("doc_id % 5 != 0 and quality = 1"))
    held = labelled.filter("doc_id % 5 = 0 and quality = 1")
    rows = language.predict_language(held, model).join(held, "doc_id")
    assert rows.filter("lang_pred = lang").count() > 0.97 * rows.count()
    mixed = held.limit(1).select("doc_id", F.lit(sentence("aa") + " " + sentence("cc")).alias("text"))
    assert [r.lang for r in language.language_spans(mixed, model).orderBy("start").collect()] == ["aa", "cc"]
    odd = {r.doc_id: r.lang_pred for r in language.predict_language(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und"
    assert language.drop_unidentified(odd_docs, model).count() == odd_docs.count() - 3
    assert language.predict_language(odd_docs, language.fit_language_model(no_docs)).filter("lang_pred != 'und'").count() == 0


def test_lattice_sums_all_segmentations(vocabulary):
    model, table = lattice_lm._pieces(vocabulary("piece_bpe_32k.model"))
    scores = lattice_lm.np.full(model.get_piece_size(), -2.0)
    pieces = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(259, model.get_piece_size())}

    def total(word):
        if not word:
            return 1.0
        return sum(math.exp(-2) * total(word[k:]) for k in range(1, len(word) + 1) if k == 1 or word[:k] in pieces)

    words = [b" the", b" tion", b" xq", " é".encode(), b" "]
    got = lattice_lm.marginal_log10(words, table, scores)
    assert got == pytest.approx([math.log10(total(w)) for w in words])


def test_base_scores(odd_docs, vocabulary):
    rows = lattice_lm.score_texts(odd_docs, F.col("doc_id") % 5 != 1, vocabulary("piece_bpe_32k.model")).collect()
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    tokens = {r.doc_id: [*lower(r.text or "").encode().split(), None] for r in odd_docs.collect()}
    counts = Counter(t for i, words in tokens.items() if i % 5 != 1 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[t] > 0 for t in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in words))
        assert row.score < 0


def test_line_rules(spark):
    body = " ".join(f"word{i}" for i in range(12))
    rows = [(i, f"Page {i} of this site\n{body} {'abcd'[i]}", "a") for i in range(4)] + [(9, f"{body}\n{body}\n#$", "b"), (10, None, None), (11, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.apply_line_rules(docs, limit=3, most_removed=0.5).collect()}
    assert got[0].shared_words == 5 and got[0].kept
    assert (got[9].n_words, got[9].n_dup_lines, got[9].n_symbols, got[9].n_repeat_words) == (25, 1, 2, 24)
    assert got[9].base_failed and not got[9].kept and got[10].n_words == 0 and got[11].base_failed
    texts = {r.doc_id: r.text for r in line_rules.without_shared_lines(docs, limit=3).collect()}
    assert texts[1] == f"{body} b" and texts[9] == rows[4][1] and texts[10] is None


def plain_line_rules(rows, limit, share, most_removed):
    """The rules on single texts and shared lines in plain Python, one result per row."""
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    plain = lambda line: re.sub(r"\d", "0", " ".join(split(line.lower())))
    holders, texts = defaultdict(set), defaultdict(set)
    for _, text, source in rows:
        if split(text):
            texts[source or ""].add(text)
            for line in text.split("\n"):
                holders[source or "", plain(line)].add(text)
    shared = {(s, line) for (s, line), held in holders.items() if line and len(held) > max(limit, share * len(texts[s]))}
    for doc, text, source in rows:
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        removed = sum(len(split(x)) for x in lines if (source or "", plain(x)) in shared)
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        yield (doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed, removed, not failed and removed <= most_removed * len(words))


def test_line_rules_equal_plain_python_on_repeated_rows(spark):
    """Made up for the test: texts of few different lines, with rows repeated whole, in part and under other sources."""
    dice = random.Random(6)
    lines = [" ".join(dice.choice("abcdefg") + str(dice.randrange(3)) for _ in range(dice.randrange(9))) for _ in range(40)] + ["", " ", "#a |b", "Home  News"]
    rows = [(i, "\n".join(dice.choice(lines) for _ in range(dice.randrange(9))), dice.choice(["a", "b", None])) for i in range(120)]
    rows += rows[:30] + rows[:10] + [(i, text, "b") for i, text, _ in rows[:20]] + [(i, rows[i + 1][1], rows[i][2]) for i in range(20)]
    rows += [(None, rows[0][1], "a"), (None, rows[1][1], "a"), (None, None, None), (7, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = line_rules.apply_line_rules(docs, limit=3, most_removed=0.5)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "shared_words", "kept"]
    want = sorted(plain_line_rules(rows, 3, 0.05, 0.5), key=str)
    assert sorted((tuple(r) for r in got.select(*names).collect()), key=str) == want
    assert len({row[-1] for row in want}) == 2 and any(row[7] for row in want)
    cleaned = line_rules.without_shared_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    assert line_rules.apply_line_rules(docs.filter("false")).count() == line_rules.without_shared_lines(docs.filter("false")).count() == 0


@pytest.mark.parametrize("size", [20, 400])
def test_shared_lines_are_a_share_of_different_texts(spark, size):
    body = lambda name: " ".join(f"{name}{chr(97 + k)}" for k in range(15))
    letters = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    menu = "home news contact about us"
    rows = [(i, body(letters(i)) + (f"\n{menu}" if i % 4 == 0 else ""), "a") for i in range(size)]
    rows += [(1000 + i, f"{body('copied')}\n{body('again')}", "a") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.apply_line_rules(docs).collect()}
    assert all(r.kept and r.shared_words == (5 if i < 1000 and i % 4 == 0 else 0) for i, r in got.items())
    texts = {r.doc_id: r.text for r in line_rules.without_shared_lines(docs).collect()}
    assert texts[0] == body("a") and all(texts[i] == text for i, text, _ in rows if i % 4 or i >= 1000)


def test_quality_features_do_not_depend_on_neighbours():
    texts = ["a few words", "", "x", "ab", "", "日本 text", "last one"]
    alone = [list(quality.features(*textarrays.text_bytes(pa.array([t])))) for t in texts]
    for kind, (buckets, bounds) in enumerate(quality.features(*textarrays.text_bytes(pa.array(texts)))):
        for k, found in enumerate(alone):
            assert np.array_equal(buckets[bounds[k] : bounds[k + 1]], found[kind][0])


def test_a_toxicity_window_holds_every_passage_of_half_its_size():
    text = " ".join(f"w{i}" for i in range(300))
    words = toxicity.Words.of(*textarrays.text_bytes(pa.array([text])))
    windows = [set(w) for w in words.windows()[0].T]
    assert all(any(set(words.word[k : k + 32]) <= w for w in windows) for k in range(300 - 31))


def peak_memory(work):
    """Bytes that ``work`` held at most, beyond what was held before."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_hashes_and_word_vectors_is_a_small_multiple_of_the_text():
    data = np.resize(np.frombuffer(b"some made-up words ", np.uint8), 3 << 20)
    assert peak_memory(lambda: textarrays.prefix_sums(data)) < 10 * len(data)
    texts = pa.array([" ".join(f"word{i}" for i in range(100_000))])
    words, model = toxicity.Words.of(*textarrays.text_bytes(texts)), toxicity.ToxicityModel()
    whole = model.word_vectors(words, block=1 << 20)
    assert peak_memory(lambda: model.word_vectors(words)) < 4 * whole.nbytes
    assert (model.word_vectors(words) == whole).all()


def test_toxicity_is_trained_outside_the_driver(labelled, monkeypatch):
    """Training takes many times the memory of its sample, so the driver only receives the weights."""
    seen = []
    fit = toxicity.ToxicityModel.fit
    monkeypatch.setattr(toxicity.ToxicityModel, "fit", lambda self, texts, *rest: seen.append(len(texts)) or fit(self, texts, *rest))
    model = toxicity.fit_toxicity_model(labelled)
    assert sum(seen) == 0 and np.abs(model.p["out"] - toxicity.ToxicityModel().p["out"]).max() > 0
    assert toxicity.fit_toxicity_model(labelled.filter("false")).p["bias"][0] < 0
