"""Main text of pages: held-out labelled pages, exact probabilities on small trees, and odd markup."""

from itertools import product

import numpy as np
import pytest

from linkgraph.llm import queries
from linkgraph.llm.labelled_pages import labelled_pages
from linkgraph.llm.main_text import Forest, MainTextModel, Tree, extract_main_text, marginals


@pytest.fixture(scope="module")
def model():
    return MainTextModel.fit(labelled_pages())


def test_labelled_pages_it_has_not_seen(model):
    right = total = 0
    for page in labelled_pages(per_layout=5, seed=77):
        forest = Forest()
        forest.add_page(page)
        want = [text for text, label in zip(forest.text, forest.label) if label and text]
        got = model.extract([page])[0].split("\n")
        right += sum(text in got for text in want) + sum(text in want for text in got if text)
        total += len(want) + len([text for text in got if text])
    assert right / total > 0.95


def test_messages_give_exact_marginals():
    """All labellings of a small tree, added up."""
    forest = Forest()
    forest.add_page("<div>a<p>b</p></div><ul><li>c</ul>")
    tree, dice = Tree(forest, {}), np.random.default_rng(1)
    score, pair = dice.normal(size=len(tree.parent)), dice.normal(size=(3, 2, 2))
    total, whole = np.zeros(len(score)), 0.0
    for labels in product((0, 1), repeat=len(score)):
        weight = np.exp(np.dot(labels, score) + sum(pair[tree.kind[k], labels[tree.parent[k]], labels[k]] for k in range(1, len(score))))
        total += weight * np.array(labels)
        whole += weight
    chance, joint = marginals(tree, score, pair)
    assert np.allclose(chance, total / whole)
    assert np.allclose(joint[1:].sum(axis=(1, 2)), 1)


# Made up for the test: pages with notices, forms, comments, broken and unusual markup.
FRAME = '<html><head><title>no</title></head><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice"><p>We use cookies on this site for many reasons.</p></div>{}<footer>&copy; us</footer>'
PAGES = [
    (FRAME.format("<article><h1>A  title</h1><p>One&nbsp;&amp;amp; <b>bo</b>ld.<br>Next\n\tline</p><script>if (a < b) { '</p>' }</script><!-- <p>no</p> --><p>Short.</article>"), "A title\nOne &amp; bold. Next line\nShort."),
    (FRAME.format("<article><p><b>Open.<br><p>2 < 3 &lt; 4</p><div class='ad'>Buy this now</div><p>End</p></article><div id=comments><p>I liked this article very much.</p></div>"), "Open.\n2 < 3 < 4\nEnd"),
    (FRAME.format('<main><h1>T</h1><p title="a > b">Text of the page, which is here.</p><form><label>Name</label><button>Send</button></form></main><style>p{}'), "T\nText of the page, which is here."),
    (None, ""),
    ("", ""),
    ("<" * 50 + "<!-- never closed", None),
    ("<div>" * 3000 + "deep", None),
    (FRAME.format("<article><p>" + "word " * 60_000 + "</p></article>"), " ".join(["word"] * 60_000)),
]


def test_texts_of_pages(spark, tmp_path):
    rows = [(i if i else None, f"http://x/{i}", page, "x", 1) for i, (page, _) in enumerate(PAGES)] + [(1, None, PAGES[1][0], "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    pages.select("page_id", "url", "html").write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.page_main_texts(spark, str(tmp_path))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = {(r.page_id, r.url): r for r in got.collect()}
    assert len(found) == len(rows)
    for i, (_, want) in enumerate(PAGES):
        row = found[i if i else None, f"http://x/{i}"]
        assert row.n_chars == len(row.text)
        assert want is None or row.text == want
    assert found[1, None].text == PAGES[1][1]
    assert extract_main_text(pages.filter("false")).count() == 0
