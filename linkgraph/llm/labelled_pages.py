"""Labelled web pages on which the main-text model is trained.

Each layout is a page as sites of its kind build it.  The attribute ``main``
marks an element whose text belongs to the article, ``side`` one inside it that
does not.  ``{s}`` stands for a few words, ``{t}`` for a text of any length,
``{p}`` for paragraphs and ``{l}`` for list entries that are links.  All text is
made up, so the model learns from structure and markup, in any language.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

LAYOUTS = (
    '<nav><ul>{l}</ul></nav><div class="ad">{t}</div><article main><h1>{s}</h1>{p}</article><footer>&copy; {s}</footer>',
    '<header><a href="/">{s}</a><nav class="main-nav"><ul>{l}</ul></nav></header><main><article main><h1>{s}</h1>{p}<h2>{s}</h2>{p}'
    '<aside side>{t}</aside><ul><li>{t}</li><li>{t}</li></ul></article><section class="comments" id="comments"><h3>{s}</h3><div class="comment">{p}</div><div class="comment">{p}</div></section></main><footer>{p}</footer>',
    '<div id="header"><h1>{s}</h1><p>{s}</p></div><div id="menu"><ul>{l}</ul></div><div id="content" main><h2>{s}</h2>{p}<blockquote>{p}</blockquote>{p}</div>'
    '<div id="sidebar"><h3>{s}</h3><ul>{l}</ul><p>{t}</p></div><div id="footer"><p>{t}</p></div>',
    '<div class="cookie-notice" role="dialog"><p>{t}</p><button>{s}</button></div><div class="navbar"><a href="/">{s}</a><a href="/b">{s}</a></div>'
    '<div class="container"><div class="post" main><h1 class="post-title">{s}</h1><div class="post-body entry-content">{p}<div class="advert banner" side>{t}</div>{p}</div></div><div class="widget sidebar">{p}</div></div>',
    '<div class="topbar notice">{t}</div><main main><h1>{s}</h1>{p}<figure><figcaption>{t}</figcaption></figure>{p}<form class="newsletter subscribe" side><label>{s}</label><p>{t}</p><button>{s}</button></form>{p}</main>'
    '<aside class="related"><h2>{s}</h2><ul>{l}</ul></aside><footer><ul>{l}</ul><p>{s}</p></footer>',
    '<table><tr><td class="menu">{s}<ul>{l}</ul></td><td class="story" main><h1>{s}</h1>{t}<p>{t}{p}<table><tr><th>{s}</th><td>{s}</td></tr><tr><td>{t}</td><td>{s}</td></tr></table></td></tr></table><div class="copyright">{t}</div>',
    '<header role="banner"><div class="logo">{s}</div></header><div role="navigation"><ul>{l}</ul></div><div role="main" class="main" main><section><h1>{s}</h1>{p}</section><section><h2>{s}</h2>{p}<pre>{t}</pre><dl><dt>{s}</dt><dd>{t}</dd></dl></section>'
    '<div class="share social" side><a href="/s">{s}</a><a href="/t">{s}</a></div></div><div role="contentinfo">{t}</div>',
    '<div class="breadcrumbs"><a href="/">{s}</a><a href="/x">{s}</a></div><form class="search" action="/find"><label>{s}</label><select><option>{s}</option><option>{s}</option></select><textarea>{s}</textarea></form>'
    '<div class="article" main><header><h1>{s}</h1><p>{s}</p></header><div class="text">{p}</div><ol><li>{t}</li><li>{t}</li></ol></div><div id="disqus" class="reader-comments replies"><p>{t}</p><ul><li><p>{t}</p></li><li><p>{t}</p></li></ul></div>',
    '<nav><ul>{l}</ul></nav><aside><p>{t}</p></aside><article main><h1>{s}</h1>{p}<div class="ads sponsored promo" side><p>{t}</p></div>{p}<section class="comments" side><h2>{s}</h2><div class="comment-body"><p>{t}</p></div><div class="comment-body"><p>{t}</p></div></section></article><footer>{t}</footer>',
    '<div class="alert warning message">{t}</div><div class="popup modal consent gdpr"><p>{t}</p></div><article class="entry" main>{p}</article><div class="pagination pager"><a href="/2">{s}</a></div><footer class="site-footer"><p>{t}</p><p>{t}</p></footer>',
    '<header>{s}<nav><ul>{l}</ul></nav></header><main main><h1>{s}</h1>{p}<form side><label>{s}</label><button>{s}</button></form></main><footer><p>{t}</p></footer>',
)


def _filled(layout: str, dice: random.Random) -> str:
    def words(most: int) -> str:
        return " ".join("x" * dice.randint(1, 10) for _ in range(dice.randint(1, most))) + dice.choice(["", ".", ".", "!"])

    def text(found: re.Match) -> str:
        kind = found.group(1)
        if kind == "p":
            return "".join(f"<p>{words(dice.choice([2, 15, 100, 600]))}</p>" for _ in range(dice.randint(1, 6)))
        if kind == "l":
            return "".join(f'<li><a href="/{n}">{words(3)}</a></li>' for n in range(dice.randint(2, 9)))
        return words(6 if kind == "s" else dice.choice([6, 25, 100]))

    return re.sub(r"\{([pstl])\}", text, layout)


def labelled_pages(per_layout: int = 30, seed: int = 5) -> Iterator[str]:
    """``per_layout`` pages of every layout; some lack class names, others use plain ``div`` elements, so neither is needed alone."""
    dice = random.Random(seed)
    for layout in LAYOUTS:
        for _ in range(per_layout):
            page = _filled(layout, dice)
            plain = dice.random()
            if plain < 0.25:
                page = re.sub(r' (class|id|role)="[^"]*"', "", page)
            elif plain < 0.5:
                page = re.sub(r"(</?)(article|main|section|nav|aside|header|footer)\b", r"\1div", page)
            yield f"<html><head><title>x</title></head><body>{page}</body></html>"
