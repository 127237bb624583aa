"""Main texts of made-up pages, and the wrappers behind them."""

from __future__ import annotations

import json
import random

import pytest

from tessera.llm import page_text
from tessera.llm.page_text import extract_text, fold, infer_wrappers, page_shape, read_blocks

SCHEMA = "page_id int, url string, html string, Main_Text int, host int, kinds int"


def texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(i, url, html, i, i, i) for i, (url, html) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["page_id", "url", "html", "host", "kinds", "main_text"]
    return [r.main_text for r in found.orderBy("page_id").collect()]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def with_article(rng: random.Random) -> tuple[str, str]:
    blocks = [sentence(rng, rng.randrange(1, 40)) for _ in range(rng.randrange(1, 6))]
    title, extra = sentence(rng, 4), sentence(rng, 9)
    body = "".join(f"<h2>{b}</h2><ul><li>{b}<li>{b}</ul>" if rng.random() < 0.3 else f"<p class=x{rng.randrange(99)}>{b}" for b in blocks)
    read = [title]
    for part in body.replace("<ul>", "").replace("</ul>", "").replace("</h2>", "").replace("<h2>", "<li>").replace("<p class", "<li>\0").split("<li>"):
        read += [part.split(">", 1)[-1]] if part else []
    return (f"""<html><head><title>{title}</title><style>p {{}}</style></head><body><header><h1>{extra}</h1></header><div class="cookie-notice"><p>{extra}</p></div>
        <main><article><header><h1>{title}</h1></header><script>var a = "<p>{extra}</p>";</script>{body}
        <div class="share"><a href="#">{extra}</a></div><section id=comments><p>{extra}</p></section></article></main>
        <aside><p>{extra}</p></aside><form><label>{extra}</label><textarea>{extra}</textarea></form><footer>{extra}</footer>""", "\n".join(read))


def without_names(rng: random.Random) -> tuple[str, str]:
    """Nothing but plain elements: only what other pages of the host hold tells the parts apart."""
    blocks = [sentence(rng, rng.randrange(20, 60)) for _ in range(rng.randrange(2, 9))]
    menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in sentence(rng, 6).split())
    notice = "<div>All articles of this site are free to read for everyone.</div>" if rng.random() < 0.7 else ""
    return (f"<body><div><ul>{menu}</ul></div>{notice}<div><div>{''.join(f'<p>{b}</p>' for b in blocks)}</div></div><div>Written by hand since 1999.</div>",
            "\n".join(blocks))


@pytest.mark.parametrize("page", [with_article, without_names])
def test_articles_of_one_host_and_of_many(spark, page):
    rng = random.Random(1)
    pages = [page(rng) for _ in range(60)]
    assert texts(spark, [("https://one.example.com/x", html) for html, _ in pages]) == [text for _, text in pages]
    if page is with_article:
        assert texts(spark, [(f"https://h{i}.example.com", html) for i, (html, _) in enumerate(pages)]) == [text for _, text in pages]


def test_markup_and_white_space(spark):
    cases = [
        ("<article><p>a&amp;b &lt;i&gt; &copy;&nbsp;&#233; &amp</p></article>", "a&b <i> © é &"),
        ("<article>one<br>two <b>th</b>ree\n\t four<p>five<p><b>six<p>seven</b></article>", "one two three four\nfive\nsix\nseven"),
        ("<article><!-- <p>no</p> --><p>yes<span class='ad'>no</span> more</p><p hidden>no</p></article>", "yes\nmore"),
        ("<article><table><tr><td>a<td>b<tr><td>c</table>1 < 2 and <3</article>", "a\nb\nc\n1 < 2 and <3"),
        ("<article><p>cut off <a href=", "cut off"), ("<p>only this", "only this"), ("", ""), (None, ""), ("   ", ""), ("<nav>menu</nav>", ""),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), ("<article>" + "long " * 200_000, ("long " * 200_000).strip()),
    ]
    for url in ("http://{}.example.org/", None):
        found = texts(spark, [(url and url.format(i), html) for i, (html, _) in enumerate(cases)])
        assert [f for f, (h, _) in zip(found, cases) if url or "<article>" in (h or "")] == [
            t for h, t in cases if url or "<article>" in (h or "")]


def test_groups_and_optional_parts(spark):
    def shape(html: str) -> str:
        return page_text.as_expression(page_text.written(page_shape(read_blocks(html))))

    assert shape("<h2>a</h2><p>b<p>c<h2>d</h2><p>e") == "(/h2 /p+)+"
    pages = [("h", "<h1>t</h1>" + "<h2>a</h2><p>b</p>" * n + "<div>x</div>" * (n % 2)) for n in range(1, 5)]
    found = infer_wrappers(spark.createDataFrame(pages, "host string, html string").repartition(4)).collect()
    assert page_text.as_expression(json.loads(found[0].shape)) == "/h1 (/h2 /p)+ /div?"
    assert not fold([])


def test_no_pages(spark):
    assert texts(spark, []) == []
