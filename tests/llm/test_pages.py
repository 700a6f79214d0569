"""Article extraction on made-up pages."""

from __future__ import annotations

import pytest

from catchlens.llm.pages import Page, main_texts


def _blocks(html: str) -> list[str]:
    return [text for text, beside, _ in Page(html).blocks if not beside]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("bare &amp; simple", ["bare & simple"]),
        ("<p>One\n two&nbsp;&eacute;<br>three<p>four <b>five", ["One two é three", "four five"]),
        ("<title>T</title><body><h1>Head</h1>text<hr>more", ["Head", "text", "more"]),
        ('<script>var t="</p>";if(a<b)x()</script><style>p{}</style><p>Seen</p><!-- not --><![x[ odd ]]>', ["Seen"]),
        ("<ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table>", ["a", "b", "1 2", "3"]),
        ("<header>Site</header><article><header><h1>Title</h1></header>Body</article><footer>c</footer>", ["Title", "Body"]),
        ('<div class="top-ad">x</div><div id="Comments"><article>y</article></div><div class="head">z</div>', ["z"]),
        ("</div></p><p>stray</div></article> ends", ["stray ends"]),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", ["deep", "after"]),
        ("a &lt;b&gt; < c &unknown; &#128031; <3", ["a <b> < c &unknown; 🐟 <3"]),
    ],
)
def test_blocks_of_a_page(html, blocks):
    assert _blocks(html) == blocks


@pytest.fixture(scope="module")
def pages(spark):
    """A host whose unnamed boxes vary in text, a paragraph on all of its articles, a widely copied article, and odd rows."""
    page = lambda i, body: f"<div><ul>{''.join(f'<li>{i}-{k}' for k in range(1 + i % 3))}</ul></div><article>{body}</article><div class=x><em>{i}</em></div>"
    rows = [(i, f"https://Port.example.org/{i}", page(i, f"<h1>Catch {i}</h1><p>Tell your friends.</p><p>{'Cod. ' * i}</p>")) for i in range(40)]
    rows += [(i, "https://port.example.org/copy", page(i, "<p>The same long article on many pages of a host.</p><p>Copied.</p>")) for i in range(40, 400)]
    rows += [(400, "https://small.example.org/", page(400, "<p>Alone.</p>")), (401, None, "<p>No host</p>"), (402, "https://port.example.org", None)]
    rows += [(403, "not a url", ""), (404, "https://port.example.org/plain", "<section>Not from the template</section><article>Own</article>")]
    return spark.createDataFrame([(*row, 1, "y") for row in rows], "page_id long, url string, html string, host int, template string")


def test_templates_are_cut_out_of_a_host(pages):
    texts = {r.page_id: r.text for r in main_texts(pages, share=0.8, least=20).collect()}
    assert len(texts) == 405
    assert texts[0] == "Catch 0" and texts[2] == "Catch 2\n\nCod. Cod."
    assert {texts[i] for i in range(40, 400)} == {"The same long article on many pages of a host.\n\nCopied."}
    assert texts[400] == "400-0\n\n400-1\n\nAlone.\n\n400"  # one page shows no template
    assert (texts[401], texts[402], texts[403]) == ("No host", "", "")
    assert texts[404] == "Not from the template\n\nOwn"


def test_no_pages(pages):
    assert main_texts(pages.limit(0)).count() == 0
