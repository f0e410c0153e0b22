import html
import re

from presslake.llm import queries
from presslake.llm.site_templates import extract_main_text
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_values

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = generate_text("first", 40)
SECOND = generate_text("second", 30)
OTHER = generate_text("other", 12)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\n{SECOND}"


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    extracted_df = extract_main_text(
        table(
            spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
        )
    )
    return [text for _, text in collect_sorted_values(extracted_df, "page_id", "text")]


def test_removes_per_host_boilerplate_regardless_of_markup(spark, either_join):
    def build_page(page_id: int) -> str:
        quote = "<p>A common saying.</p>" * (page_id % 2)
        promo = "<div><b>Offer</b> of the week</div>" * (page_id < 5)
        masthead = f"<div class=x{page_id}>The Daily Example</div>"
        return f"{masthead}{promo}<p>{generate_text(page_id, 20)}</p>{quote}<p>All rights reserved.</p>"

    pages = [
        (f"https://{'www.' * (i % 2)}a.example/{i}", build_page(i)) for i in range(12)
    ]
    *same_host_texts, other_host_text, no_host_text = extract_page_texts(
        spark, [*pages, ("https://b.example/", build_page(6)), (None, build_page(6))]
    )
    assert same_host_texts == [
        generate_text(i, 20) + "\nA common saying." * (i % 2) for i in range(12)
    ]
    assert (
        other_host_text
        == no_host_text
        == f"The Daily Example\n{generate_text(6, 20)}\nAll rights reserved."
    )


def test_duplicated_article_is_not_treated_as_template(spark):
    pages = [
        (f"http://a.example/{i}", f"<nav>{i}</nav><div>{ARTICLE_HTML}</div>")
        for i in range(30)
    ]
    assert extract_page_texts(spark, pages) == [ARTICLE_TEXT] * 30


def test_extracts_text_from_standalone_pages_using_markup(spark):
    comments = f"<section id='userComments'><article><p>{generate_text('reader', 300)}</p></article></section>"
    cases = {
        f"<header><h1>Site</h1></header><main><article>{ARTICLE_HTML}<aside>{OTHER}</aside></article>{comments}</main>": ARTICLE_TEXT,
        f"<div class='has-sidebar'><form>{ARTICLE_HTML}<div class='ad-box'>{OTHER}</div></form></div><footer>x": ARTICLE_TEXT,
        f"<div class=a><a href=/>Home</a></div><div class=b>{ARTICLE_HTML}</div><div class=c><p>{OTHER}</p></div>": ARTICLE_TEXT,
        f"<table><tr><td class=a>{OTHER}<td class=b>{ARTICLE_HTML}</table>": ARTICLE_TEXT,
        f"<article><header><h1>Title</h1><p>By A</p></header><p>{FIRST}<p hidden>no<p>{SECOND}<form>Mail</form>": ARTICLE_TEXT,
        f"<div><section><p>{FIRST}</p></section><section><p>{OTHER}</p></section></div>": f"{FIRST}\n{OTHER}",
        "<title>T</title><style>p{}</style><script>'</p>'</script><!-- <p>no -->shown": "shown",
        "<p>a<b>b</b> <i>c\n\td</p></div>": "ab c d",
        f"<P>&lt;p&gt; &amp;amp; &eacute;&#x1F600;&nbsp; &#{'9' * 5000};": "<p> &amp; é😀 \ufffd",
        "first<BR>next<ul><li>1<li>2</ul>": "first\nnext\n1\n2",
        "<p>a <span class='ad'>b <span>c</span> d</span> e <button>f</button><span hidden>g</p><p>h": "a e\nh",
        "<div>" * 20_000 + "deep": "deep",
        "plain 1 < 2": "plain 1 < 2",
        "<nav>only a menu</nav>": "",
    }
    assert extract_page_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 400_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "not a url", "<p>é😀")] * 2,
        (3, "a", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    )
    result_rows = collect_rows(result_df)
    assert [row["text"] for row in result_rows] == ["", "", "é😀", "é😀", long_text]
    assert [row["n_chars"] for row in result_rows] == [0, 0, 2, 2, len(long_text)]
    assert_columns_preserved(result_df, result_rows)


def test_extracts_article_text_from_sample_pages(spark, large_sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page_html)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], extract_article(page["html"]))
        for page in read_sample_rows(large_sample_dir, "pages")
    ]
    assert (
        collect_sorted_values(
            queries.page_main_text(spark, large_sample_dir), "page_id", "text"
        )
        == expected
    )
