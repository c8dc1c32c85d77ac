import html
import re
import time
from collections import Counter, defaultdict

import pytest

from newsflow.llm import jobs
from newsflow.llm.page_outline import Outline
from newsflow.llm.site_templates import extract_main_text, learn_site_templates
from tests.llm.support import PAGES_SCHEMA, generate_words, run_sql, table
from tests.support import collect_sorted_rows


def story(number: int) -> str:
    return " ".join(generate_words(number, 30))


def extract_texts(spark, html_pages: list[str], host: str = "a.test") -> list[str]:
    pages_df = table(
        spark,
        [
            (page_id, f"http://{host}/{page_id}", page)
            for page_id, page in enumerate(html_pages)
        ],
        PAGES_SCHEMA,
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (None, ""),
        ("plain &amp;lt; &#233;&#x21;\n text", "plain &lt; é! text"),
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- <p>c</p> --><p>a</p>",
            "a",
        ),
        (
            "<p>in<b>li</b>ne<br>break<p>open<div>block</div>end</p>stray</i>",
            "inline break open block end stray",
        ),
        ("before<div>block</div>after<p></p>more", "before block after more"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            '<div class="cookieNotice">c</div><p class="shadow">a</p><div id="comments"><p>c</div>',
            "a",
        ),
        (
            "<p>out</p><article><header><h1 id='ads'>T</h1></header><p>a<div class=ad>x</div>b</article>",
            "T a b",
        ),
        (
            "<aside><article>teaser</article></aside><main><p>a</p></main><p>out</p>",
            "a",
        ),
        (
            "<article class='has-comments tag-ads'>a</article>out<article>b</article>",
            "a b",
        ),
        ("<article><h1>T</h1>a</article><article>a reader's reply</article>", "T a"),
        (
            "<form class='sidebar-left'><h1>Title</h1><p>a long text</p><aside>s</aside></form>",
            "Title a long text",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p>see <a>this</a></p><ul><li>x<li>y</ul>",
            "see this x y",
        ),
        (
            '<p hidden>h</p><p style="display: none">h</p><![odd]><p title="a>b">a < b</p>',
            "a < b",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Outline(markup).main_text() == text


@pytest.mark.parametrize(
    "header", ["", "<header><h1>Site</h1><p>All the news that there is</p></header>"]
)
@pytest.mark.parametrize("words", [6, 300])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'><article>STORY</article><aside>OTHER</aside></div>",
        "<div class='content-sidebar-wrap'>STORY<div class=sidebar>OTHER</div></div>",
        "<div class=ad-supported><main>STORY</main></div><main hidden>OTHER</main>",
        "<main>STORY</main><article>OTHER</article>",
        "<main>STORY<article><h2>Next</h2><p>A teaser for another story</p></article></main>",
        "<div>STORY</div><article><h2>Next</h2><p>A teaser for another story</p></article>",
        "<article class='post social-media'>STORY</article><div class=social>OTHER</div>",
        "<form><div>STORY</div><form>Search</form></form>",
        "<article>STORY<article>OTHER</article></article>",
        "<div>STORY</div><div id=comments><article>OTHER</article></div>",
        "<article>STORY</article><aside><article><h1>Also</h1>OTHER</article></aside>",
    ],
)
def test_extracts_article_regardless_of_length_and_layout(header, words, layout):
    text = " ".join(generate_words(1, words))
    boilerplate = " ".join(generate_words(2, 60))
    body = layout.replace("STORY", f"<h1>Title</h1><p>{text}</p>").replace(
        "OTHER", boilerplate
    )
    assert (
        Outline(f"{header}{body}<footer>{boilerplate}</footer>").main_text()
        == f"Title {text}"
    )


def test_empty_article_does_not_fall_back_to_boilerplate():
    assert (
        Outline(
            "<div class=ad>Buy</div><article><h1></h1></article><footer>Us</footer>"
        ).main_text()
        == ""
    )


def test_parses_unclosed_inline_tags_in_linear_time():
    def measure_cpu_seconds(num_tags: int) -> float:
        start = time.process_time()
        assert len(Outline(("<b>" + "x" * 50) * num_tags).main_text()) == 50 * num_tags
        return time.process_time() - start

    assert measure_cpu_seconds(80_000) < 30 * measure_cpu_seconds(10_000)


@pytest.mark.parametrize("header", ["", "<header><h1>Site</h1></header>"])
@pytest.mark.parametrize("parts", [3, 5_000])
def test_keeps_every_titled_article_on_page(header, parts):
    articles = "".join(
        f"<article><h1>Part {n}</h1><p>text {n}</p></article>" for n in range(parts)
    )
    page = Outline(
        f"{header}<article>a teaser</article>{articles}<article>a reader's reply</article>"
    )
    assert page.main_text() == " ".join(f"Part {n} text {n}" for n in range(parts))


def test_removes_unmarked_boilerplate_by_per_host_frequency(spark, no_broadcasts):
    def build_page(number: int) -> str:
        quote = "<p>A saying.</p>" if number % 5 == 0 else ""
        return f"<div>Welcome</div><div class=x>Buy {number % 10}</div><div class=y><p>{story(number)}</p>{quote}</div>"

    rows = [
        *((page_id, "http://a.test/", build_page(page_id)) for page_id in range(300)),
        (300, "http://b.test/", build_page(1)),
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
    ]
    assert texts[:300] == [
        story(page_id) + " A saying." * (page_id % 5 == 0) for page_id in range(300)
    ]
    assert texts[300] == f"Welcome Buy 1 {story(1)}"


def test_removes_text_inside_article_only_if_on_nearly_all_pages(spark):
    quotes = ["<p>A saying.</p>" * (n < 7) for n in range(10)]
    html_pages = [
        f"<article><p>{story(n)}</p>{quote}<p>Follow us</p></article>"
        for n, quote in enumerate(quotes)
    ]
    assert extract_texts(spark, html_pages) == [
        story(n) + " A saying." * (n < 7) for n in range(10)
    ]


def test_preserves_text_of_duplicate_and_near_duplicate_pages(spark):
    seeds = [0] * 20 + [1, 2]
    assert extract_texts(spark, [f"<p>{story(seed)}</p>" for seed in seeds]) == list(
        map(story, seeds)
    )
    near_duplicates = [
        f"<title>T | Site</title><article><h1>T</h1><p>{story(0)}</p><p>{n}</p></article>"
        for n in range(10)
    ]
    assert extract_texts(spark, near_duplicates) == [
        f"T {story(0)} {n}" for n in range(10)
    ]


def test_removes_template_from_short_and_long_articles(spark):
    articles = [" ".join(generate_words(n, 1 + n**3)) for n in range(8)]
    html_pages = [
        f"<article><p>{text}</p><p>Follow us on all our channels today</p></article>"
        for text in articles
    ]
    assert extract_texts(spark, html_pages) == articles


def test_extracts_text_from_edge_case_rows(spark):
    long_html = "".join(f"<p>{n}</p>" for n in range(30_000))
    rows = [
        (1, None, "<p>a</p>"),
        (1, None, "<p>a</p>"),
        (2, "", None),
        (3, "http://a", long_html),
        (None, "http://a", ""),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'old' AS text", "'mine' AS host", "'mine' AS template"
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "host"
    ) == [
        (1, "a", "mine"),
        (1, "a", "mine"),
        (2, "", "mine"),
        (3, " ".join(map(str, range(30_000))), "mine"),
        (None, "", "mine"),
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_removes_boilerplate_from_sample_pages_without_semantic_markup(
    spark, larger_dir
):
    def strip_html(markup: str) -> str:
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    html_pages = run_sql(larger_dir, "SELECT html FROM pages ORDER BY page_id")[
        "html"
    ].to_pylist()
    pages_by_host = defaultdict(set)
    region_pattern = '<nav>(.*)</nav>.*?<div class="ad">(.*?)</div><article>(.*)</article><footer>.*&middot;(.*)</footer>'
    parsed_pages = (
        tuple(map(strip_html, re.search(region_pattern, markup, re.DOTALL).groups()))
        for markup in html_pages
    )
    pages = list({regions[2]: regions for regions in parsed_pages}.values())
    rows = []
    for page_id, regions in enumerate(pages):
        pages_by_host[page_id % 7].add(regions)
        blocks = (
            f"<div class={name}>{html.escape(region)}</div>"
            for name, region in zip("abcd", regions)
        )
        rows.append((page_id, f"http://{page_id % 7}.test/", "".join(blocks)))

    def find_boilerplate(host_pages: set[tuple]) -> set[str]:
        """Return the texts that meet the frequency threshold in any of the four regions of a host's pages."""
        boilerplate = set()
        for counts in map(Counter, zip(*host_pages)):
            min_fraction = (
                0.005
                if sum(count for count in counts.values() if count > 1)
                >= 0.8 * len(host_pages)
                else 0.5
            )
            boilerplate |= {
                text
                for text, count in counts.items()
                if count >= max(3, min_fraction * len(host_pages))
            }
        return boilerplate

    pages_df = table(spark, rows, PAGES_SCHEMA)
    expected = {
        host: find_boilerplate(host_pages) for host, host_pages in pages_by_host.items()
    }
    templates_df = learn_site_templates(pages_df).checkpoint()
    template_sizes = collect_sorted_rows(
        templates_df.selectExpr("host", "size(template)")
    )
    assert template_sizes == [(f"{n}.test", len(expected[n])) for n in range(7)]
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, templates_df), "page_id", "text"
        )
    ]
    assert texts == [
        " ".join(r for r in regions if r and r not in expected[n % 7])
        for n, regions in enumerate(pages)
    ]
    assert sum(text == regions[2] for text, regions in zip(texts, pages)) > 0.95 * len(
        pages
    )


def test_job_extracts_articles_from_sample_pages(spark, larger_dir):
    extracted_df = jobs.main_texts(spark, larger_dir).checkpoint()
    expected = []
    for page in run_sql(larger_dir, "SELECT * FROM pages ORDER BY page_id").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(extracted_df.drop("n_template_subtrees")) == expected
    assert extracted_df.filter("n_template_subtrees > 0").count() > len(expected) / 10
