"""Test article extraction on pages from synthetic websites."""

from random import Random

import pytest

from crivo.llm.alignment import longest_common_subsequence
from crivo.llm.html_lines import parse_page
from crivo.llm.main_text import extract_main_text, extract_article
from crivo.runtime.frames import local_frame
from tests.helpers import collect_tuples
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = row[:]
        for j, right_item in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def test_alignments_are_longest_common_subsequences():
    rng = Random(1)
    for _ in range(300):
        left, right = (rng.choices("abcdef", k=rng.randrange(25)) for _ in range(2))
        pairs = longest_common_subsequence(left, right)
        assert len(pairs) == lcs_length(left, right) and all(
            left[i] == right[j] for i, j in pairs
        )
        assert all(
            i < next_i and j < next_j
            for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
        )
    assert (
        len(longest_common_subsequence([*range(9000), -1], [-1, *range(9000)])) == 9000
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; <b>sim</b>ple&#33;", "plain & simple!"),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c</p> --><p>a\n  b<br>c",
            "a b c",
        ),
        (
            "<article><h1>T</h1><p><b>one<br><p>two</p><ul><li>x<li>y</ul></article><p>after</p>",
            "T\n\none\n\ntwo\n\nx\n\ny",
        ),
        ("<h2 id='related-work'>Related work</h2><p>text</p>", "Related work\n\ntext"),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        (
            "<nav>menu</nav><div class='cookie-notice'>We use cookies</div><p>text</p><footer>end</footer>",
            "text",
        ),
        (
            "<article><header><h1>T</h1>by N.N.</header><p>text</p><div id='userComments'><p>a long comment",
            "T\n\ntext",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>the whole text</p><input><button>Go</button></div></form>",
            "T\n\nthe whole text",
        ),
        (
            "<p>seen <span hidden>not</span><span style='display: none'>not</span>too</p>",
            "seen too",
        ),
        (
            "<div><div><a href='/a'>one</a> <a href='/b'>two</a></div><p>see <a href='/c'>this</a> page</p></div>",
            "see this page",
        ),
        (
            "<div><h1>T</h1><p>the article itself</p></div><div><p>a reader's remark</p></div>",
            "T\n\nthe article itself",
        ),
        (
            "<article><h1>T</h1><p>text</p><section><article><p>a remark</p></article></section>",
            "T\n\ntext",
        ),
        (
            "<div class='k'><p>first paragraph<p>second paragraph</div><div class='q'><p>an unmarked sidebar</div>",
            "first paragraph\n\nsecond paragraph",
        ),
        (
            "<article class='post comments-open'><h2>T</h2><p>text</p></article>",
            "T\n\ntext",
        ),
        (
            "<div class='content-sidebar-wrap'><article><h2>T</h2><p>text</p></article><aside>side",
            "T\n\ntext",
        ),
        (
            "<div class='content-sidebar-wrap'><h2>T</h2><p>the text</p></div>",
            "T\n\nthe text",
        ),
        (
            "<h1>T</h1><p>text</p><article class='comment'><p>a much longer remark</p></article>",
            "T\n\ntext",
        ),
        (
            "<article><p>text</p><section id='related-work'>kept</section><section id='related-posts'>not</section>",
            "text\n\nkept",
        ),
        (
            "<article><p>text</p><ul><li><a href='/a'>mostly a link</a>, too</ul>",
            "text\n\nmostly a link, too",
        ),
        (
            "<article><p>some text <span class='ad'>Buy!</span> goes on</p></article>",
            "some text goes on",
        ),
        ("<div>" * 20_000 + "deep<![if x]></i></p> <a <", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_standalone_page_using_markup_only(html, text):
    assert extract_article(parse_page(html)) == text


def test_diffing_removes_boilerplate_without_markup_hints(spark, tiny_batches):
    rng, rows, expected = Random(2), [], []
    for host, section, num_pages in (
        ("a.example", "news", 90),
        ("a.example", "blog", 30),
        ("b.example", "news", 2),
    ):
        header, middle, footer = (f"<div>{prose(rng, 30)}</div>" for _ in range(3))
        for page_index in range(num_pages):
            first = prose(rng, 12)
            second = prose(rng, 50_000 if page_index == 7 else 12)
            scheme = rng.choice(["http", "https"])
            port = rng.choice(["", ":8080"])
            url = f"{scheme}://{rng.choice([host, host.upper()])}{port}/{section}/{page_index}"
            rows.append(
                (
                    len(rows),
                    url,
                    f"{header}<p>{first}</p>{middle}<p>{second}</p>{footer}",
                )
            )
            expected.append((len(expected), f"{first}\n\n{second}", 3))
    rng.shuffle(rows)
    result_df = extract_main_text(
        with_conflicting_columns(local_frame(spark, rows, SCHEMA), "text", "place"),
        block_bytes=20_000,
    )
    assert collect_tuples(result_df, "page_id", "text", "n_shared_lines") == sorted(
        expected, key=repr
    )


def test_diffing_handles_empty_templates_duplicates_and_notices(spark):
    def make_templated_page(text: str) -> tuple[str, str]:
        return (
            f"<div>Home News About us</div><p>{text}</p><div>Printed in the Netherlands</div>",
            text,
        )

    def make_page_with_notice(text: str) -> tuple[str, str]:
        return (
            f"<article><p>{text}</p><p>Subscribe to our newsletter today.</p></article>",
            text,
        )

    sites = {
        "bare": [make_templated_page(""), make_templated_page("the only story")],
        "copies": [
            *[make_templated_page("told three times")] * 3,
            make_templated_page("another story"),
            *[make_templated_page("told twice")] * 2,
        ],
        "notices": [make_page_with_notice(f"story {i}") for i in range(4)],
    }
    pages = [
        (f"http://{host}.example/{i}", *page)
        for host, site_pages in sites.items()
        for i, page in enumerate(site_pages)
    ]
    result_df = extract_main_text(
        local_frame(spark, [(1, url, html) for url, html, _ in pages], SCHEMA)
    )
    assert collect_tuples(result_df, "url", "text") == [
        (url, text) for url, _, text in pages
    ]


def test_long_urls_are_paired_by_full_path(spark):
    rng, rows, expected = Random(3), [], []
    templates = [[f"<div>{prose(rng, 30)}</div>" for _ in range(2)] for _ in range(3)]
    for page_id in range(12):
        section, text = page_id % 3, prose(rng, 12)
        header, footer = templates[section]
        rows.append(
            (
                page_id,
                f"http://a.example/{'deep/' * 400}{section}/{page_id}",
                f"{header}<p>{text}</p>{footer}",
            )
        )
        expected.append((page_id, text, 2))
    result_df = extract_main_text(local_frame(spark, rows, SCHEMA))
    assert collect_tuples(result_df, "page_id", "text", "n_shared_lines") == sorted(
        expected, key=repr
    )


def test_handles_duplicates_shared_paragraphs_and_edge_case_rows(spark):
    def make_article_html(body: str) -> str:
        return f"<article><p>{body}</p><p>All rights reserved.</p><div class='x1'>Tell a friend</div></article>"

    rows = [
        (1, "http://a.example/1", "<p>same</p>", "same"),
        (1, "http://a.example/1", "<p>same</p>", "same"),
        (
            2,
            "http://b.example/1",
            make_article_html("one"),
            "one\n\nAll rights reserved.",
        ),
        (
            3,
            "http://b.example/2",
            make_article_html("two"),
            "two\n\nAll rights reserved.",
        ),
        (4, None, "<p>x</p><p>shared</p>", "x\n\nshared"),
        (None, None, "<p>y</p><p>shared</p>", "y\n\nshared"),
        (5, "not a url", None, ""),
    ]
    pages_df = local_frame(spark, [row[:3] for row in rows], SCHEMA)
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert collect_tuples(
        extract_main_text(pages_df), "page_id", "url", "text"
    ) == sorted(expected, key=repr)
    assert extract_main_text(pages_df.limit(0)).count() == 0
