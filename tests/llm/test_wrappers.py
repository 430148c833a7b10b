"""Tests for article extraction from web pages. All sites and pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intakehouse.llm import queries
from intakehouse.llm.page_trees import parse_page
from intakehouse.llm.wrappers import extract_main_text
from tests.llm.corpus import generate_text
from tests.support import to_multiset, connect_duckdb, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Each site wraps {title} and {body} in its own boilerplate. {noise} varies per page.
SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>{noise}</a></nav><main><article>
        <header><h1>{title}</h1><div>By {noise}</div></header>{body}<p>Thanks for reading.</p>
        <aside>{noise}</aside></article><section id=comments><article>{body}</article></section>
        </main><form><label>{noise}</label></form><footer>{noise}</footer>""",
    "unnamed": """<div class=a1><a href=/>{noise}</a></div><div class=b>We use cookies.</div>
        <div class=c><div class=d><h1>{title}</h1><div class=e>Read this first.</div>{body}</div>
        <div class=f><div><p>{noise}</p><p>{noise}</p></div></div></div>
        <div class=g>{noise}</div>""",
    "tables": """<form><table><tr><td class=leftSidebar>{noise}<td><h1>{title}</h1><div>{body}</div>
        <tr><td>Made with pride by the site's many makers.</table></form>""",
    "bare": """<body><div><a href=/>{noise}</a> | <a href=/>Home</a></div><h2>{title}</h2>
        <div>{body}</div><div><h3>See also</h3><p>{noise}</p></div><div>(c) The site</div>""",
    "split": """<body class=has-sidebar><h1 id=menu>{title}</h1><div class=x>{body}
        <div class="ad-slot">{noise}</div></div><div>{noise}</div>""",
}
HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <li> <td> <h1> <br> <hr> x".split()
STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp; no\tmarkup &#x1F600;": "just text & no markup 😀",
    "<nav>Only a menu</nav><script>'<p>x</p>'</script><!-- <p>y</p> -->": "",
    "<p>a<b>b</b>c<br>d&nbsp;<p><i>e<p hidden>f<p>g<button>h</button>i": "abc d\n\ne\n\ngi",
    "<![if x]><![odd]><ul><li>a<li>b<ul><li>c</ul>d</ul></div>": "a\n\nb\n\nc\n\nd",
    "\ufeff<P title='a>b'>1 < 2<svg/> &lt;i&gt;<SCRIPT>x</script ><p>cut<a b=": "1 < 2 <i>\n\ncut",
    "<p>a<span class=ad>b</span><pre>c <span class=comment># d</span>": "a\n\nc # d",
    "<td>a<br>b<br/>\n<br>c": "a b\n\nc",
    "<div>" * 5_000 + "deep": "deep",
    "".join(f"<p>{n}<h2>h" for n in range(20_000)): "\n\n".join(
        f"{n}\n\nh" for n in range(20_000)
    ),
}


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_preserves_text_and_order_for_any_tag_nesting(fragments):
    html = "".join(
        f" {n} " if fragment == "x" else fragment
        for n, fragment in enumerate(fragments)
    )
    blocks = sorted(
        (b.number, b.text) for slot in parse_page(html).slots() for b in slot.blocks
    )
    assert " ".join(text for _, text in blocks).split() == re.findall(r" (\d+) ", html)


@pytest.mark.parametrize(
    ("host", "wrapper_shapes"),
    [("{}", 2), ("one", 200)],
    ids=["split hosts", "mixed layouts"],
)
def test_removes_constant_boilerplate_and_keeps_varying_content(
    spark, rng, host, wrapper_shapes
):
    rows, expected = [], []
    for site, template in SITE_TEMPLATES.items():
        for _ in range(40):
            title, paragraphs = generate_text(rng, 4), [
                generate_text(rng, 30) for _ in range(rng.randint(1, 5))
            ]
            body = "".join(f"<p>{text}</p>" for text in paragraphs)
            html = template.format(title=title, body=body, noise=generate_text(rng, 5))
            rows.append(
                (len(rows), f"https://{host.format(site)}.Test:80/{len(rows)}", html)
            )
            expected.append((*rows[-1][:2], "\n\n".join([title, *paragraphs])))
    result_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows), wrapper_shapes=wrapper_shapes
    )
    assert sorted(to_multiset(result_df).elements()) == expected


def test_infers_template_across_different_page_layouts(spark, rng):
    tags = ["h2", "h3", "pre", "blockquote", "h4"]
    texts = {
        page_id: [generate_text(rng, 20) for _ in range(2)]
        for page_id in range(len(tags))
    }
    rows = [
        (
            n,
            "//a.test",
            f"<{tags[n]}>{first}</{tags[n]}><div class=n>Same.</div><p>{second}",
        )
        for n, (first, second) in texts.items()
    ]
    result_df = extract_main_text(create_df(spark, PAGES_SCHEMA, rows))
    assert to_multiset(result_df, "page_id", "text") == to_multiset(
        (n, "\n\n".join(blocks)) for n, blocks in texts.items()
    )


@pytest.mark.parametrize("wrapper_shapes", [20, 200, 2_000])
def test_template_inference_uses_all_pages_of_host_with_many_layouts(
    spark, rng, wrapper_shapes
):
    rows, expected = [], []
    for page_id in range(1_000):
        title = generate_text(rng, 4)
        body = generate_text(rng, 20)
        byline = "By us." if page_id else "By a guest."
        notice = (
            f"<div class=n{page_id % 5}>Fixed {page_id % 5}.</div>"
            if page_id < 50
            else ""
        )
        html = f"""<article><h1>{title}</h1>{notice}<div class=by>{byline}</div>
            <p class=c{"-".join(str(page_id))}>{body}</p></article>"""
        rows.append((page_id, "//a.test", html))
        expected.append((page_id, f"{title}\n\n{byline}\n\n{body}"))
    result_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows), wrapper_shapes=wrapper_shapes
    )
    assert to_multiset(result_df, "page_id", "text") == to_multiset(expected)


@pytest.mark.parametrize("wrapper_shapes", [2, 200])
def test_removes_constant_paragraphs_among_varying_content(spark, rng, wrapper_shapes):
    rows, expected = [], []
    for page_id in range(15):
        host, notices = "//a.test" if page_id < 12 else "//few.test", [
            "Subscribe.",
            "Goodbye.",
        ]
        content = [generate_text(rng, 20) for _ in range(1 + page_id % 4)] + ["Yes"] * (
            1 + page_id % 3
        )
        content += ["On all pages but one."] if page_id else []
        body = "".join(f"<p>{text}</p>" for text in content + notices)
        rows.append(
            (
                page_id,
                host,
                f"<nav class=n{page_id % 6}>Home</nav><article>{body}</article>",
            )
        )
        expected.append(
            (page_id, "\n\n".join(content if page_id < 12 else content + notices))
        )
    result_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows * 2), wrapper_shapes=wrapper_shapes
    )
    assert to_multiset(result_df, "page_id", "text") == to_multiset(expected * 2)


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    rows = [
        (n, f"http://host{n}.test", html)
        for n, html in enumerate(STANDALONE_PAGE_CASES)
    ]
    expected = [
        (*row[:2], text) for row, text in zip(rows, STANDALONE_PAGE_CASES.values())
    ]
    rows += [
        (None, None, f"<nav>{n // 2}</nav><h1>Title</h1><p>Copied.") for n in range(12)
    ]
    expected += [(None, None, "Title\n\nCopied.")] * 12
    conflicting_columns = dict.fromkeys(
        ["host", "text", "page", "slots", "shape_id"], F.lit("own")
    )
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(conflicting_columns)
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.search(r"(?s)<article>(.*)</article>", html)[1]
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("<p>|<h1>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = (
        connect_duckdb(sample_dir)
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    assert to_multiset(queries.page_main_text(spark, sample_dir)) == to_multiset(
        (page_id, url, extract_article_text(html), len(extract_article_text(html)))
        for page_id, url, html in pages
    )
