"""Tests for HTML extraction. All pages are synthetic, and any malformed markup is intentional."""

import html
import random
import re
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tillwise.llm import html_extraction, queries, wrappers
from tillwise.llm.html_extraction import extract_main_text, infer_wrappers
from tillwise.llm.html_tokens import tokenize
from tillwise.operators import skew

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def build_wrapper(*sources: str) -> wrappers.Term:
    pages = map(tokenize, sources)
    literal_wrappers = (
        wrappers.build_literal_wrapper(
            page.tokens, html_extraction._build_page_slots(page)
        )
        for page in pages
    )
    return reduce(wrappers.generalize, literal_wrappers)


def extract_texts(sources: list[str]) -> list[str]:
    encoded_wrapper = wrappers.encode(build_wrapper(*sources))
    return [
        html_extraction.extract_page_text(tokenize(source), encoded_wrapper)
        for source in sources
    ]


def assert_single_host_extraction(spark, cases: list[tuple[str, str]]) -> None:
    rows = [
        (n, f"http://one.example/{n}", source) for n, (source, _) in enumerate(cases)
    ]
    result_df = extract_main_text(corpus.table(spark, rows, **PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert [text for _, text in sorted(result_df.collect())] == [
        text for _, text in cases
    ]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a  <b>b</b>c\n&amp;&#x41;&nbsp;&lt;p&gt;<p>d<br>e",
            ["a bc &A <p>", "d\ne"],
        ),
        ('<script>"</p><p>x"</script><STYLE>p{}</STYLE><!-- <p>y -->z', ["z"]),
        ('<p title="a>b">1 < 2<p hidden>x<p style="display: none">y', ["1 < 2"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div>d<svg><text>x</text></svg><a",
            list("abcd"),
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
    ],
    ids=["inline", "raw text", "attributes", "nesting", "long references"],
)
def test_tokenize_returns_visible_text_blocks(source, expected):
    assert tokenize(source).texts == expected


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("<h1>a</h1><p>x", "<h1>b</h1><p>x", "<h1>#slot</><p>#fixed</>"),
        ("<h1>a</h1><p>x", "<p>y", "(<h1>#fixed</>)?<p>#slot</>"),
        ("<ul><li>a<li>b</ul>", "<ul><li>c<li>d<li>e</ul>", "<ul>(<li>#slot</>)+</>"),
        ("<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "((<dt>#slot</>)?(<dd>#slot</>)?)+"),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(first, second, expected):
    for sources in ((first, second), (second, first), (first, second, first, second)):
        assert build_wrapper(*sources).expression() == f"<page>{expected}</>"


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div> </div> <p> <li> <h1> </h1> <nav> <article> <a> <td> x y".split()
    )
).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4))
def test_alignment_preserves_all_text(sources):
    slots = [term.slot for term in build_wrapper(*sources).walk() if term.slot]
    texts = [text for source in sources for text in tokenize(source).texts]
    assert sum(slot.chars for slot in slots) == sum(map(len, texts))
    assert len(extract_texts(sources)) == len(sources)


LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{noise}</aside><section class=comments>{noise}{noise}
        </section></article><form>{noise}</form></main><footer>{noise}</footer>""",
    "class names": """<form><div class="page has-sidebar"><div class=post-7><h1>{title}</h1><div
        class=entry>{body}<div class=ad>{noise}</div></div></div><div id=sidebar>{noise}{noise}""",
    "no hints": """<div>{links}</div><div class=a1>{fixed}</div><div class=b2><h1>{title}</h1>{body}
        <div class=c3>Tell a friend about us</div><div class=d4>{links}</div></div>
        <div class=e5>{noise}</div>""",
    "misleading name": """<article class="post tag-social"><h1>{title}</h1>{body}</article>
        <div class=y>{noise}{noise}{noise}{noise}</div>""",
    "nameless boxes": """<div>{links}</div>{sometimes}<div><h1>{title}</h1>{body}</div>
        <div><h3>More</h3>{noise}</div><div>{fixed}</div>""",
    "thread inside": """<div class=post><div class=post-header><h1>{title}</h1>{links}</div>
        <div class=b>{body}</div><div class=y><h3>Readers say</h3>{records}</div></div>""",
    "headline outside": "<main><h1>{title}</h1><article>{body}</article><div>{noise}</div></main>",
    "table": "<table><tr><td>{fixed}{fixed}<td><h2>{title}</h2>{body}<td>{links}</table>",
    "comments": """<div class=w><div class=x><h1>{title}</h1>{body}</div><div class=y>
        <div class=z>{noise}</div><div class=z>{noise}{noise}{noise}</div></div></div>""",
}
MISLEADING_LAYOUTS = {
    "named page": """<html class=nav-open><body class=sidebar-left style="display:none">
        <nav>{links}</nav><h1>{title}</h1>{body}""",
    "named neighbour": """<div class="page has-sidebar"><div class="text tag-social"><h2>{title}
        </h2>{body}</div><div class=sidebar>{noise}</div></div>""",
    "named headline": "<main><h1 class=page-header><a class=header>{title}</a></h1>{body}</main>",
    "wrapped headline": """<article><header><div><h1>{title}</h1></div><nav><h2>Go to</h2></nav>
        </header>{body}</article>""",
    "joined names": """<article><h1>{title}</h1><div class=adSlot>{noise}</div>{body}
        <div id=sideBar>{noise}</div><ol class=commentlist><li>{noise}</ol></article>""",
    "numbered classes": """<div class=c1>{noise}</div><div class=c2><h1>{title}</h1>{body}</div>
        <div class=c3>{noise}</div>""",
    "long thread": """<div class=x><h2>{title}</h2>{body}</div><div class=y><h3>Readers say</h3>
        <div class=z>{noise}{noise}</div><div class=z>{noise}{noise}{noise}</div></div>""",
    "form around": "<form><div><h2>{title}</h2>{body}</div></form>",
    "long form": "<form><h2>Join us</h2>{fixed}{fixed}</form><div><h2>{title}</h2>{body}</div>",
    "self-closed": """<svg><title/></svg><script src="a.js"/><h1>{title}</h1>
        <i class="icon-share"/>{body}""",
    "unclosed advert": "<span class=ad>Buy now<article><h1>{title}</h1>{body}</article>",
}
ALL_LAYOUTS = LAYOUTS | MISLEADING_LAYOUTS


@pytest.mark.parametrize(
    "layouts", [*zip(ALL_LAYOUTS), tuple(LAYOUTS)], ids=[*ALL_LAYOUTS, "mix"]
)
def test_extracts_article_from_single_and_mixed_layouts(layouts):
    articles = [
        [generate_text(9 * n + i, 40 if i else 4) for i in range(2 + n % 3)]
        for n in range(6)
    ]
    sources = [
        ALL_LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{block}</p>" for block in blocks),
            links="".join(
                f"<a href=/>{generate_text(n + i, 3)}</a> " for i in range(5)
            ),
            noise=f"<p>{generate_text(100 + n, 50)}</p>",
            sometimes="<div>We use biscuits</div>" * (n % 2),
            records="".join(
                f"<div class=z>{generate_text(n + i, 30)}</div>" for i in range(n % 4)
            ),
            fixed=f"<p>{generate_text(200, 150)}</p>",
        )
        for layout in layouts
        for n, (title, *blocks) in enumerate(articles)
    ]
    assert extract_texts(sources) == ["\n".join(blocks) for blocks in articles] * len(
        layouts
    )


@pytest.mark.parametrize(
    "block",
    [
        "<h2 class=section-header>kept</h2>",
        "<h2 id=related-work>kept</h2>",
        "<p class=subheader>kept</p>",
        "<table><tr class=header><th>kept</table>",
        "<pre><code><span class=hljs-comment>kept</span></code></pre>",
    ],
)
def test_keeps_article_blocks_with_boilerplate_like_names(block):
    assert extract_texts([f"<article><h1>Title</h1>{block}<p class=ad>gone"]) == [
        "Title\nkept"
    ]


def test_boilerplate_only_page_yields_empty_text():
    source = "<nav>menu</nav><form><h2>Sign in</h2><p>Give your name</form><div class=ad>Buy</div>"
    assert extract_texts([source]) + extract_texts([source] * 4) == [""] * 5


def test_free_form_body_keeps_all_block_types_with_small_wrapper():
    rng = random.Random(2)
    block_templates = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<ul><li>{}</li></ul>",
        "<blockquote><p>{}</p></blockquote>",
        "<table><tr><td>{}</td></tr></table>",
        "<div>{}</div>",
        "<p><a href=/>{}</a></p>",
    ]
    articles = [
        [generate_text(99 * n + i, 9) for i in range(rng.randint(2, 30))]
        for n in range(200)
    ]
    sources = [
        f"<div class=a>{generate_text(-n, 9)}</div><div class=b><h1>{title}</h1>"
        + "".join(rng.choice(block_templates).format(block) for block in blocks)
        for n, (title, *blocks) in enumerate(articles)
    ]
    assert extract_texts(sources) == ["\n".join(blocks) for blocks in articles]
    assert len(list(build_wrapper(*sources).walk())) < 200


def test_many_distinct_siblings_avoid_quadratic_runtime():
    class_names = ["".join(letters) for letters in product("bcfgjkqvwxz", repeat=4)]
    source = "".join(f"<div class={name}>{name}</div>" for name in class_names)
    assert extract_texts([source, "<p>other"])[0].split() == class_names


def test_duplicate_page_content_is_not_treated_as_boilerplate():
    duplicated_page = "<h1>Special</h1><p>Intro</p><div class=box>Only here</div>"
    other_pages = [f"<h1>Title {n}</h1><p>{generate_text(n, 9)}</p>" for n in range(20)]
    assert (
        extract_texts([duplicated_page] * 3 + other_pages)[0]
        == "Special\nIntro\nOnly here"
    )


@pytest.mark.parametrize(
    "unseen", ["", "<!-- visit {} -->"], ids=["exact", "but for a comment"]
)
def test_duplicates_making_up_a_third_of_host_count_as_one_page(spark, unseen):
    boilerplate = "<div class=c>Tell a friend</div>"
    duplicated_page = f"<h1>Special</h1><p>Intro</p><div class=box>Only here</div>{boilerplate}{unseen}"
    cases = [
        (duplicated_page.format(n), "Special\nIntro\nOnly here") for n in range(10)
    ]
    cases += [
        (f"<h1>Title {n}</h1><p>Body {n}{boilerplate}", f"Title {n}\nBody {n}")
        for n in range(20)
    ]
    assert_single_host_extraction(spark, cases)


@pytest.mark.parametrize(
    ("frame", "pages_per_name", "broadcast_bytes"),
    [
        ("<div class={name}>{page}</div>", 3, skew.BROADCAST_BYTES),
        ("<nav><p class={name}>Menu</nav>{page}", 1, 0),
    ],
    ids=["many templates", "names of single pages"],
)
def test_aligns_all_pages_of_host_with_oversized_wrapper(
    spark, monkeypatch, frame, pages_per_name, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    class_names = ["".join(letters) for letters in product("bcfgjkqvwxz", repeat=3)]
    notice_layout = (
        "<div class=b><h1>{title}</h1>{body}<div class=c>Tell a friend</div></div>"
    )
    layouts = [ALL_LAYOUTS["table"], ALL_LAYOUTS["form around"], notice_layout]
    cases = []
    for n in range(1_200):
        title = generate_text(n, 4)
        body = generate_text(5_000 + n, 30)
        template_id = n // pages_per_name
        page = layouts[template_id % 3].format(
            title=title,
            body=f"<p>{body}</p>",
            fixed=f"<p>{generate_text(0, 90)}</p>",
            links="<a>Up</a>",
        )
        cases.append(
            (frame.format(name=class_names[template_id], page=page), f"{title}\n{body}")
        )
    assert_single_host_extraction(spark, [*cases, (None, "")])


def test_aligns_pages_exceeding_max_terms(spark):
    menu = "<nav>" + "<p>Menu" * html_extraction.MAX_TERMS + "</nav>"
    source = menu + "<form><div><h2>Title {0}</h2><p>Body {0}</div></form>"
    assert_single_host_extraction(
        spark, [(source.format(n), f"Title {n}\nBody {n}") for n in range(4)]
    )


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4), st.integers(1, 9))
def test_splitting_wrapper_preserves_all_terms(sources, max_terms):
    full_wrapper = wrappers.decode(wrappers.encode(build_wrapper(*sources)))
    trunk, branches = wrappers.split(full_wrapper, max_terms)
    assert len(list(wrappers.attach_branches(trunk).walk())) <= max_terms
    assert wrappers.attach_branches(trunk, *branches.values()) == full_wrapper
    path_hashes = {
        path
        for source in sources
        for path in wrappers.hash_label_paths(tokenize(source).tokens)
    }
    assert set(branches) <= path_hashes


def test_page_texts_match_article_element(spark, medium_dir):
    expected = []
    for page_id, url, source in corpus.run_query("FROM pages", medium_dir):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


def test_wrappers_do_not_depend_on_partitioning(spark, medium_dir):
    pages_df = queries.read_corpus_table(spark, medium_dir, "pages")
    assert_same_rows(infer_wrappers(pages_df), infer_wrappers(pages_df.repartition(5)))


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (1, None, None, ""),
        (None, "not a url", "", ""),
        (2, None, "bare text", "bare text"),
        *[(3, "http://same.example/", "<nav>menu</nav><p>only text", "only text")] * 4,
        (4, "http://deep.example/", "<div>" * 5000 + "down here", "down here"),
        (5, "http://long.example/", "<p>".join(["", *lines]), "\n".join(lines)),
        (6, "http://tie.example/", "<div>aa</div><div>bb</div>", "aa\nbb"),
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.table(spark, cases, **PAGE_SCHEMA, text="string")
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.url))
    assert_same_rows(
        result_df,
        [(*case[:3], *corpus.CONFLICTING_COLUMN_NAMES, case[3]) for case in cases],
    )


def test_handles_empty_input(spark):
    assert extract_main_text(corpus.table(spark, [], **PAGE_SCHEMA)).collect() == []
