"""Tests for main text extraction, using synthetic sites with known article content."""

import html
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from genoledger.llm import html_extraction
from genoledger.llm.dom import TEXT, PageParser, all_nodes, match_trees
from genoledger.llm.html_extraction import extract_main_text, induce_wrappers
from genoledger.llm.queries import page_texts
from genoledger.llm.wrappers import (
    main_text,
    count_pair_differences,
    unmark_page_containers,
)
from tests.llm.texts import generate_words, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples


def line(seed, words=25):
    return " ".join(generate_words(seed, words))


def article(seed):
    return [
        line((seed, "title"), 4),
        *(line((seed, index)) for index in range(1 + seed % 6)),
    ]


def make_non_semantic_page(page_id, body=None):
    """Build a page whose boilerplate has no semantic markup and is only partly constant across pages."""
    title, *paragraphs = body or article(page_id)
    links = "".join(
        f'<div><a href="/{word}">{word}</a></div>'
        for word in generate_words((page_id, "links"), 6)
    )
    replies = "".join(
        f"<div class=r><h4>reader {n}</h4><p>{line((page_id, -n), 15)}</div>"
        for n in range(page_id % 13)
    )
    return f"""<html><body>{'<div class="z">Breaking: our shop is open.</div>' * (page_id % 3 == 0)}
        <div class="a">The Daily Example {links}</div><div class="b"><div class="c"><h1>{title}</h1>
        {"".join(f"<p>{text}" for text in paragraphs)}<div class="k">{links}</div><p>Follow us for more.</p></div>
        <div class="d">{replies}<p>{line((page_id, "advert"), 6)}</p></div></div>
        <div class="e">{line("small print", 200)}</div></body></html>"""


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (
            "just  text &amp; 1 < 2 &#x1F600;&nbsp;&lt;b&gt;",
            "just text & 1 < 2 \U0001f600 <b>",
        ),
        ("<P>a<B>b</b>\n c<p>d<br>e</P><ul><li>f<li>g</ul>", "ab c\nd\ne\nf\ng"),
        (
            "<head><title>t</title><script>var a='</p><p>x';</script><p title='a>b'>y<!-- <p>z -->",
            "y",
        ),
        (
            "<p>a<span class=ad>b<span>c</span>d</span>e<button>f</button><p hidden>g<p>h",
            "ae\nh",
        ),
        (
            "<header>a</header><article><header><h1>b</h1></header>c<footer>d</footer></article><aside>e</aside>",
            "b\nc",
        ),
        (
            "<main><p>a</p><form>b</form><div id='comments'><article>c c c c</article></div></main>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><h1>a</h1><p>b</p><div class='sidebar'>c</div></div></form>",
            "a\nb",
        ),
        (
            "<div class=x><h1>a</h1></div><div class=y><p>bbbbbbbbbb</p></div><div class=z>c</div>",
            "a\nbbbbbbbbbb",
        ),
        (
            "<h2>a</h2><div class='post has-comments'><p>bbbbbb</p><div class='comment body'>c</div></div>",
            "a\nbbbbbb",
        ),
        (
            "<div class=c1><h1>a</h1><p>bbbb</p></div><div class=c2>ccc</div><p>ddd</p>",
            "a\nbbbb",
        ),
        (
            "<section><p>aaaaaaaaaaaa</section><section><p>b</section>",
            "aaaaaaaaaaaa\nb",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c<td>d</table></div></span>e<a href='",
            "a\nb\nc\nd\ne",
        ),
        pytest.param(
            "<div>" * 5000 + "a<p>b" + "<i>" * 5000 + "&#" + "9" * 5000 + ";",
            "a\nb\ufffd",
            id="endless",
        ),
    ],
)
def test_extracts_single_page_using_markup_only(page, text):
    assert main_text(unmark_page_containers(PageParser().parse(page)), {}) == text


def test_tree_matching_preserves_order_and_depth():
    parse = PageParser().parse
    left = parse("<h1>x</h1><p>a</p><p>same</p><ul><li>deep</ul>")
    right = parse("<p>same</p><h1>x</h1><li>deep")
    assert match_trees(left, left)[0] == 14
    assert match_trees(left, right)[0] == 4 and len(match_trees(left, right)[1]) == 1


def test_matches_constant_blocks_in_long_lists_of_unequal_length():
    def make_tree(name, n_before, n_after):
        lines = [
            *(f"{name} {n}" for n in range(n_before)),
            *(f"menu {n}" for n in range(40)),
        ]
        return PageParser().parse(
            "<p>" + "<p>".join([*lines, *(f"{name} {n}." for n in range(n_after))])
        )

    assert len(match_trees(make_tree("a", 0, 60), make_tree("b", 0, 220))[1]) == 40
    assert len(match_trees(make_tree("a", 5, 55), make_tree("b", 150, 70))[1]) == 40


@pytest.mark.parametrize("seed", range(8))
def test_long_list_scores_match_full_dynamic_programming_reference(seed):
    def reference_score(left, right):
        if left.label != right.label or left.label == TEXT:
            return (left.label == right.label) + (left.key == right.key)
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[-1],
                        prev_row[j + 1],
                        prev_row[j] + reference_score(left_child, right_child),
                    )
                )
        return row[-1] + 1

    def make_tree():
        templates = rng.choices(
            ["<p>{}</p>", "{}<br>", "<div><h4>{}</h4><p>reply</p></div>"],
            k=rng.randint(60, 200),
        )
        return PageParser().parse(
            "".join(
                template.format(rng.randrange(2 + 40 * seed)) for template in templates
            )
        )

    rng = random.Random(seed)
    left, right = make_tree(), make_tree()
    assert match_trees(left, right)[0] == reference_score(left, right)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_wrappers_extract_articles_without_semantic_markup(
    scattered, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(html_extraction, "BROADCAST_ROWS", broadcast_rows)
    bodies = {
        page_id: article(page_id if page_id < 150 else 5) for page_id in range(220)
    }
    bodies[0] = ["A long one", *map(line, range(3000))]
    urls = ("https://News.example.org/{}", "http://me@news.example.org:80?page={}")
    rows = [
        (
            page_id,
            urls[page_id % 2].format(page_id),
            make_non_semantic_page(page_id, body),
        )
        for page_id, body in bodies.items()
    ]
    edge_cases = [
        ((300, None, "<p>no address"), "no address"),
        ((301, "https://news.example.org/gone", None), ""),
        (
            (302, "https://news.example.org/other", "<main><p>another layout</main>"),
            "another layout",
        ),
        ((None, "not a url", ""), ""),
        *[
            (
                (
                    303,
                    "https://copies.example.org/",
                    "<nav>menu</nav><div class=a>all alike</div>",
                ),
                "all alike",
            )
        ]
        * 6,
        (
            (304, "//pair.example.org/1", f"<p>shared line<p>{line(1)}"),
            f"shared line\n{line(1)}",
        ),
        (
            (305, "//pair.example.org/2", f"<p>shared line<p>{line(2)}"),
            f"shared line\n{line(2)}",
        ),
    ]
    actual = to_sorted_tuples(
        extract_main_text(pages(scattered, [*rows, *(row for row, _ in edge_cases)])),
        "page_id",
        "text",
        "n_chars",
    )
    expected = [
        *((page_id, "\n".join(body)) for page_id, body in bodies.items()),
        *((row[0], text) for row, text in edge_cases),
    ]
    assert sorted(actual, key=str) == sorted(
        ((*row, len(row[1])) for row in expected), key=str
    )


def make_layout_page(layout, page_id, extra_html=""):
    """Build a page with a menu, a short article and a long footer.

    All layouts share the footer element, but its text differs per layout.
    """
    title, text = article(page_id)[:2]
    return f"""<div class="top{layout}">{line((layout, "menu"), 8)}</div>
        <div class="mid{layout}"><h1>{title}</h1><p>{text}</p><p>{line((layout, "note"), 9)}</p>{extra_html}</div>
        <div class="end">{line((layout, "small print"), 90)}</div>"""


@pytest.mark.parametrize("sizes", [(900, 100), (100,) * 5, (990, 6)])
def test_learns_every_host_layout_regardless_of_frequency(spark, sizes):
    layouts = [layout for layout, size in zip("abcde", sizes) for _ in range(size)]
    rows = [
        (page_id, "https://a.example/", make_layout_page(layout, page_id))
        for page_id, layout in enumerate(layouts)
    ]
    expected = {
        page_id: "\n".join(article(page_id)[:2]) for page_id in range(len(layouts))
    }
    assert (
        dict(to_sorted_tuples(extract_main_text(pages(spark, rows)), "page_id", "text"))
        == expected
    )


def test_learns_rare_layout_when_every_page_has_a_unique_element(spark):
    def make_page(layout, page_id):
        return make_layout_page(
            layout, page_id, f"<div id=x{'x'.join(str(page_id))}></div>"
        ).replace('"end"', f"end{layout}")

    rows = [
        (page_id, "https://a.example/", make_page("ab"[page_id % 10 == 0], page_id))
        for page_id in range(400)
    ]
    expected = {page_id: "\n".join(article(page_id)[:2]) for page_id in range(400)}
    assert (
        dict(to_sorted_tuples(extract_main_text(pages(spark, rows)), "page_id", "text"))
        == expected
    )


def test_prefers_wrapper_and_falls_back_to_article_tag(spark):
    def make_page(page_id):
        teaser = f"<article><h1>{line((page_id, 'title'), 4)}</h1><p>{line((page_id, 'teaser'), 3)}</p></article>"
        return f"{teaser}<div class=x><p>{line(page_id, 80)}</p></div>"

    rows = [
        (page_id, f"https://{'a' if page_id else 'alone'}.example/", make_page(page_id))
        for page_id in range(9)
    ]
    bodies = {
        page_id: line((page_id, "teaser"), 3) + f"\n{line(page_id, 80)}" * (page_id > 0)
        for page_id in range(9)
    }
    expected = {
        page_id: f"{line((page_id, 'title'), 4)}\n{body}"
        for page_id, body in bodies.items()
    }
    assert (
        dict(to_sorted_tuples(extract_main_text(pages(spark, rows)), "page_id", "text"))
        == expected
    )


def test_wrapper_generalizes_to_unseen_pages(spark):
    train_df = pages(
        spark,
        [
            (page_id, "https://a.example/", make_non_semantic_page(page_id))
            for page_id in range(12)
        ],
    )
    unseen_df = pages(
        spark, [(60, "https://a.example/new", make_non_semantic_page(60))]
    )
    assert to_sorted_tuples(
        extract_main_text(unseen_df, induce_wrappers(train_df)), "text"
    ) == [("\n".join(article(60)),)]


# Each entry is (HTML template, expected article). Digits are placeholders for text that varies per page.
SITES = {
    "topics": (
        "<article><h1>0</h1><section id=social-impact><p>1</section><div id=market-share><p>2</div>"
        "<section class=related-posts><p>3</section><div class=google-ad>4</div></article>",
        "0|1|2",
    ),
    "lead": (
        "<h1>0</h1><div class=lead>1</div><div class=text><p>2<p>3<p>4<p>5<p>6<p>7</div>",
        "0|1|2|3|4|5|6|7",
    ),
    "parts": (
        "<div class=a>0</div><div class=b><p>1<p>2<p>3<p>4<p>5</div><div class=c><p>6</div>",
        "0|1|2|3|4|5|6",
    ),
    "header": ("<main><header><h1>0</h1></header><p>1<p>2</main>", "0|1|2"),
    "masthead": (
        "<header class=top><h1>0</h1><p>9</header><div class=text><p>1<p>2<p>3<p>4<p>5</div>",
        "0|1|2|3|4|5",
    ),
    "code": (
        "<article><h1>0</h1><pre>x <span class=hljs-comment># 1</span></pre></article>",
        "0|x # 1",
    ),
    "recipe": (
        "<article><h1>0</h1><p>1<h2>Ingredients</h2><p>2<div><h2>Method</h2></div><p>3<h2>Thanks</h2></article>",
        "0|1|Ingredients|2|Method|3",
    ),
    "readers": (
        "<article><h1>0</h1><p>1<div><h2>Replies</h2><article><p>2</article><article><p>3</article>",
        "0|1",
    ),
    "misnamed": (
        "<div class=widget><h2>0</h2><p>1<p>2<p>3<p>4<div class=ad>5</div></div>",
        "0|1|2|3|4",
    ),
    "deep": (
        "<div>Menu" * 1500
        + "<div class=a><h1>0</h1><p>1<p>Follow us.</div><div class=b>Small print",
        "0|1",
    ),
}


def make_site_page(site, page_id):
    """Return the HTML and expected article text for a page of the given site."""

    def render(template):
        return re.sub(
            r"(?<!h)\d",
            lambda match: line((site, page_id, match[0]), 25 + 400 * (site == "deep")),
            template,
        )

    markup, text = map(render, SITES[site])
    return (
        f"<header><h1>The Site</h1></header>{markup}<footer>Imprint</footer>",
        text.replace("|", "\n"),
    )


def test_preserves_sections_leads_and_headings_at_any_depth(spark):
    cases = {
        (site, page_id): make_site_page(site, page_id)
        for site in SITES
        for page_id in range(12)
    }
    rows = [(page_id, site, markup) for (site, page_id), (markup, _) in cases.items()]
    actual = to_sorted_tuples(
        extract_main_text(pages(spark, rows)), "url", "page_id", "text"
    )
    assert {row[:2]: row[2] for row in actual} == {
        page_key: text for page_key, (_, text) in cases.items()
    }


def test_ring_alignment_finds_same_template_as_all_pairs_and_frequency_counts(spark):
    markups = [
        make_non_semantic_page(13 * i + n_replies)
        for i in range(15)
        for n_replies in (0, 3)
    ]
    trees = list(map(PageParser().parse, markups))
    path_counts, text_counts = Counter(), Counter()
    for nodes in map(all_nodes, trees):
        path_counts.update({node.key for node in nodes})
        text_counts.update(
            {
                (node.key, child.key)
                for node in nodes
                for child in node.children
                if child.label == TEXT
            }
        )
    # Template text appears on every page that contains its DOM path:
    # the site name, two notices, the footer and three commenter names.
    template = {
        (path, key)
        for (path, key), count in text_counts.items()
        if count == path_counts[path]
    }
    pair_counts = Counter(
        entry[:2]
        for pair in permutations(trees, 2)
        for entry in count_pair_differences(*pair)
    )
    assert {
        (path, key)
        for path, key in text_counts
        if pair_counts[path, key] >= 0.8 * pair_counts[path, path]
    } == template

    wrappers_df = induce_wrappers(
        pages(
            spark,
            [(page_id, "a.example", markup) for page_id, markup in enumerate(markups)],
        )
    )
    host_entries = to_sorted_tuples(
        wrappers_df.filter("layout = xxhash64(host)").selectExpr(
            "anchor", "explode(wrapper) AS entry"
        )
    )
    assert {
        (anchor, entry[0]) for anchor, entry in host_entries
    } & text_counts.keys() == template and len(template) == 7


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(extract_main_text(pages(spark, []))) == []


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, medium):
    def reference_text(page):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    def strip_semantic_markup(page):
        for class_name, tag in zip("xyz", ("nav", "article", "footer")):
            page = page.replace(f"<{tag}>", f"<div class={class_name}>").replace(
                f"</{tag}>", "</div>"
            )
        return page.replace('class="ad"', "class=w")

    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium}/pages.parquet").to_pylist()
    ]
    expected = sorted(
        (page_id, url, reference_text(page), len(reference_text(page)))
        for page_id, url, page in rows
    )
    assert to_sorted_tuples(page_texts(spark, medium)) == expected
    assert (
        to_sorted_tuples(
            extract_main_text(
                pages(
                    spark, [(*row[:2], strip_semantic_markup(row[2])) for row in rows]
                )
            )
        )
        == expected
    )
