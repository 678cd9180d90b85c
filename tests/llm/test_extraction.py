"""Tests for main-text extraction. All sites and pages here are synthetic."""

import html
import json
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.extraction import extract_main_text, induce_wrappers
from tallyhouse.llm.html_tree import parse_page
from tallyhouse.llm.tables import PAGES
from tallyhouse.llm.wrappers import MAX_SIBLING_SLOTS, align, induce_wrapper
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import generate_text, stored, with_conflicting_columns
from tests.support import rows_of


def unnamed_site(number):
    """Build a page without semantic markup, so only sibling pages reveal its boilerplate."""
    title = generate_text(4, number)
    paragraphs = [generate_text(30, 100 * number + n) for n in range(2 + number % 3)]
    body = "<p>Read on after this message.</p>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    offer = "<table><tr><td>Offer of the week</table>" if number % 2 else ""
    page = (
        f"<div class=a>{generate_text(400, -1)}</div>{offer}"
        f"<div class=b><a href=/1>{generate_text(9, number)}</a> <a href=/2>{generate_text(9, -number)}</a></div>"
        f"<div class=c{number}><h2>{title}</h2><div class=d>{body}</div>"
        "<h4>Tell a friend</h4></div>"
        f"<div class=e>{generate_text(8, number + 50)}</div><div class=f>All rights reserved</div>"
    )
    return page, " ".join([title, *paragraphs])


def named_site(number):
    title = generate_text(4, number)
    text = generate_text(40, number + 1000)
    page = (
        "<body class='has-sidebar'><form><header><h1>Site</h1></header>"
        "<div id=cookie-bar>Agree</div>"
        f"<main><article class='post tag-social'><header><h1>{title}</h1></header><p>{text}"
        f"<div class='ad'>{generate_text(9, number)}</div></article>"
        f"<section id=comments><article><p>{generate_text(300, number)}</article></section></main>"
        f"<aside>{generate_text(200, -number)}</aside></form><footer>Imprint</footer>"
    )
    return page, f"{title} {text}"


def make_table_layout_page(number):
    title = generate_text(4, number)
    text = generate_text(60, number + 1000)
    page = (
        f"<div><h1>{title}</h1></div><table><tr><td><a href=/>{generate_text(30, number)}</a><td><p>{text}"
        f"</table><div><h3>{number} Comments</h3><div><p>{generate_text(200, -number)}</div></div>"
    )
    return page, f"{title} {text}"


def make_oversized_page(number):
    """Build a page whose boilerplate and text follow more than ``MAX_SIBLING_SLOTS`` elements."""
    class_names = sorted(set(generate_text(1000, 3).split()))[: MAX_SIBLING_SLOTS + 1]
    divs = "".join(f"<div class={name}></div>" for name in class_names)
    text = generate_text(40, number)
    return f"{divs}<h4>Tell a friend</h4><p>{text}", text


def near_copy(number):
    texts = [
        "Same title",
        generate_text(80, 1),
        generate_text(80, 2),
        f"Edition {number}",
    ]
    page = "<div>Top</div><article><h1>{}</h1><p>{}<p>{}<p>{}</article>".format(*texts)
    return page, " ".join(texts)


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = set()
    for page in stored(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert set(rows_of(jobs.extract_page_texts(spark, sample))) == expected


def test_templates_are_learned_for_each_host(large_spark):
    long_text = generate_text(200_000, 1)
    class_names = generate_text(5000, 2)
    wide_page = "".join(
        f"<div class={name}><p>{name}</div>" for name in class_names.split()
    )
    cases = [
        *((f"https://Unnamed.example:80/{n}", *unnamed_site(n)) for n in range(1, 13)),
        *[("http://unnamed.example/copy", *unnamed_site(1))] * 60,
        *((f"http://unnamed.example/other/{n}", *named_site(n)) for n in range(3)),
        *((f"http://named.example/{n}", *named_site(n)) for n in range(5)),
        *((f"http://table.example/{n}", *make_table_layout_page(n)) for n in range(4)),
        *((f"http://mirror.example/{n}", *near_copy(n)) for n in range(6)),
        *((f"http://crowded.example/{n}", *make_oversized_page(n)) for n in range(4)),
        ("http://alone.example", *named_site(9)),
        ("http://long.example", f"<p>{long_text}", long_text),
        ("http://wide.example", wide_page, class_names),
        (None, "plain &amp; simple", "plain & simple"),
        ("not a url", "<nav>only a menu</nav>", ""),
        ("http://named.example/none", None, ""),
    ]
    page_ids = [None, *(n // 2 for n in range(1, len(cases)))]
    pages = create_dataframe(
        large_spark,
        [(page_id, *case[:2]) for page_id, case in zip(page_ids, cases)],
        PAGES.ddl,
    )
    assert Counter(
        rows_of(extract_main_text(with_conflicting_columns(pages)))
    ) == Counter(
        (page_id, url, text, len(text))
        for page_id, (url, _, text) in zip(page_ids, cases)
    )


def assert_extracted_from_one_host(spark, cases):
    rows = [(n, f"http://large.example/{n}", page) for n, (page, _) in enumerate(cases)]
    extracted = extract_main_text(create_dataframe(spark, rows, PAGES.ddl))
    assert [row.text for row in sorted(extracted.collect())] == [
        text for _, text in cases
    ]


def test_small_section_of_large_host_gets_separate_template(large_spark):
    sections = [*map(unnamed_site, range(1, 13)), *map(near_copy, range(6))]
    assert_extracted_from_one_host(
        large_spark, [*sections, *map(named_site, range(200))]
    )


def test_preserves_element_unique_to_near_duplicates(large_spark):
    def make_article_page(seed, ending, quote=""):
        texts = [generate_text(4, seed), generate_text(60, seed + 1000), ending]
        body = "<h1>{}</h1><p>{}<p>{}".format(*texts)
        blockquote = f"<blockquote>{quote}</blockquote>" if quote else ""
        page = f"<article>{body}{blockquote}<h4>Tell a friend</h4></article>"
        return page, " ".join([*texts, quote]).strip()

    near_duplicates = [
        make_article_page(0, f"Edition {n}", generate_text(12, -1)) for n in range(5)
    ]
    distinct_pages = [make_article_page(n, generate_text(5, -n)) for n in range(1, 100)]
    assert_extracted_from_one_host(large_spark, [*near_duplicates, *distinct_pages])


def test_near_duplicates_with_unique_layout_are_not_boilerplate(large_spark):
    text = generate_text(80, 1)
    near_duplicates = [
        (
            f"<div class=story><p>{text}</div><div class=z>Edition {n}</div>",
            f"{text} Edition {n}",
        )
        for n in range(5)
    ]
    assert_extracted_from_one_host(
        large_spark, [*near_duplicates, *map(named_site, range(100))]
    )


def make_optional_boxes(number):
    """Build a subset of nine empty divs, using ``number`` (0-511) as a bitmask."""
    class_names = (name for bit, name in enumerate("abcdefghi") if number >> bit & 1)
    return "".join(f"<div class={name}></div>" for name in class_names)


def test_multi_level_merge_produces_one_wrapper_per_host(spark):
    trees = [parse_page(make_optional_boxes(number))[0] for number in range(40)]
    rows = [("large", json.dumps(tree), 1) for tree in trees] + [
        ("small", json.dumps(trees[5]), 1)
    ]
    layouts = create_dataframe(spark, rows, "host string, tree string, pages bigint")
    large_host, small_host = sorted(
        induce_wrappers(layouts, layouts_per_part=3).collect()
    )
    assert all(min(align(tree, json.loads(large_host.tree))) >= 0 for tree in trees)
    assert tuple(small_host) == rows[-1]


def test_host_split_across_partitions_shares_one_template(large_spark):
    texts = [generate_text(30, seed) for seed in range(512)]
    rows = [
        (
            n,
            f"http://large.example/{n}",
            f"{make_optional_boxes(n)}<h4>Tell a friend</h4><p>{text}",
        )
        for n, text in enumerate(texts)
    ]
    extracted = extract_main_text(create_dataframe(large_spark, rows, PAGES.ddl))
    assert [row.text for row in sorted(extracted.collect())] == texts


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_dataframe(spark, [], PAGES.ddl)).count() == 0


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        ("<p>a &lt;b&gt;&nbsp;&#x263A;\n &amp;amp; 1 < 2", ["a <b> ☺ &amp; 1 < 2"]),
        (
            "<title>t</title><script>'</p><p>x'</script>a<!-- <p>b -->c<style>p{}",
            ["ac"],
        ),
        (
            "<a title='1 > 0' href=x>link</a><img alt=\"it's\"> cut<div class=",
            ["link cut"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></p>d", ["a", "b", "c", "d"]),
        ("<p>a <span class=ad><span>b</span>c</span> d<p hidden>e", ["a", "d"]),
        ("<div class=sidebar-left><main>a</main></div><form><p>b</form>", ["a"]),
        pytest.param(
            f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"], id="endless reference"
        ),
        pytest.param("<div>" * 5000 + "deep<nav><p>menu</nav>", ["deep"], id="deep"),
    ],
)
def test_parses_malformed_and_edge_case_html(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


TAGS = st.sampled_from(
    "<p> </p> <div> </div> <li> <nav> </nav> <main> <b> <!-- <a = ' > x".split()
)


@given(st.lists(st.lists(TAGS).map("".join), max_size=5))
def test_wrapper_has_slot_for_every_page_node(pages):
    trees = [parse_page(page)[0] for page in pages]
    wrapper = induce_wrapper(trees)
    for tree in trees:
        slots = align(tree, wrapper)
        assert min(slots) >= 0 and slots == sorted(set(slots))


def test_optional_element_does_not_shift_later_slots():
    short_tree, _ = parse_page("<div><h1></h1><p></div>")
    long_tree, _ = parse_page("<div><ul></ul></div><div><h1></h1><p><p><p></div>")
    wrapper = induce_wrapper([short_tree, long_tree])
    assert (align(short_tree, wrapper), align(long_tree, wrapper)) == (
        [0, 3, 4, 5],
        [0, 1, 2, 3, 4, 5],
    )
    root_slot, div_slot, ul_slot, *rest = align(
        long_tree, induce_wrapper([short_tree, long_tree], max_slots=4)
    )
    assert (
        [root_slot, *rest] == [0, 1, 2, 3]
        and div_slot < 0
        and ul_slot < 0
        and div_slot != ul_slot
    )
