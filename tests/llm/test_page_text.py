"""Wrappers of hosts and the page text they choose. All pages are made up for the tests."""

import json
import random
import re
import time
from functools import reduce
from itertools import permutations

import pytest

from spark_tabular.llm.page_text import expression, extract_text, main_text, merged, page_tree, slot_evidence

STORY = " ".join(["A story that goes on for a while and tells what happened to everyone in town."] * 3)


def text_of(page, *others):
    """The page's text by the wrapper of a host that has it and the other pages."""
    constants, links = slot_evidence(reduce(merged, map(page_tree, [page, *others])))
    return main_text(page, constants, set(links))


@pytest.mark.parametrize("name", ["search-page", "social layout", "widget", "site-header"])
def test_a_name_around_the_article_does_not_hide_it(name):
    assert text_of(f"<div class='{name}'><h1>Title</h1><p>{STORY}</p></div><div>A note</div>").startswith(f"Title\n{STORY}")
    assert text_of(f"<div class='{name}'><article><p>Short article</p></article></div><div>A note</div>") == "Short article"


def test_a_form_around_the_page_does_not_hide_it():
    assert text_of(f"<form><nav>Home</nav><div><p>{STORY}</p></div><footer>Us</footer></form><div>A note</div>").startswith(STORY)
    assert text_of(f"<article><p>{STORY}</p><form><p>Your name</p></form></article>") == STORY


def test_quotes_count_only_around_values():
    assert text_of("<article><p title=don't>One</p><p>it's two</p><p title=\"a > b\">three</p></article>") == "One\nit's two\nthree"


@pytest.mark.parametrize("name", ["responses", "comments", "comment-list", "replies"])
def test_reader_comments_go_even_if_they_are_most_of_the_page(name):
    assert text_of(f"<div><p>Short article</p></div><section class={name}><p>{STORY}</p></section>") == "Short article"
    assert text_of(f"<article><p>Short article</p></article><ol class={name}><li><article class=comment>{STORY}</article></ol>") == "Short article"


def test_the_wrapper_finds_texts_that_never_change_on_two_pages():
    pages = [f"<div class=text><p>{STORY} Part {i}</p></div><div class=text><p>All rights are ours</p></div>" for i in range(2)]
    assert text_of(*pages) == f"{STORY} Part 0"
    # One page alone, or copies of it, can't tell; two pages that only differ in a date share their article.
    assert text_of(pages[0]).endswith("All rights are ours") and text_of(pages[0], pages[0]).endswith("All rights are ours")
    assert STORY in text_of(*[f"<div><p>{STORY}</p><p>Day {i}</p></div>" for i in range(2)])


def test_the_wrapper_finds_lists_of_links():
    pages = [f"<div class=a><p>{STORY}{i}</p></div><div class=b><p><a href=/>{'More to read ' * i}</a></p></div>" for i in range(1, 4)]
    assert text_of(*pages) == f"{STORY}1"


def test_wrapper_expressions():
    one, two = page_tree("<h1>a</h1><p>b</p><p>c</p>"), page_tree("<h1>a</h1><h2>x</h2><p>b</p>")
    assert expression(one) == "<h1>#</>(<p>#</>)+"
    assert expression(merged(one, two)) == "<h1>#</>(<h2>#</>)?(<p>#</>)+"
    assert expression(merged(page_tree("<p>a</p><h2>b</h2>"), page_tree("<h2>a</h2><p>b</p>"))) == "((<p>#</>)?(<h2>#</>)?)+"


def as_pattern(node):
    """The wrapper as a regular expression of Python over the page's elements."""
    return re.sub(r"<(\w*)>", r"(?:<\1>", expression(node).replace("</>", "</>)").replace("(", "(?:").replace("(?:?:", "(?:"))


def test_a_merged_wrapper_matches_every_page():
    draw = random.Random(3)
    pages = ["".join(f"<{t}>x</{t}>" for t in draw.choices(["h1", "h2", "p", "ul", "table"], k=draw.randint(1, 7))) for _ in range(60)]
    for start in range(0, 60, 3):
        some = pages[start : start + 3]
        for order in permutations(some):
            pattern = as_pattern(reduce(merged, map(page_tree, order)))
            for page in some:
                assert re.fullmatch(pattern, re.sub(r"</\w+>", "</>", page).replace("x", "#")), (pattern, page)


@pytest.mark.parametrize("part", ["<b ", "<div ", "<div>x", "</script ", '<a b="', "<svg ", "<p>a</p><h2>b</h2>", "<!-", "<div class=x "])
def test_time_grows_with_the_page(part):
    def took(times):
        start = time.process_time()
        main_text(part * times, *slot_evidence(page_tree(part * times)))
        return time.process_time() - start

    took(100)
    assert took(16_000) < 0.3 + 10 * took(4_000)


def test_hidden_elements_and_deep_pages():
    assert text_of("<p>a <svg><text>no</text></svg>b <svg/>c<select><option>no</select></p><p>d<svg>e</p>") == "a b c\nde"
    assert text_of("<div>" * 5_000 + "deep") == "deep"
    assert text_of("<ul><li>" * 3_000 + "deep") == "deep"


def test_wrappers_of_a_host_need_no_common_partition(spark):
    rows = [(i, "https://a.example/x", f"<div><p>{STORY} {i}</p></div><div><p>All rights are ours</p></div>", "x") for i in range(40)]
    rows += [(40, None, None, "x"), (40, None, None, "x"), (None, "https://b.example", "<p>Only page &amp; text", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(7)
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {i: f"{STORY} {i}" for i in range(40)} | {40: "", None: "Only page & text"}
    assert extract_text(pages).count() == 43
    assert len(json.dumps(reduce(merged, [page_tree(r[2] or "") for r in rows[:40]]))) < 2_000
