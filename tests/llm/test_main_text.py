"""Main text survives, everything around it goes."""

import random
import re
from itertools import product

from clickflow.llm.main_text import LABELLED, extract_main_text, judge, main_text, trained_tree

ARTICLE = "<article><header><h1>A &amp; B</h1></header><p>First\n  <a href='/x'>part</a> of&nbsp;it.<p>Second<br>line <b>bold<p>End.</b></article>"
# Made-up pages for the test.
PAGE = (
    "<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var t='</p>';</script></head><body class='page'><header><p>Site name</p></header>"
    "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>News</a></ul></nav><!-- <p>hidden</p> --><div class='top-ad'>Buy now, very cheap things for all of you</div>"
    + ARTICLE
    + "<div id='comments'><p>I liked this article a lot and want to say so in many words.</p></div><aside><p>Also read</p></aside><form><p>Your mail</p></form>"
    "<div class='cookie notice'>We use cookies</div><footer>&copy; all</footer></body></html>"
)


def test_only_the_article_stays():
    tree = trained_tree()
    expected = "A & B\n\nFirst part of it.\n\nSecond line bold\n\nEnd."
    assert main_text(PAGE, tree) == expected
    assert main_text(ARTICLE[:-3], tree) == expected


def test_pages_without_semantic_markup():
    text = "This is a paragraph of a story with quite a few words in it, so that it looks like one. " * 2
    page = f"<table><tr><td><a href=1>Home</a></td><td><a href=2>About us</a></td></tr></table><div><p>{text}</p><p>{text}</p></div><div><a href=3>Imprint</a></div>"
    assert main_text(page, trained_tree()) == "\n\n".join([text.strip()] * 2)


def test_the_tree_fits_its_table():
    tree = trained_tree()
    assert all(judge(tree, row[:-1]) == bool(row[-1]) for row in LABELLED)
    for place in (-1, 0, 1):
        # Words and links decide in every place.
        for words, around in product([60, 150, 400], [(60, 0), (150, 0)]):
            assert judge(tree, (words, 0, *around, *around, place))
        for words, before, after in product([1, 3, 8], [(0, 0), (3, 1), (90, 0)], [(1, 1), (3, 1)]):
            assert not judge(tree, (words, 1, *before, *after, place))
    for words, before, after in product([1, 5, 20, 400], [(0, 0), (3, 1), (90, 0)], [(0, 0), (3, 1), (90, 0)]):
        assert judge(tree, (words, 0, *before, *after, 1))
    for words, before, after in product([1, 5, 20], [(0, 0), (3, 1), (12, 0)], [(0, 0), (3, 1), (12, 0)]):
        assert not judge(tree, (words, 0, *before, *after, -1))


def test_names_of_the_layout_hide_no_text():
    tree, expected = trained_tree(), "A & B\n\nFirst part of it.\n\nSecond line bold\n\nEnd."
    for wrapper in ("<div class='content-sidebar-wrap'>", "<div class='has-sidebar'>", "<form id='page'>", "<main class='has-sidebar'><div class='search share'>"):
        assert main_text(wrapper + ARTICLE + "</div></form></main>", tree) == expected
    assert main_text(ARTICLE.replace("<article>", "<article class='post has-sidebar'>"), tree) == expected
    text = " ".join(["word"] * 50)
    assert main_text(f"<div class='has-sidebar'><p>{text}<p>{text}<p>{text}</div>", tree) == "\n\n".join([text] * 3)
    # Teasers and comments are articles too, but not the page's.
    others = "<aside><article><p>Also read this</article></aside><div id='comments'><article class='comment-body'><p>I liked it</article></div>"
    assert main_text(ARTICLE + others, tree) == expected


def test_long_texts_beside_an_article_go():
    """Long comments, notices and footers; without an article on the page they may be its text."""
    tree, expected = trained_tree(), "A & B\n\nFirst part of it.\n\nSecond line bold\n\nEnd."
    for words, count in product([40, 60, 130, 500], [1, 3]):
        text = f"<p>{' '.join(['word'] * words)}</p>" * count
        for start, end in [("<div id='comments'>", "</div>"), ("<footer>", "</footer>"), ("<div class='cookie notice'>", "</div>"), ("<aside>", "</aside>")]:
            assert main_text(start + text + end + ARTICLE, tree) == main_text(ARTICLE + start + text + end, tree) == expected
    assert main_text(f"<div class='has-sidebar'>{text}</div>", tree)


def by_removal(page):
    """The article's text by regular expressions, for pages with one plain article."""
    article = re.sub(r"<(script|style)>.*?</\1>", "", re.search(r"<article>(.*?)</article>", page, re.S)[1], flags=re.S)
    blocks = re.split(r"</?(?:p|h1|h2|header|li|ul|div)>", article)
    return "\n\n".join(" ".join(re.sub(r"<[^>]*>", "", x).replace("&amp;", "&").split()) for x in blocks if re.sub(r"<[^>]*>|\s", "", x))


def test_equals_removal_on_plain_pages():
    """Pages built from parts in any order; one of them is very long."""
    pick = random.Random(9)

    def sentence():
        return " ".join(pick.choices(["one", "two &amp; three", "<b>four</b>", "<a href='/x'>five</a>", "six"], k=pick.randrange(6, 90)))

    tree = trained_tree()
    for size in [*[pick.randrange(1, 12) for _ in range(60)], 20_000]:
        inside = [f"<p>plain words first {sentence()}</p>" if pick.random() < 0.8 else f"<h2>plain heading here</h2><script>{sentence()}</script>" for _ in range(size)]
        around = [f"<nav><a href=1>{pick.randrange(99)}</a></nav>", f"<footer><p>{sentence()}</p></footer>", f"<div class='comments'><p>{sentence()}</p><p>{sentence()}</p></div>", f"<aside>{sentence()}</aside>"]
        pick.shuffle(around)
        page = f"<html><body>{around[0]}{around[1]}<article><h1>Title</h1>{''.join(inside)}</article>{around[2]}{around[3]}</body></html>"
        assert main_text(page, tree) == by_removal(page)


def test_lists_of_links_in_an_article_go():
    text = " ".join(["word"] * 50)
    links = "<ul><li><a href=1>One story</a><li><a href=2>Another story</a><li><a href=3>More</a></ul>"
    page = f"<nav><a href=0>Home</a></nav><article><h1><a href=4>The title</a></h1><p>{text}</p>{links}<p>{text}</p>{links}</article>"
    assert main_text(page, trained_tree()) == f"The title\n\n{text}\n\n{text}"


def test_articles_of_the_pages_come_out_whole(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet")
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|$)", page.html, re.S)[1]
        words = re.sub(r"<[^>]*>", " ", article).replace("&amp;", "&").replace("&quot;", '"').replace("&lt;", "<").replace("&gt;", ">").replace("&#39;", "'").replace("&#x27;", "'")
        assert found[page.page_id].text.split() == words.split()
        assert found[page.page_id].n_chars == len(found[page.page_id].text)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, "u", ""), (None, "u", "<p"), (2, "u", "plain"), (3, "u", "<article>&am"), (3, "u", "<article>&am")]
    table = spark.createDataFrame([(*row, "t") for row in rows], "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(table).collect()]
    assert found[:2] == [(1, "", 0), (1, "", 0)]
    assert found[4:] == [(3, "&am", 3)] * 2
    assert extract_main_text(table.limit(0)).count() == 0
