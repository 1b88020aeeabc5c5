import random

from salesops.llm import pages


def texts(spark, rows):
    return {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


ARTICLE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home</li></ul></nav><div class="ad big">Buy!</div>
<article><header><h1>Head &amp; line</h1></header><p><b>One  <i>t</i>wo<br>three<p>a &lt; b &#233;
<aside>no</aside><div class='share'>Share</div><section id="comments"><p>First!</p></section></article>
<form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_article_without_what_surrounds_it(spark):
    rows = [(1, "http://a.example/x", ARTICLE), (2, None, None), (3, "no url", ""), (4, "http://b.example", "Just text & more < less"),
            (5, "http://b.example", "<p>cut <a href='x"), (6, "http://b.example", "<div>" * 3000 + "deep")]
    assert texts(spark, rows) == {1: "Head & line\nOne two three\na < b é", 2: "", 3: "", 4: "Just text & more < less", 5: "cut",
                                  6: "deep"}


def test_template_of_a_host_is_learned(spark):
    """No element or class names tell the parts of these made-up pages apart; only their texts vary."""
    rows = [(k, f"http://c.example/{k}", f"<body><div>Our shop, est. 1990</div><div><p>Story {k}</p><p>It went on {k * 7}.</p></div>"
             f"<div>Call us today</div></body>") for k in range(30)]
    got = texts(spark, rows)
    assert got == {k: f"Story {k}\nIt went on {k * 7}." for k in range(30)}


def test_headings_that_all_articles_share_stay(spark):
    rows = [(k, f"http://e.example/{k}", f"<article><h1>Dish {k}</h1><h2>Ingredients</h2><p>Flour, {k} eggs</p><h2>Method</h2>"
             f"<p>Stir {k} times.</p></article>") for k in range(100)]
    assert texts(spark, rows) == {k: f"Dish {k}\nIngredients\nFlour, {k} eggs\nMethod\nStir {k} times." for k in range(100)}


def test_copies_leave_other_pages_their_text(spark):
    """Most of these made-up pages are copies of three bodies under titles of their own; a few have a body of their own."""
    rows = [(k, f"http://f.example/{k}", f"<body><h1>Title {k}</h1><p>Body {k if k < 4 else f'copy {k % 3}'}</p><div>Call us</div></body>")
            for k in range(100)]
    assert texts(spark, rows) == {k: f"Title {k}\nBody {k if k < 4 else f'copy {k % 3}'}" for k in range(100)}


def test_mirrored_pages_keep_their_text(spark):
    assert set(texts(spark, [(k, "http://d.example", "<p>Same</p>") for k in range(20)]).values()) == {"Same"}


def test_parts_of_deeply_nested_pages_are_told_apart(spark):
    page = "<div>" * 80 + "<nav>Menu</nav><p>Teaser</p><article><p>Text</p><aside>More</aside></article><footer>Us</footer>"
    assert texts(spark, [(1, "http://g.example", page)]) == {1: "Text"}


def test_tree_matching():
    one, _ = pages.parse("<div><ul></ul><section></section><article></article></div>")
    two, _ = pages.parse("<div><article></article><section></section><article><p></p></article></div>")
    assert pages.match(one, two) == 4


def test_no_pages(spark):
    assert texts(spark, []) == {}


def test_class_words_never_take_the_article(spark):
    """Made-up pages of common designs, whose classes name what is beside the article on elements that hold it."""
    text, want = "<h1>Title</h1><p>A story of some length, told in a line.</p>", "Title\nA story of some length, told in a line."
    designs = [
        f'<main class="content has-sidebar">{text}</main>', f'<article class="post comments-open">{text}</article>',
        f'<div class="content-sidebar-wrap"><main>{text}</main><div class="sidebar">More</div></div>',
        f'<div class="sidebar-right"><div class="related">Also</div><article>{text}</article></div>',
        f'<a href="#c">Skip</a><div class="widget-area"><div class="text">{text}</div><nav>Menu</nav></div>',
        f'<article>{text}</article><section class="comments"><article class="comment"><p>{"I liked it. " * 50}</p></article></section>',
        f'<div class="layout-sidebar-left">{text}</div><div class="site-footer">Us</div>',
    ]
    got = texts(spark, [(k, f"http://h{k}.example", f"<body>{page}</body>") for k, page in enumerate(designs)])
    assert got == {k: ("Skip\n" if k == 4 else "") + want for k in range(len(designs))}


def test_inline_adverts_go(spark):
    page = ('<article><p>One <span class="ad">Buy <b>now</b> <span>!</span></span>two <b class="lead">three</b></p>'
            '<p>Four <span class="promo">unclosed</p><p>Five</p></article>')
    assert texts(spark, [(1, "http://i.example", page)]) == {1: "One two three\nFour\nFive"}


def test_pages_of_very_many_blocks_take_seconds():
    def page(n):
        return "<body>" + "".join(f"<div class='{'ab'[k % 2]}'><div>{k}</div></div>" for k in range(n)) + "</body>"

    (one, blocks), (two, _) = pages.parse(page(20_000)), pages.parse(page(30_001))
    assert [t for _, t in blocks] == [str(k) for k in range(20_000)]
    assert pages.match(one, two) == 6


def brute_match(one, other):
    """The most nodes that fit, trying every way to pair the children in order."""
    if one.label != other.label:
        return 0

    def best(a, b):
        if not a or not b:
            return 0
        return max(best(a[1:], b), best(a, b[1:]), brute_match(a[0], b[0]) + best(a[1:], b[1:]))

    return 1 + best(one.children, other.children)


def test_matching_equals_brute_force():
    draw = random.Random(4)

    def tree(depth):
        node = pages.Node(draw.choice("ab"))
        node.children = [tree(depth - 1) for _ in range(draw.randrange(4))] if depth else []
        return node

    for _ in range(200):
        one, other = tree(3), tree(3)
        assert pages.match(one, other) == brute_match(one, other)


def test_repeated_pages_and_columns_of_their_own(spark):
    rows = [(1, "http://j.example", "<p>Same</p>", 7, "x")] * 2
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host int, wrapper string")
    assert [tuple(r) for r in pages.extract(table).collect()] == [(1, "http://j.example", "Same", 4)] * 2
