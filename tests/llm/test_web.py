"""Url rules, page texts and quoted conversations on rows made up for the tests."""

from __future__ import annotations

import html
import random
import time

from rookery.llm import page_text, quotes, url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.org", "", "block")]


def plain_verdict(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((k for k in (rest.find(c) for c in "/?#") if k >= 0), default=len(rest))
        host, tail = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = tail[: min((k for k in (tail.find(c) for c in "?#") if k >= 0), default=len(tail))]
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules(spark):
    draw = random.Random(4)
    urls = [None, "", "no scheme", "http://", "://x.net/en/", "HTTP://WWW.Example.NET/en/1?x=http://a.com/de/#y", "http://example.net", "http://net/", "http://notexample.net/en/", "x://a.org?/fr/"]
    urls += [
        f"http://{'.'.join(draw.choices(['a', 'b', 'www', 'example'], k=draw.randrange(4)) + [draw.choice(['net', 'com', 'org'])])}"
        f"/{'/'.join(draw.choices(['en', 'de', 'fr', 'x'], k=draw.randrange(4)))}{draw.choice(['', '/', '?q', '#f'])}"
        for _ in range(500)
    ]
    urls += ["http://a.example.net/en/same"] * 50
    more = [(".".join(draw.choices("ab", k=draw.randrange(3)) + ["com"]), "/" + draw.choice(["", "en", "en/x"]), "block") for _ in range(15)]
    rules = list({rule[:2]: rule for rule in RULES + more}.values())
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {k: plain_verdict(url, rules) for k, url in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


ARTICLE = "<h1>A &amp; B</h1><p>First  paragraph\n of the <b>story <a href='x'>here</a>.<br><p>Second one &eacute;.</p>"


def page(body: str) -> str:
    return (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
        '<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- note --><div class="ad">Buy now</div>'
        f'{body}<div id="comments"><p>A reader wrote this.</p></div><form><p>Your name</p></form><footer>&copy; Us</footer></body></html>'
    )


def test_main_text():
    expected = "A & B\nFirst paragraph of the story here.\nSecond one é."
    assert page_text.main_text(page(f"<article>{ARTICLE}</article>")) == expected
    assert page_text.main_text(page(f'<div class="post-12"><div class="with-sidebar">{ARTICLE}</div></div><aside>More</aside>')) == expected
    for text, result in ((None, ""), ("", ""), ("just text", "just text"), ("a < b", "a < b"), ("<p>x<p>y", "x\ny"), ("<<>><a<b", "<<>><a<b")):
        assert page_text.main_text(text) == result


def test_articles_in_parts_stay_whole(spark):
    # Invented articles whose text lies mostly in inner containers.
    long = "A long part of the story. " * 20
    head = "<h1>Headline</h1><p>The lead.</p>"
    parts = {
        "sections": f"<section>{long}</section><section class='more'>{long}</section>",
        "paragraphs": f"<div><p>{long}</p></div>" * 5,
        "table": f"<table><tr><td>{long}</td><td>{long}</td></tr></table><p>The end.</p>",
    }
    for name, inner in parts.items():
        expected = ["Headline", "The lead.", *[long.strip()] * inner.count(long), *["The end."] * (name == "table")]
        for around in ("<article>{}</article>", "<main><div>{}</div></main>", '<div class="story">{}</div><div class="extra"><p>Teaser.</p></div>'):
            assert page_text.main_text(page(around.format(head + inner))).split("\n") == expected, (name, around)
    rows = [(k, "http://h.example/1", page(f"<article>{head}{inner}</article>")) for k, inner in enumerate(parts.values())]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert all(r.text.startswith("Headline\nThe lead.\n") for r in found)


def test_short_pages_follow_their_host(spark):
    long = page(f'<div class="story">{ARTICLE * 5}</div><div class="extra"><p>Short teaser.</p></div>')
    short = page('<div class="story"><p>Brief.</p></div><div class="extra"><p>A teaser that is much longer than the story.</p></div>')
    rows = [(k, "http://h.example/1", long) for k in range(3)] + [(3, "http://h.example/2", short), (4, None, None), (5, "http://other.example", short)]
    found = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3].text == "Brief." and found[3].n_chars == 6
    assert found[4].text == "" and found[4].n_chars == 0
    assert found[5].text.startswith("A teaser")
    assert page_text.extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_articles_keep_their_text_on_odd_pages():
    # Invented pages with markup that hides articles from careless readers.
    text = "A sentence of the story that goes on for a while. " * 3
    story = f"<p>{text}</p><p>{text}</p>"
    body = "\n".join([text.strip()] * 2)
    cases = {
        "self-closed drawing": (f"<article><h1>Title</h1><svg width='1'/>{story}</article>", f"Title\n{body}"),
        "custom element": (f"<article><h1>Title</h1><button-group>Of</button-group>{story}</article>", f"Title\nOf\n{body}"),
        "one form around all": (f"<form id='aspnetForm'><nav>Menu</nav><h1>Title</h1>{story}</form>", f"Title\n{body}"),
        "named after its neighbour": (f"<div class='content-with-sidebar'><h1>Title</h1>{story}</div>", f"Title\n{body}"),
        "header of the entry": (f"<article><h1 class='entry-header'>Title</h1>{story}</article>", f"Title\n{body}"),
        "header in a box": (f"<div class='post'><div class='article-header'><h1>Title</h1></div>{story}</div>", f"Title\n{body}"),
        "quoted bracket": (f"<article><h1 title='a > b' data-x=\"<p>\">Title</h1>{story}</article>", f"Title\n{body}"),
        "stray quote": (f"<article><h1 don't>Title</h1><p>It's {text}</p></article>", f"Title\nIt's {text.strip()}"),
        "unclosed notice": (f"<div class='cookie-banner'>We use them.</div><article>{story}</article>", body),
    }
    for name, (page_html, expected) in cases.items():
        assert page_text.main_text(f"<html><body>{page_html}</body></html>") == expected, name


def test_generated_articles():
    """Articles built from known blocks, with inline tags, references and clutter between them."""
    rng = random.Random(8)
    words = "river town evening bridge north valley caf&eacute; R&amp;D 5&nbsp;km &lt;tag&gt;".split(" ")
    inline = ["<b>{}</b>", "<a href='/x?a=1&b=2'>{}</a>", "<span class=x>{}</span>", "{}<!-- <p> -->", "{}<br/>", "<i>{}</i >"]
    clutter = ["<nav><p>Menu</p></nav>", "<aside>Other news</aside>", "<div class='ad-slot'>Buy</div>", "<script>if (a<b) x='</p>'</script>",
               "<div class='share-buttons'><a>Share</a></div>", "<form><input name=q></form>", "<svg><text>x</text></svg>", "<div id=comments><p>Nice one</p></div>"]
    wrap = ["<p>{}</p>", "<p>{}", "<div><p>{}</p></div>", "<section><div>{}</div></section>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>", "<h2>{}</h2>"]
    for _ in range(200):
        parts, expected = [], []
        for _ in range(rng.randint(3, 12)):
            chosen = [rng.choice(words) for _ in range(rng.randint(5, 30))]
            marked = [rng.choice(inline).format(w) if rng.random() < 0.1 else w for w in chosen]
            parts.append(rng.choice(wrap).format((" ", "\n  ")[rng.random() < 0.3].join(marked)))
            expected.append(" ".join(html.unescape(" ".join(chosen)).split()))
            if rng.random() < 0.4:
                parts.append(rng.choice(clutter))
        found = page_text.main_text(page(f"<article>{''.join(parts)}</article>"))
        assert found.split("\n") == expected


def test_time_grows_with_the_page():
    def seconds(depth: int) -> float:
        text = "<div>some text".join([""] * depth) + "</p></li>" * depth
        start = time.perf_counter()
        page_text.main_text(text)
        return time.perf_counter() - start

    seconds(100)
    assert min(seconds(16_000) for _ in range(3)) < 16 * max(min(seconds(4_000) for _ in range(3)), 0.01)


def test_pages_without_host_and_clashing_columns(spark):
    a, b = page("<div class='a'><p>First page.</p></div>"), page("<div class='b'><p>Second page, longer.</p></div><div class='a'><p>No.</p></div>")
    rows = [(1, None, a, "h", 1), (1, None, a, "h", 1), (2, "", b, "h", 1), (3, "no host", "<p>" + "word " * 200_000, "h", 1)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, text int")).collect()
    texts = sorted((r.page_id, r.text[:30]) for r in found)
    assert texts == [(1, "First page."), (1, "First page."), (2, "Second page, longer."), (3, "word word word word word word ")]
    assert max(r.n_chars for r in found) == 999_999


def test_replies_follow_what_they_quote(spark):
    # An invented thread: 3 answers 1, and 4 answers 3 while quoting 1 through it.
    rows = [
        (1, 0, "user", "How do I start?\nThanks"),
        (1, 1, "assistant", "Read the guide.\n\n> How do I start?\n> Thanks"),
        (1, 2, "user", "Unrelated note"),
        (1, 3, "user", "Which guide?\n\nOn Monday the helper wrote:\n> READ  the guide.\n>> How do I start?\n>> Thanks"),
        (1, 4, "assistant", "> Which guide?\nThe long one.\n> > Read the guide."),
        (1, 5, "user", "> never said\nHello"),
        (2, 0, "user", "Which guide?"),
        (2, 1, None, None),
        (None, 3, "user", "> x"),
        (3, 0, "user", "same"),
        (3, 0, "user", "same"),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    linked = quotes.link_replies(messages)
    assert linked.count() == len(rows)
    found = {r.turn: r for r in linked.where("conv_id = 1").collect()}
    assert {turn: row.parent_turn for turn, row in found.items()} == {0: None, 1: 0, 2: None, 3: 1, 4: 3, 5: None}
    assert [(found[k].thread_turn, found[k].depth, found[k].place) for k in (0, 1, 3, 4)] == [(0, k, k) for k in range(4)]
    assert found[3].text == "Which guide?" and found[4].text == "The long one."
    assert quotes.link_replies(messages.limit(0)).count() == 0


def test_only_lines_above_a_quote_introduce_it(spark):
    # Invented messages.
    rows = [
        (0, "Then my colleague wrote:\nnothing at all.", "Then my colleague wrote:\nnothing at all."),
        (1, "It ends so.\n\nShe wrote:", "It ends so.\n\nShe wrote:"),
        (2, "Yes.\nShe wrote:\n\n> Is it so?", "Yes."),
        (3, "> He wrote:\n>\n>> Hm\nHe wrote:\r\n\r\nNo.", "He wrote:\n\nNo."),
        (4, "\n\nHe wrote:\n> >\n> a\n\nb", "b"),
    ]
    messages = spark.createDataFrame([(1, k, "user", text) for k, text, _ in rows], "conv_id bigint, turn bigint, role string, text string")
    assert {r.turn: r.text for r in quotes.link_replies(messages).collect()} == {k: own for k, _, own in rows}


def test_quotes_come_from_the_latest_source(spark, monkeypatch):
    monkeypatch.setattr(quotes, "TURNS_TOGETHER", 4)
    # An invented conversation in which short messages repeat.
    texts = {1: "Thanks", 2: "How?\n\nThanks", 9: "Thanks", 10: "> Thanks\nWelcome", 11: "> How?\n>\n> Thanks\nSo.", 30: "> thanks\nThanks", 31: "> Thanks\n!"}
    messages = spark.createDataFrame([(1, k, "user", text) for k, text in texts.items()], "conv_id bigint, turn bigint, role string, text string")
    found = {r.turn: r.parent_turn for r in quotes.link_replies(messages).collect()}
    assert found == {1: None, 2: None, 9: None, 10: 9, 11: 2, 30: 9, 31: 30}


def test_places_follow_the_reply_tree(spark, monkeypatch):
    """Thread, depth and place equal those read from the whole path of every message."""
    monkeypatch.setattr(quotes, "TURNS_TOGETHER", 7)
    draw = random.Random(6)
    parents = {(1, k): draw.choice([None, *range(k)]) if k % 9 else None for k in range(80)}
    parents |= {(2, k): k - 1 if k else None for k in range(150)} | {(3, k): 0 if k else None for k in range(40)}
    paths = {}
    for (conv, turn), parent in parents.items():
        paths[conv, turn] = [*([] if parent is None else paths[conv, parent]), turn]
    expected, places = {}, {}
    for (conv, turn), path in sorted(paths.items(), key=lambda item: (item[0][0], item[1])):
        place = places[conv, path[0]] = places.get((conv, path[0]), -1) + 1
        expected[conv, turn] = (path[0], len(path) - 1, place)
    messages = spark.createDataFrame(list(parents), "conv_id bigint, turn bigint")
    links = spark.createDataFrame([(*k, p) for k, p in parents.items() if p is not None], "conv_id bigint, turn bigint, parent_turn bigint")
    placed = quotes.reply_places(messages, links)
    assert {(r.conv_id, r.turn): (r.thread_turn, r.depth, r.place) for r in placed.collect()} == expected
    assert "array" not in placed.schema.simpleString()
