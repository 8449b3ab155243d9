from tidemark.llm import jobs
from tidemark.llm.pages import extract, main_text, unimportant_branches

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><h1>The &amp; title</h1><p>First <b>bold</b>
   text<br>more<p>Second &eacute;<script>var x = "</p>";</script><ul><li>a<li>b</ul>
<form><input name=q>Search</form></article><section id='comments'><p>Nice!</p></section></main>
<aside>Other</aside><div class="ad">Buy</div><footer>&copy; us</footer></body></html>"""


def test_article_is_extracted():
    assert main_text(PAGE, set()) == "The & title\n\nFirst bold text more\n\nSecond é\n\na\n\nb"


def test_names_count_as_a_whole():
    story = "<h1>Title</h1><p>A story of some length</p>"
    for page in (f"<body class='has-sidebar'>{story}", f"<div class='content no-comments'>{story}</div>",
                 f"<body class=sidebar>{story}", f"<article class='widget'>{story}</article>", f"<form>{story}</form>",
                 f"<div class='widget'>{story}</div><div class='left-sidebar'>Other</div>",
                 f"{story}<div class='comments'><p>{'Nice! ' * 500}</div><form>Search</form><div class='cookie-notice'>Hm</div>"):
        assert main_text(page, set()) == "Title\n\nA story of some length"
    assert main_text("<h1>Title</h1><div class='widget'>A story</div>", set()) == "Title\n\nA story"


def test_teasers_do_not_replace_the_story():
    teasers = "".join(f"<article>Teaser {i}</article>" for i in range(9))
    assert main_text(f"<div>The whole story</div>{teasers}", set()).startswith("The whole story\n\nTeaser 0")
    assert main_text("<div>Welcome</div><article>The whole story</article>", set()) == "The whole story"


def test_broken_markup():
    assert main_text("", set()) == ""
    assert main_text("plain &lt; text", set()) == "plain < text"
    assert main_text("<p>a < b<p>c</b> d</div><p class='x", set()) == "a < b\n\nc d"
    assert main_text("<p>x<!-- never closed", set()) == "x"
    assert main_text("<script>a", set()) == ""
    assert main_text("<div>" * 3000 + "deep", set()) == "deep"


def test_branches_that_repeat_across_a_site_are_removed(spark):
    rows = [(i, f"https://a.example/{i}", f"<div class='top'><p>Welcome to our site</p></div><div class='body'><p>Story number {i}"
             f"</p></div>") for i in range(30)]
    # too few pages to tell, no host, nothing at all, the same page twice
    rows += [(100, "https://b.example/", rows[0][2]), (101, None, "<p>x</p>"), (102, "https://a.example/", None), (102, "", "")] * 2
    pages = spark.createDataFrame([(*r, "u") for r in rows], "page_id bigint, url string, html string, text string")
    assert unimportant_branches(pages).collect() == [("a.example", ["/div.top/p"])]
    got = extract(pages).collect()
    assert len(got) == len(rows)
    texts = {r["page_id"]: r["text"] for r in got}
    assert all(texts[i] == f"Story number {i}" for i in range(30))
    assert texts[100] == "Welcome to our site\n\nStory number 0" and texts[101] == "x" and texts[102] == ""
    assert extract(pages.where("false")).count() == 0


def test_copies_and_fixed_headings_stay(spark):
    def story(i, tag):
        return (f"<div class='top'><p>Welcome</p></div><{tag}><h1>Soup {i}</h1><h2>Ingredients</h2><ul><li>Leek {i}</ul>"
                f"<p class='note'>Serve hot</p></{tag}>")
    rows = [(i, "https://copies.example/", "<div><h1>One page</h1><p>Many times</p></div>") for i in range(40)]
    rows += [(100 + i, "https://article.example/", story(max(0, i - 180), "article")) for i in range(200)]
    rows += [(300 + i, "https://div.example/", story(max(0, i - 180), "div")) for i in range(200)]
    got = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {got[i] for i in range(40)} == {"One page\n\nMany times"}
    for i in range(200):
        n = max(0, i - 180)
        assert got[100 + i] == got[300 + i] == f"Soup {n}\n\nIngredients\n\nLeek {n}\n\nServe hot"


def test_menus_and_notices_are_rated_too(spark):
    rows = [(i, "https://a.example/", f"<nav><a>Home</a></nav><form><p>Please log in to read all of our many stories</p></form>"
             f"<div class='widget'>Story {i}</div>") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert sorted(unimportant_branches(pages).first()["branches"]) == ["/form/p", "/nav"]
    assert {r["text"] for r in extract(pages).collect()} == {f"Story {i}" for i in range(30)}


def test_whole_table(spark, corpus):
    got = jobs.page_texts(spark, corpus).collect()
    html = {r["page_id"]: r["html"] for r in jobs.table(spark, corpus, "pages").collect()}
    assert len(got) == len(html)
    for r in got:
        assert r["n_chars"] == len(r["text"])
        assert bool(r["text"]) == ("<article><h1>" in (html[r["page_id"]] or ""))
        assert "©" not in r["text"] and "track(" not in r["text"]


def test_the_style_tree_finds_the_main_part():
    """Neither tags nor names tell the story from the rest here; only the ratings do."""
    page = ("<body><div class='x'><p>Our shop is open all day</div><div class='y'><h1>A walk</h1><p>We left at nine.<p class='end'>"
            "Thank you for reading</div><div class='z'><p>Call us</div>")
    low = {"/body/div.x/p", "/body/div.y/p.end", "/body/div.z/p"}
    assert main_text(page, low) == "A walk\n\nWe left at nine.\n\nThank you for reading"
    assert "shop" in main_text(page, set()) and "Call us" in main_text(page, set())
