"""Labelled pages from which the extraction model learns.  All pages and texts are made up.

``data-main`` marks elements that hold main text, ``data-other`` elements inside them that don't.
Names of classes and roles follow common usage across publishing systems.
"""

from itertools import product

_P = "<p>The council met on Tuesday to discuss the new bridge, and the vote was close.</p>"
_LONG = (
    "<p>Residents had asked for a crossing since the old one closed, said the mayor. Work begins in spring, "
    "and the first traffic should pass within two years, if the budget holds.</p>"
)
_SHORT = "<p>It rained.</p>"
_LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport</a></li></ul>"
_BODY = f"{_P}{_LONG}{_SHORT}{_P}"
_SENTENCE = "Save up to half on selected items this week, while stocks last."
_COMMENT = "<p>I really think that this article is wrong about the bridge, and I live there.</p>"

#: Blocks beside the main text: (tag, names, content).
_OTHER = (
    ("nav", "nav navigation menu", _LINKS),
    ("header", "header masthead site-header", "<h2>The Daily Example</h2>" + _LINKS),
    ("div", "menu navbar top-menu", _LINKS),
    ("div", "breadcrumb breadcrumbs", "<a href='/'>Home</a> <a href='/n'>News</a>"),
    ("div", "ad ads advert advertisement", _SENTENCE),
    ("div", "banner promo sponsored sponsor", f"<p>{_SENTENCE}</p>"),
    ("aside", "sidebar aside widget", f"<h3>Most read</h3>{_LINKS}<p>{_SENTENCE}</p>"),
    ("div", "related recommended more-stories", f"<h3>Related stories</h3>{_LINKS}"),
    ("div", "cookie consent notice gdpr", "<p>We use cookies to improve your experience. By going on you accept this.</p>"),
    ("div", "notice alert popup modal", "<p>This site moves to a new address soon. Please update your bookmarks.</p>"),
    ("section", "comments comment discussion responses", f"<h3>Comments</h3>{_COMMENT}<div class='comment reply'>{_COMMENT}</div>"),
    ("div", "newsletter subscribe signup", "<p>Get our stories by mail every morning. Enter your address below.</p>"),
    ("form", "search form login", "<p>Tell us what you are looking for.</p><label>Search the site</label><input><button>Go</button>"),
    ("div", "share social sharing", "<a href='#'>Share</a> <a href='#'>Tweet</a>"),
    ("footer", "footer bottom", "&copy; example.com, all about bridges, roads and rivers since 1990."),
    ("header", "header top", "The Daily Example, news from all over town."),
    ("div", "comments replies", f"<div class='comment'>{_COMMENT}</div><div class='comment'>{_COMMENT}</div>"),
    ("div", "footer copyright", "Contact us by mail, or visit our office on Main Street."),
    ("footer", "footer site-footer copyright", "<p>Copyright 2020 The Daily Example. All rights reserved.</p>" + _LINKS),
)

#: Wrappers of the main text: (opening tags, closing tags).
_MAIN = (
    ("<article data-main>", "</article>"),
    ("<main data-main><article>", "</article></main>"),
    ("<main data-main>", "</main>"),
    ("<div class='content' data-main>", "</div>"),
    ("<div id='main' data-main><div class='post entry article'>", "</div></div>"),
    ("<section class='story body text' data-main>", "</section>"),
    ("<div data-main>", "</div>"),
)


def labelled_pages() -> list[str]:
    """Every wrapper of the main text with every kind of other block before, inside and after it."""
    title = "<h1>Council votes for a new bridge</h1>"
    more = (
        "<blockquote><p>We waited long for this.</p></blockquote><h2>What comes next</h2><ul><li>Plans</li><li>Works, from May</li></ul>"
        f"<div>{_P}</div><section>{_LONG}</section><div class='paragraph'>The works cost less than planned, said the builder.</div>"
        "<figure><figcaption>The old bridge</figcaption></figure><table><tr><th>Year</th><td>Cost</td></tr></table>"
    )
    wrappers = ("", "class='wrapper'", "class='container page'", "id='site'")
    pages = []
    for i, ((opening, closing), (tag, names, content), place) in enumerate(product(_MAIN, _OTHER, range(3))):
        name = names.split()[i % len(names.split())]
        naming = f" class='{name}'" if i % 2 else f" id='{name}'" if tag == "div" or i % 4 else ""
        other = f"<{tag}{naming} data-other>{content}</{tag}>"
        before, inside, after = (other if place == k else "" for k in range(3))
        page = f"{before}{opening}{title}{_BODY}{more if i % 5 < 3 else ''}{inside}{closing}{after}"
        wrapper = wrappers[i // 3 % 4]
        page = f"<div {wrapper}>{page}</div>" if wrapper else page
        # Some publishing systems put the whole page into one form.
        pages.append(f"<body><form method='post'>{page}</form></body>" if i % 7 == 3 else f"<body>{page}</body>")
    return pages
