from __future__ import annotations

import random

import pytest

from tallyward.llm.html_text import extract_text
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, make_df, add_conflicting_columns

ONE = "The ferry left at dawn, as it always had, and the town, still half asleep, watched it go without a word."
SECOND_PARAGRAPH = "By noon, the harbour was empty, the gulls had moved on, and only the old crane kept turning in the wind."
STORY = f"<h1>Ferry</h1><p>{ONE}</p><p>Then.</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Ferry\n{ONE}\nThen.\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another headline, with commas, that links elsewhere</a>" * 12
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>Great piece, thanks, I read it twice, and then once more, just to be sure of it all.</p>"
    * 9
)

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": ("<nav>Home</nav><footer>Imprint</footer>", ""),
    "bare text": ("just  some\n text", "just some text"),
    "semantic layout": (
        f"<title>T</title><header>Site, news</header><nav>{LINK_LIST_HTML}</nav><article>{STORY}</article>"
        f"<aside>{COMMENTS_HTML}</aside><footer>{ONE}</footer>",
        TEXT,
    ),
    "named boxes": (
        f"<div id='header'>Site</div><div class='cookie-notice'>{ONE}</div><div class='post'>{STORY}</div>"
        f"<div class='sidebar'>{COMMENTS_HTML}</div><div id='comments'>{COMMENTS_HTML}</div>",
        TEXT,
    ),
    "nameless boxes, told apart by score": (
        f"<div>{LINK_LIST_HTML}</div><div>{STORY}</div><div>Imprint</div>",
        TEXT,
    ),
    "layout table": (
        f"<table><tr><td>{LINK_LIST_HTML}<td>{STORY}<tr><td>Imprint</table>",
        TEXT,
    ),
    "siblings continue the story": (
        f"<div>{LINK_LIST_HTML}</div><h1>Ferry</h1><div><p>{ONE}<p>Then.</div><div><p>{SECOND_PARAGRAPH}</div><p>Imprint",
        TEXT,
    ),
    "sections of one article": (
        f"<article><section>{STORY}</section><section>End</section></article>",
        f"{TEXT}\nEnd",
    ),
    "sections without an article": (
        f"<section>{STORY}</section><section>End</section><p>Imprint",
        f"{TEXT}\nEnd",
    ),
    "furniture inside the article": (
        f"<article>{STORY}<div class='ad'>Buy</div><form>Mail <button>Go</button></form>{LINK_LIST_HTML}"
        f"<p hidden>x</p><p style='display: none'>y</p><section class='comments'>{COMMENTS_HTML}</section></article>",
        TEXT,
    ),
    "wrappers that look like furniture": (
        f"<form><div class='with-sidebar'><div>{STORY}</div></div></form>",
        TEXT,
    ),
    "an article whose class looks like furniture": (
        f"<article class='post has-comments'>{STORY}</article><div id=comments>{COMMENTS_HTML}</div>",
        TEXT,
    ),
    "a short article beats long furniture": (
        f"<div class=ad>{ONE}</div><article><p>Hi.</article>",
        "Hi.",
    ),
    "scripts, styles and comments": (
        '<style>p{x:0}</style><script>var t="</p><p>no";</script><p title="a>b">a<!-- <p>no</p> -->b</p>',
        "ab",
    ),
    "references and inline tags": (
        "<p>a &amp;lt; <b>b</b>old&nbsp;&#233;&#x1F642; 1 < 2</p>",
        "a &lt; bold é🙂 1 < 2",
    ),
    "line breaks": ("<p>a<br>b<br> <br>c", "a b\nc"),
    "unclosed and stray tags": (
        "<article><p><b>a<br><p>a</i></div></p></b><P>b</article><footer>c",
        "a\na\nb",
    ),
    "cut off in a tag": ("<p>a</p><p class='x", "a"),
    "an absurd reference": (f"<p>a&#{'9' * 5000};", "a�"),
    "very deep": ("<div><span>" * 20_000 + ONE, ONE),
    "very long": (f"<article>{STORY * 5000}</article>", "\n".join([TEXT] * 5000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = make_df(
        spark,
        [(name, html) for name, (html, _) in CASES.items()],
        "name string, html string",
    )
    return dict(rows(extract_text(pages_df)))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_malformed_html_yields_trimmed_lines(spark):
    rng = random.Random(1)
    tags = "p div li td tr table a b article main form nav h1 svg br script".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += ["<a href=x>", "<b class=ad>", "<", "&", *" a,\n" * 9]
    pages_df = make_df(
        spark,
        [("".join(rng.choices(fragments, k=40)),) for _ in range(3000)],
        "html string",
    )
    for (text,) in rows(extract_text(pages_df)):
        assert not text or all(
            line and line == " ".join(line.split()) for line in text.split("\n")
        )


def test_preserves_rows_and_other_columns(spark):
    schema = "page_id long, text string, html string"
    pages_df = add_conflicting_columns(
        make_df(
            spark, [(1, "old", "<p>a"), (1, "old", "<p>a"), (None, None, None)], schema
        )
    )
    result_df = extract_text(pages_df)
    assert result_df.columns == ["page_id", "text", *INTERNAL_COLUMN_NAMES]
    assert_same_rows(
        result_df.select("page_id", "text"), [(1, "a"), (1, "a"), (None, "")]
    )
    assert extract_text(make_df(spark, [], schema)).count() == 0
