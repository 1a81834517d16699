"""Hand-written HTML layouts, separate from the starter model's generated training data. All text is fictional."""

import pytest

from rotorwatch.llm.html_starter import starter_tree_model

TITLE = "The mill on the river"
FIRST_PARAGRAPH = "The old mill stood idle for forty years, until a group of neighbours bought it and mended the roof."
SECOND_PARAGRAPH = "Its wheel turns again on Sundays, and the flour, which is coarse and grey, sells out before noon."
THIRD_PARAGRAPH = "Next spring they mean to clear the weir, so that the stones can also run in a dry summer."
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
COMMENT_TEXT = "I visited last week with my children, and we liked it very much, although the path was muddy."
FOOTER_HTML = "<div>© 2024 The Valley Post. All rights reserved.</div>"

LAYOUTS = {
    "form around the page": f'<form id="page">{MENU_HTML}<div><h2>{TITLE}</h2>{ARTICLE_HTML}</div>{FOOTER_HTML}</form>',
    "wrapper named for its sidebar": (
        f'<div class="with-sidebar"><div class="sidebar">{MENU_HTML}</div><article><h2>{TITLE}</h2>{ARTICLE_HTML}</article></div>'
    ),
    "site name as the first heading": (
        f"<header><h1>The Valley Post</h1>{MENU_HTML}</header><article><header><h2>{TITLE}</h2></header>{ARTICLE_HTML}</article>"
    ),
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{ARTICLE_HTML}<tr><td colspan=2>{FOOTER_HTML}</table>",
    "bare body": f"<body>{MENU_HTML}<h1>{TITLE}</h1>{ARTICLE_HTML}{FOOTER_HTML}</body>",
    "line breaks": f"{MENU_HTML}<div><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}</div>{FOOTER_HTML}",
    "comments longer than the story": (
        f'<main><article><h1>{TITLE}</h1>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>'
        + f"<article><header><h3>A reader</h3></header><p>{COMMENT_TEXT}</p></article>"
        * 20
        + "</section></main>"
    ),
    "long comments under a lesser heading": (
        f'<div><h2>{TITLE}</h2>{ARTICLE_HTML}</div><div class="comments"><h2>Comments</h2>{f"<p>{COMMENT_TEXT}</p>" * 60}</div>'
    ),
    "advert inside the story": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="ad-slot"><p>Buy boots today, and save.</p></div>'
        f"<p>{SECOND_PARAGRAPH}</p><form><label>Your address</label><button>Join</button></form><p>{THIRD_PARAGRAPH}</p></article>"
    ),
    "a box for each paragraph": (
        f"<nav>{MENU_HTML}</nav><div><div><h1>{TITLE}</h1></div>"
        + "".join(
            f"<div><div><p>{text}</p></div></div>"
            for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH)
        )
        + f"</div>{FOOTER_HTML}"
    ),
    "attributes that only mention hiding": (
        f'<article><h1>{TITLE}</h1><p title="a hidden gem">{FIRST_PARAGRAPH}</p><p data-note=\'class="ad"\'>{SECOND_PARAGRAPH}</p>'
        f'<p hidden>{COMMENT_TEXT}</p><p style="display: none">{COMMENT_TEXT}</p><p aria-hidden="false">{THIRD_PARAGRAPH}</p></article>'
    ),
    "tags among the classes": (
        f'{MENU_HTML}<article class="post tag-social category-legal"><h2>{TITLE}</h2>{ARTICLE_HTML}</article>{FOOTER_HTML}'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(spark, layout):
    assert starter_tree_model(spark).main_texts([LAYOUTS[layout]]) == [
        " ".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])
    ]
