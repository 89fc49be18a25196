from __future__ import annotations

import pytest

from leakless.llm.extraction import extract_main_text, main_text

RUSSIAN = "Утром жители города собрались на площади, чтобы послушать первую часть рассказа о старой мельнице."
FEW_STOP_WORDS = "Ingredients: flour, butter, sugar, eggs, vanilla, cinnamon, almonds, raisins, lemon peel, baking powder."
PROSE = "This is the first part of the story and it was written for the people of the town, in the morning."


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p", ""),
    ("<article><h1>Title</h1><p>One<p>Two &amp; three<br>four</article>", "Title One Two & three four"),
    ("<article>a<b>b</b>\n &lt;c&gt;&nbsp;d</article>", "ab <c> d"),
    (f"<nav><a href=/>Home</a></nav><article><p>{PROSE}</p><p>Short.</p></article><footer>{PROSE}</footer>", f"{PROSE} Short."),
    (f"<div class='cookie-notice'>{PROSE}</div><div><p>{PROSE}</p><p>End.</p></div>", f"{PROSE} End."),
    (f"<article><p>{PROSE}</p><div id=comments><p>{PROSE}</p></div><script>var t='</p>'</script><p>End", f"{PROSE} End"),
    (f"<article><header><h1>Title</h1></header><p>{PROSE}</p><form>Name</form></article>", f"Title {PROSE}"),
    (f"<p>{PROSE}</p><ul><li><a href=x>{PROSE}</a></li></ul>", PROSE),
    (f'<article><p title="a > b">{PROSE}</p><!-- <p>no</p> --></article>', PROSE),
    *[(f'<div class="{name}"><article><p>{PROSE}</p></article></div>', PROSE) for name in ("overflow-hidden", "site has-sidebar", "long-form", "widget")],
    *[(f'<div class="{name}"><p>{PROSE}</p></div>', PROSE) for name in ("overflow-hidden", "site has-sidebar", "long-form")],
    *[(f'<div class="{name}"><p>{PROSE}</p></div>', "") for name in ("wide sidebar", "site-footer", "commentsArea", "hidden")],
    *[(f"<{name}><article><p>{PROSE}</p></article></{name}>", "") for name in ("nav", "aside", "footer", "form")],
    (f"<ul><li><a href=/>Главная</a></ul><p>{RUSSIAN}</p><p>{RUSSIAN}</p><p>Конец.</p><footer>{PROSE}</footer>", f"{RUSSIAN} {RUSSIAN} Конец."),
    (f"<p><a href=/>Home</a></p><p>{FEW_STOP_WORDS}</p><p>Short.</p><p>{PROSE}</p>", f"{FEW_STOP_WORDS} Short. {PROSE}"),
    (f"<p>{PROSE}</p><p>{PROSE}</p><p><a href=/>Home</a></p><p>{FEW_STOP_WORDS}</p><p><a href=/>Next</a></p>", f"{PROSE} {PROSE}"),
    (f"<main><article><p>{PROSE}</p></article><div id=comments><article class=comment><p>No.</p><p>{PROSE}</p></article></div></main>", PROSE),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_markup_that_never_closes_takes_linear_time():
    for html in ('<a "' * 50_000, "<" * 100_000, '<p class="' * 50_000, "<script>" * 20_000, "<!--" * 50_000):
        main_text(html)


def test_table(spark):
    pages = spark.createDataFrame([(1, f"<article>{PROSE}", "clash"), (2, None, None)], "page_id int, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: PROSE, 2: ""}
    assert extract_main_text(pages.limit(0)).count() == 0
