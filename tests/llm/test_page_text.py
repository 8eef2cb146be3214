"""Main texts of pages without semantic elements, of damaged pages and of very long ones; all pages are made up."""

import time

import numpy as np
import pytest

from berth.llm import page_text

WORDS = "the ship leaves port at noon and sails along a quiet coast where small towns wait for the evening light to fall".split()


def paragraph(random) -> str:
    return " ".join(random.choice(WORDS, 30)) + "."


def test_articles_without_semantic_elements(spark):
    random = np.random.default_rng(3)
    pages, want = [], {}
    for i in range(80):
        parts = [" ".join(random.choice(WORDS, 4)), *[paragraph(random) for _ in range(int(random.integers(2, 9)))]]
        want[i] = "\n".join(parts)
        menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "Cruises", "Contact"))
        article = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p}</p>" for p in parts[1:])
        note = f'<div class="comments"><p>{paragraph(random)}</p></div><div id="footer">All rights reserved</div>'
        pages.append((i, f'<html><body><div class="menu"><ul>{menu}</ul></div><div class="content">{article}</div>{note}</body></html>'))
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = {row["page_id"]: row["text"] for row in page_text.extract(df, page_text.learn(df)).collect()}
    assert got == want


@pytest.mark.parametrize(
    "page",
    ["<div " * 200_000, '<a href="' * 110_000, "<p class='x" * 90_000 + ">", "<div>" * 100_000 + "</p>x" * 100_000, "<svg>" * 200_000, "<!" * 500_000, "<p id" + " " * 1_000_000 + ">"],
    ids=["unclosed tags", "odd quotes", "single quotes", "nested elements", "unclosed drawings", "declarations", "spaces"],
)
def test_damaged_megabyte_is_read_in_seconds(page):
    start = time.monotonic()
    page_text.read_blocks(page)
    assert time.monotonic() - start < 20


def test_odd_markup():
    texts = lambda page: [block.text for block in page_text.read_blocks(page)]
    assert texts("<p>a < b<p>c &lt; d</p>e") == ["a < b", "c < d", "e"]
    assert texts('<p title="x > y">one<br>two</p><script>if (a < b) "</p>"</script>three') == ["one two", "three"]
    assert texts("<!-- <p>no</p> --><svg><text>no</text></svg><svg/>yes<select><option>no</select>") == ["yes"]
    assert texts("<svg>kept, as the drawing never ends") == ["kept, as the drawing never ends"]
    assert texts("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65; &#x42;") == ["� A B"]
    assert texts("") == texts("<p></p> \n") == []


def test_every_block_of_a_long_page_is_labelled():
    pages = [[page_text.Block(1, f"text {i}", 0.0) for i in range(n)] for n in (9_000, 3, 1)]
    together = page_text.BlockLabeller().scores(pages)
    alone = [page_text.BlockLabeller().scores([blocks])[0] for blocks in pages]
    assert [len(scores) for scores in together] == [9_000, 3, 1]
    assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(together, alone))


def test_learning_needs_no_prose(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "page_id long, html string")
    labeller = page_text.learn(df)
    page = f'<div class="menu"><a href="/">Home</a></div><div class="content"><p>{" ".join(WORDS)}.</p></div>'
    other = spark.createDataFrame([(1, page), (1, page)], "page_id long, html string")
    assert [row["text"] for row in page_text.extract(other, labeller).collect()] == [" ".join(WORDS) + "."] * 2
