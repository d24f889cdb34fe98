"""Tests for main text extraction. All pages defined here are synthetic, including the malformed HTML."""

import html
import random
import re
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farehouse.llm import jobs
from farehouse.llm.wrappers import Shape, Slot, PageTemplate, main_texts, match_trees
from tests.llm.corpus import generate_words


def generate_sentence(rng: random.Random, num_words: int = 30) -> str:
    return " ".join(generate_words(rng, num_words))


def generate_unmarked_page(rng: random.Random) -> tuple[str, str]:
    """Return a page with no markup identifying the article, along with its expected main text."""
    blocks = [generate_sentence(rng, 4)] + [
        generate_sentence(rng) for _ in range(rng.randint(2, 6))
    ]
    links = "".join(
        f"<div><a href='/x'>{generate_sentence(rng, 3)}</a></div>" for _ in range(4)
    )
    optional_banner = "<div><p>Today only</p></div>" * (rng.random() < 0.5)
    body = f"<h1>{blocks[0]}</h1><p>By our staff</p>" + "".join(
        f"<p>{block}" for block in blocks[1:]
    )
    disclaimer = "We are not liable for anything at all. " * 60
    page = f"<body><div>The Daily Test</div>{optional_banner}<div>{links}</div><div>{body}</div><div>{disclaimer}</div>"
    return page, "\n".join(blocks)


def test_tree_matching_preserves_order_and_maximises_matched_nodes():
    slot = Slot("r")
    slot.children = [Slot("a"), Slot("b"), Slot("c")]
    slot.children[2].children = [Slot("x"), Slot("y")]
    shape = Shape("r", (Shape("c", (Shape("x"), Shape("y"))), Shape("a"), Shape("b")))
    assert match_trees(slot, shape) == (4, [(2, 0)])
    assert match_trees(slot, Shape("r", (Shape("c"), Shape("a"), Shape("b")))) == (
        3,
        [(0, 1), (1, 2)],
    )
    assert match_trees(slot, Shape("other", shape.children)) == (0, [])


def random_shape(rng: random.Random, label: str, depth: int) -> Shape:
    labels = rng.choices("abc", k=rng.randint(0, 6) if depth else 0)
    return Shape(
        label,
        tuple(random_shape(rng, child_label, depth - 1) for child_label in labels),
    )


def slot_of(shape: Shape) -> Slot:
    slot = Slot(shape.label)
    slot.children = list(map(slot_of, shape.children))
    return slot


def reference_tree_match_size(left_tree: Shape, right_tree: Shape) -> int:
    if left_tree.label != right_tree.label:
        return 0
    scores = Counter()
    for (row, left), (column, right) in product(
        enumerate(left_tree.children), enumerate(right_tree.children)
    ):
        match_score = scores[row - 1, column - 1] + reference_tree_match_size(
            left, right
        )
        scores[row, column] = max(
            match_score, scores[row - 1, column], scores[row, column - 1]
        )
    return 1 + max(scores.values(), default=0)


def test_tree_matching_agrees_with_dynamic_programming_reference():
    rng = random.Random(8)
    for _ in range(500):
        left, right = random_shape(rng, "r", 3), random_shape(rng, "r", 3)
        match_size, pairs = match_trees(slot_of(left), right)
        child_match_size = sum(
            reference_tree_match_size(left.children[row], right.children[column])
            for row, column in pairs
        )
        assert (
            match_size == 1 + child_match_size == reference_tree_match_size(left, right)
        )
        assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))


def test_extracts_full_text_from_pages_with_thousands_of_distinct_siblings():
    names = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    pages = [
        "<main>" + "".join(f"<p class=x{name}>{page} {name}" for name in names[page:])
        for page in range(2)
    ]
    assert PageTemplate(pages).main_texts() == [
        "\n".join(f"{page} {name}" for name in names[page:]) for page in range(2)
    ]


def test_constant_nodes_are_detected_as_boilerplate_without_markup_hints():
    rng = random.Random(9)
    pages, texts = zip(*(generate_unmarked_page(rng) for _ in range(6)))
    assert PageTemplate(pages).main_texts() == list(texts)
    assert "not liable" in PageTemplate(pages[:1]).main_texts()[0]


def test_removes_line_shared_by_all_articles_and_keeps_line_shared_by_some():
    rng = random.Random(10)
    texts = [
        (
            f"{generate_sentence(rng)}\nOften said."
            if index < 6
            else generate_sentence(rng)
        )
        for index in range(10)
    ]
    pages = [
        f"<article><p>{text.replace(chr(10), '<p>')}<p>Please subscribe.</article>"
        for text in texts
    ]
    assert PageTemplate(pages).main_texts() == texts


def test_article_duplicated_on_every_page_is_not_boilerplate():
    pages = [
        f"<div class=ad>offer {n}</div><article><p>One story.</p><p>Its end.</p></article>"
        for n in range(9)
    ]
    assert PageTemplate(pages).main_texts() == ["One story.\nIts end."] * 9


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#33; &copy &eacute;&nbsp;\n\t x</p>", "a &lt; b! © é x"),
        (
            "<P>one<b>word<br>next<p>1 < 2 <i title='a>b'>and</i> 3<!-- <p>no --></p>",
            "oneword\nnext\n1 < 2 and 3",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</SCRIPT><style>p{}</style><svg/>yes<script>never closed",
            "yes",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one\ntwo\na\nb\nc",
        ),
        (
            "<body class='has-sidebar'><header>Site</header><nav>Menu</nav><div id='cookieBanner'>Accept</div><main>"
            "<article><header><h1>Title</h1></header><p>Text with <a href=x>a link</a>.</p><div class='ad'>Buy</div>"
            "<form>Sign in</form><p hidden>unseen</p><footer>Filed</footer></article>"
            "<section id='comments'><article>"
            + "A long comment. " * 50
            + "</article></section></main>"
            "<aside>More</aside><footer>Legal</footer>",
            "Title\nText with a link.",
        ),
        (
            "<form><div class='with-sidebar'><article><h1>All</h1>wrapped</article></div></form>",
            "All\nwrapped",
        ),
        ("<nav>Only</nav><article></article><footer>chrome</footer>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("plain <a " + "b=" * 50_000, "plain"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, text):
    assert PageTemplate([page]).main_texts() == [text]


def test_splits_large_host_into_cohorts_and_keeps_edge_case_rows(spark):
    rng = random.Random(11)
    rows = [
        (page_id, f"https://big.example/{page_id}", *generate_unmarked_page(rng))
        for page_id in range(100)
    ]
    long_page_blocks = [generate_sentence(rng, 3) for _ in range(20_000)]
    rows += [
        rows[0],
        (None, None, None, ""),
        (None, "no host", "<p>Alone</p>", "Alone"),
    ]
    rows += [
        (
            1,
            "https://long.example",
            "<p>".join(long_page_blocks),
            "\n".join(long_page_blocks),
        ),
        (2, "https://big.example/", "", ""),
    ]
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    )
    result_df = main_texts(
        pages_df.withColumns({"text": lit(1), "host": lit(2)}), cohort_pages=25
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert main_texts(pages_df.limit(0)).collect() == []


def test_boilerplate_is_detected_per_host_regardless_of_cohort_size(spark):
    rng, rows = random.Random(13), []
    for page_id in range(100):
        blocks = [generate_sentence(rng)] + ["Often said."] * (page_id < 85)
        page = "<article><p>" + "<p>".join(
            blocks + ["Please subscribe."] * (page_id >= 7)
        )
        rows.append(
            (page_id, f"https://big.example/{page_id}", page, "\n".join(blocks))
        )
    rows += [(page_id, *rows[0][1:]) for page_id in range(100, 200)]
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    )
    texts_by_id = {
        row.page_id: row.text for row in main_texts(pages_df, cohort_pages=3).collect()
    }
    assert texts_by_id == {page_id: text for page_id, _, _, text in rows}


def test_job_extracts_text_blocks_of_every_article(spark, data_root):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist()
    texts_by_id = {
        row.page_id: row.text
        for row in jobs.page_texts(spark, data_root / "sf0.01").collect()
    }
    assert texts_by_id == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }


@pytest.mark.parametrize(
    "intruder",
    [
        "<video src=a.mp4>",
        "<object data=a><object data=b>old browser</object>older browser</object>",
        "<svg><svg/><svg><text>x</text></svg><text>y</text></svg>",
        "<script src=/js/>var a = 1;</script>",
        '<script src="a.js"/>',
        "<noframes>No frames.</noframes>",
        "<div style='DISPLAY : NONE'>unseen</div>",
        "<span hidden>unseen <span>and</span><br>unread</span>",
        "<span hidden>",
        " <ins class='ad'><b class=big>Buy</b> now</ins> ",
        "<a class=sponsored href=/x><div>Buy now</div></a>",
    ],
)
def test_removes_non_content_elements_without_losing_article_text(intruder):
    assert PageTemplate(
        [f"<article><p>One.</p>{intruder}<p>Two.</p></article>"]
    ).main_texts() == ["One.\nTwo."]


def test_keeps_inline_phrase_with_boilerplate_class_unless_hidden():
    first_paragraph = "<a class=related href=/x>Last week</a> we <span style='display:none'>never </span>wrote."
    page = f"<article><p>{first_paragraph}<p>Mind the <b class=notice>gap</b><p><i class=share></i>The end.</article>"
    assert PageTemplate([page]).main_texts() == [
        "Last week we wrote.\nMind the gap\nThe end."
    ]
