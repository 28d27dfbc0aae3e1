"""All pages and reader comments in these tests are synthetic."""

import html
import re

import pyarrow as pa
import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support import row_multiset, get_physical_plan, rows, read_table_rows
from tillroll.llm import queries, templates
from tillroll.session import settings

NOTICE = "Everything on this site is given without any warranty."


def pages(spark, data):
    urls, sources = zip(*data) if data else ([], [])
    columns = [
        pa.array(range(len(data)), pa.int64()),
        *(pa.array(c, "string") for c in (urls, sources)),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["page_id", "url", "html"]))
    )


def extract_main_texts(spark, data):
    return [
        text
        for _, _, text in sorted(rows(templates.extract_main_text(pages(spark, data))))
    ]


def article(n):
    return [prose(4, f"title {n}"), *(prose(12, f"{n}/{k}") for k in range(1 + n % 3))]


def opaque_page(n):
    """Build a page with no semantic markup, whose footer and comments are longer than its article."""
    title, *paragraphs = article(n)
    comments = "".join(
        f'<div class="k7"><div class="k8">{prose(1, f"{n} by {k}")}</div>'
        f"<p>{prose(40, f'{n} says {k}')}</p><div>Reply</div></div>"
        for k in range(n % 4)
    )
    return f"""<body><div class="k1"><div><a href="/">Home</a></div><div>Welcome</div></div>
        <div class="k2" id="post-{n}"><h1>{title}</h1><div class="k3">
        <div class="k4">{prose(20, f"advert {n % 2}")}</div>
        {"".join(f"<p>{text}" for text in paragraphs)}<p>{NOTICE}</div>
        <div class="k6">{comments}</div></div><div class="k5"><p>{prose(90, "small print")}</div>"""


def test_template_identifies_article_without_semantic_markup(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(templates, "PAGES_PER_PIECE", 4)
    data = [(f"HTTPS://me@One.example:80/{n}", opaque_page(n)) for n in range(24)]
    assert extract_main_texts(spark, data) == ["\n".join(article(n)) for n in range(24)]
    assert extract_main_texts(spark, data[:1]) != ["\n".join(article(0))]


def test_infers_template_for_rare_layout_on_large_host(spark):
    def make_page(n, extra_html=""):
        return (
            "<nav>Menu</nav>"
            + "".join(f"<p>{text}</p>" for text in article(n))
            + extra_html
        )

    sources = [*map(opaque_page, range(24)), *map(make_page, range(24, 600))]
    # Duplicates of an article also form a rare equivalence class, but must keep their text.
    sources += [make_page(600, "<blockquote>Quoted</blockquote>")] * 5
    expected = [*map(article, range(600)), *[[*article(600), "Quoted"]] * 5]
    actual = extract_main_texts(
        spark, [("//one.example", source) for source in sources]
    )
    assert actual == ["\n".join(texts) for texts in expected]


def test_infers_nested_classes_and_rejects_inconsistent_order(spark):
    parts = ['<div class="a">x</div>', '<div class="b">y</div>']
    data = [("//one.example", opaque_page(n)) for n in range(12)]
    data += [
        ("//two.example", "".join(parts[:: 1 if n % 2 else -1])) for n in range(12)
    ]
    templates_df = templates.infer_templates(pages(spark, data))
    classes = set(
        rows(templates_df.select("host", "class", "outer_class", "is_record"))
    )
    [root] = [class_id for _, class_id, parent_id, _ in classes if parent_id is None]
    assert len({host for host, *_ in classes}) == 1
    # The child classes are menu entries, paragraphs and comments. Only comments are records.
    record_flags = [
        is_record for _, _, parent_id, is_record in classes if parent_id == root
    ]
    assert sorted(record_flags) == [False, False, True]


def test_extracts_text_from_standalone_edge_case_and_long_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Menu</nav><article> </article><footer>Us</footer>": "",
        "a < b &amp; c&#233; &lt;p&gt;\n\t d&am": "a < b & cé <p> d&am",
        '<P title="a>b">o<B>n</B>e<!-- <p>x --><br/>two<script>"</p>"</script><style>': "one\ntwo",
        "<article><header><h1>T</h1><p>By us</header><p>Some <a href=x>linked</a> text here"
        "<span class=ad>Buy</span><aside>More</aside><ul><li>a<li>b</ul><p hidden>x</p>"
        "<form>Sign</form><div id=comments><p>A comment far longer than the whole article": (
            "T\nSome linked text here\na\nb"
        ),
        '<form><div class="text-sidebar-wrap"><article><h1>T</h1>Text': "T\nText",
        "<div>" * 50_000 + "deep": "deep",
        "<p>again" * 30_000: "\n".join(["again"] * 30_000),
        "kept" + '<a b="' * 20_000: "kept",
    }
    data = [
        (None if n % 2 else f"http://host{n}/", source)
        for n, source in enumerate(cases)
    ]
    assert extract_main_texts(spark, data) == list(cases.values())


def test_preserves_text_of_duplicate_pages_and_rows(spark):
    duplicates_df = pages(
        spark, [("http://a/", "<nav>Menu</nav><h1>T</h1><p>One.<p>Two.")] * 6
    )
    result_df = templates.extract_main_text(duplicates_df.union(duplicates_df))
    assert row_multiset(result_df) == {
        (n, "http://a/", "T\nOne.\nTwo."): 2 for n in range(6)
    }
    assert extract_main_texts(spark, []) == []


def test_page_texts_query_matches_reference(spark, data_dir):
    def build_expected_row(row):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        return row["page_id"], row["url"], text, len(text)

    actual = sorted(rows(queries.page_texts(spark, data_dir)))
    assert actual == sorted(map(build_expected_row, read_table_rows(data_dir, "pages")))


@pytest.mark.parametrize(("most_tokens", "shuffles"), [(1_000, 0), (0, 1)])
def test_pages_are_shuffled_at_most_once(spark, monkeypatch, most_tokens, shuffles):
    monkeypatch.setattr(templates, "MAX_BROADCAST_TOKENS", most_tokens)
    data = [("http://a/", f"<p>{NOTICE}<p>" + "<p>".join(article(n))) for n in range(8)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = templates.extract_main_text(pages(spark, data))
        # The pages are the first input, so every operator listed before their scan is downstream.
        assert (
            get_physical_plan(result_df).partition("Scan")[0].count("Exchange")
            == shuffles
        )
        assert sorted(rows(result_df)) == [
            (n, "http://a/", "\n".join(article(n))) for n in range(8)
        ]
