import random

import pytest
from pyspark.sql.functions import col, lit

from strayscan.llm import queries
from strayscan.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    drop_boilerplate_lines,
)
from strayscan.operators import grouping
from tests.llm import made_up, plain
from tests.support.compare import collect_sorted_rows


def _make_pages_df(spark, pages):
    rows = [(i, *page) for i, page in enumerate(pages)]
    return spark.createDataFrame(rows, "id int, site string, text string").coalesce(3)


def _clean_pages(spark, pages, *thresholds):
    return (
        remove_boilerplate(_make_pages_df(spark, pages), col("site"), *thresholds)
        .orderBy("id")
        .collect()
    )


def test_detects_boilerplate_per_site(spark):
    pages = [
        ("a", "menu\nx\n\nmenu"),
        ("a", "menu\ny\n\nhalf"),
        ("a", "menu\n\nhalf"),
        ("a", "z"),
    ]
    pages += [("b", "menu\np"), ("b", "q"), ("b", "r\nr\nr")]
    actual = [
        (row.text, row.n_lines, row.n_dropped_lines)
        for row in _clean_pages(spark, pages, 0.5, 2)
    ]
    assert actual[:4] == [
        ("x\n", 4, 2),
        ("y\n\nhalf", 4, 1),
        ("\nhalf", 3, 1),
        ("z", 1, 0),
    ]
    assert [text for text, _, _ in actual[4:]] == [text for _, text in pages[4:]]


def test_handles_duplicates_nulls_and_empty_text(spark):
    pages = [("a", "story")] * 9 + [
        ("a", None),
        ("a", ""),
        (None, "n\n1"),
        (None, "n\n2"),
    ]
    actual = [(row.text, row.n_lines) for row in _clean_pages(spark, pages, 0.1, 2)]
    assert actual == [("story", 1)] * 9 + [(None, 0), ("", 1), ("1", 2), ("2", 2)]


@pytest.mark.parametrize("max_broadcast", [0, 5_000_000], ids=["salted", "broadcast"])
def test_matches_reference_with_skewed_sites_and_long_templates(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_VALUES", max_broadcast)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 20)
    rng = random.Random(1)
    pages = [
        (
            rng.choice(["hot", "hot", "b", "c", "d", None]),
            "\n".join(
                f"line {int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(30))
            ),
        )
        for _ in range(400)
    ]
    pages += [
        ("long", "\n".join(map(str, range(step, 40_000, step))))
        for step in (1, 2, 3, 5)
    ]
    expected = plain.strip_boilerplate(pages, 0.1, 3)
    assert [row.text for row in _clean_pages(spark, pages, 0.1, 3)] == expected


def test_preserves_extra_columns_with_conflicting_names(spark):
    rows = [(f"menu\n{i}", "s", i, "l", "r") for i in range(4)]
    pages_df = spark.createDataFrame(rows, ["text", "site", "n_lines", "lines", "row"])
    assert collect_sorted_rows(drop_boilerplate_lines(pages_df, lit("one")), "*") == [
        (str(i), "s", i, "l", "r") for i in range(4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert _clean_pages(spark, []) == []


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://User:pw@Blog.Example.org:8080/a@b?c": "blog.example.org",
        "//example.org#top": "example.org",
        "http://[::1]:80/": "[::1]",
        "no url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls_df.select("url", extract_host(col("url"))).collect())
        == expected_hosts
    )


def test_removes_markup_and_per_host_navigation(spark, tmp_path):
    template = (
        "<script>var t='</p>'</script><li><a href='/'>Home</a><!-- ad --><p>{} < 9</p>"
    )
    rows = [(i, f"http://a.example/{i}", template.format(i)) for i in range(3)]
    rows += [(3, "http://b.example/", template.format(3)), (4, None, None)]
    made_up.make_table_df(spark, "pages", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.pages_without_boilerplate(spark, str(tmp_path))
    assert "Python" not in made_up.get_executed_plan(result_df)
    texts = [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]
    assert texts == ["0 < 9", "1 < 9", "2 < 9", "Home\n3 < 9", None]
