import pandas as pd
import pytest
from pyspark.sql.functions import col

from rankcast.llm.queries import URL_RULES, classify_page_urls
from rankcast.llm.urls import canonical_url, apply_url_rules
from rankcast.sources.tables import create_small_dataframe
from tests.llm.plain import match_url_rule

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/no-scheme",
    "://",
    "https://example.org",
    "https://example.org?x=/es/",
    "HTTPS://A.Example.ORG/es/1#://b.com/de/",
    "https://É.example.org/ES/",
    "https://notexample.org/es/",
    "https://example.org:8080/es/",
    "https://example.org/en/19",
    "https://example.org/en/2",
    "http://com/de/",
    "http://a.com/fr/\nsecond line",
    "http://" + "a." * 5000 + "com/de/" + "x" * 100_000,
]


def test_equivalent_urls_have_same_canonical_url(spark):
    url_variants = [
        "http://a.com/x?b=2&a=1",
        "https://me@WWW.A.com.:443//x/index.html?utm_source=feed&a=1&b=2#top",
    ]
    urls = create_small_dataframe(
        spark, zip([*url_variants, "http://a.com:81/X/", "a.com"]), "url string"
    )
    canonical_urls = [
        row[0] for row in urls.select(canonical_url(col("url"))).collect()
    ]
    assert canonical_urls == ["a.com/x?a=1&b=2", "a.com/x?a=1&b=2", "a.com:81/X", None]


def test_edge_case_urls_use_longest_matching_rule(spark, python_steps):
    rows = [(i, url, "old", None) for i, url in enumerate(EDGE_CASE_URLS * 2)]
    pages = create_small_dataframe(
        spark, rows, "row int, url string, Host string, key int"
    )
    rules = create_small_dataframe(
        spark,
        [*URL_RULES, *URL_RULES, (None, "/", "block"), ("org", "/en/2", None)],
        RULE_SCHEMA,
    )
    result = apply_url_rules(pages, rules)
    assert result.columns == [
        "row",
        "url",
        "key",
        "host",
        "path",
        "canonical_url",
        "rule",
        "listed",
        "verdict",
    ]
    actual = [
        (row.host, row.path, row.rule, row.verdict)
        for row in result.orderBy("row").collect()
    ]
    expected = [match_url_rule(url, URL_RULES) for url in EDGE_CASE_URLS * 2]
    assert actual == [(*fields, verdict or "allow") for *fields, verdict in expected]
    assert python_steps() == []


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_false_positives_do_not_block_urls(spark, max_blocks):
    pages = spark.range(9000).selectExpr(
        "id", "concat('https://www.a.net/', IF(id < 6000, id, 10), '#top') AS url"
    )
    blocklist = spark.range(0, 6000, 2).selectExpr(
        "IF(id = 0, NULL, concat('a.net/', id, '/')) AS url"
    )
    rules = [
        ("a.net", "/20", "allow"),
        ("A.net", "/31", "allow"),
        ("a.net", "/31", "block"),
    ]
    result = apply_url_rules(
        pages,
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        blocklist,
        max_blocks=max_blocks,
    ).toPandas()
    path_ids = result.path.str[1:]
    assert (
        len(result) == 9000
        and (result.listed == (path_ids.astype(int) % 2 == 0) & (path_ids != "0")).all()
    )
    assert (
        (result.verdict == "block")
        == (result.listed & (path_ids.str[:2] != "20") | (path_ids.str[:2] == "31"))
    ).all()


def test_empty_tables(spark):
    pages = create_small_dataframe(spark, [("http://a.com/de/",)], "url string")
    rules = create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert (
        apply_url_rules(pages, rules.limit(0), pages.limit(0)).first().verdict
        == "allow"
    )


def test_classifies_every_page(spark, data_dir):
    urls = pd.read_parquet(f"{data_dir}/pages.parquet").set_index("page_id").url
    result = classify_page_urls(spark, data_dir).collect()
    assert sorted(row.page_id for row in result) == urls.index.tolist()
    for row in result:
        assert (
            row.host,
            row.path,
            row.rule,
            row.rule and row.verdict,
        ) == match_url_rule(urls[row.page_id], URL_RULES)
