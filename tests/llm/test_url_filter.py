"""URL filter tests. All URLs are synthetic."""

from stockmart.llm.url_filter import RULE_SCHEMA, index_rules, classify_urls
from tests.llm.samples import to_multiset, table

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    ("block", "net", "/"),
    *[("allow", "Example.net", "/en/")] * 2,
    ("block", "ads*.example", ""),
    ("block", None, "/*.exe"),
    ("block", "shop.example", "/cart"),
    ("allow", "tie.example", "/"),
    ("block", "tie.example", "/"),
    ("block", "odd.example", "/a+(b)\\"),
    (None, "example", "/"),
]
CASES = [
    (
        "http://WWW.Example.NET/en/1?x=/de/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("x://net/#/en/", "net", "/", "net/", "block"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://planet/x.net/://b.net/", "planet", "/x.net/://b.net/", None, "allow"),
    ("http://É\n.net/\n", "É\n.net", "/\n", "net/", "block"),
    ("http://m.adserver.example", "m.adserver.example", "", "ads*.example", "block"),
    ("http://ads.examples/", "ads.examples", "/", None, "allow"),
    ("http://a.example/b/c.exe2", "a.example", "/b/c.exe2", "/*.exe", "block"),
    (
        "http://shop.example/cartoon",
        "shop.example",
        "/cartoon",
        "shop.example/cart",
        "block",
    ),
    ("http://tie.example/", "tie.example", "/", "tie.example/", "block"),
    (
        "http://odd.example/a+(b)\\",
        "odd.example",
        "/a+(b)\\",
        "odd.example/a+(b)\\",
        "block",
    ),
    ("http://net" + "/x" * 50_000, "net", "/x" * 50_000, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (0, CASES[1]), (None, CASES[1])]
    pages_df = table(
        spark, [(page_id, case[0]) for page_id, case in cases], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, table(spark, RULES, RULE_SCHEMA))
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    token_rows = [("example",)] * 9 + [("net",)] * 3 + [("en",)] * 5 + [("shop",)]
    index_df = index_rules(
        table(spark, RULES, RULE_SCHEMA), table(spark, token_rows, "token string")
    )
    token_by_rule = dict(index_df["rule", "token"].collect())
    assert token_by_rule["example.net/en/"] == "net"
    assert token_by_rule["ads*.example"] == "example"
    assert token_by_rule["shop.example/cart"] == "shop"
    assert token_by_rule["/*.exe"] == ""


def test_empty_tables(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    pages_df = table(spark, [(1, "a://b/")], PAGES_SCHEMA)
    classified_df = classify_urls(pages_df, table(spark, [], RULE_SCHEMA), "block")
    assert to_multiset(classified_df) == to_multiset([(1, "b", "/", None, "block")])
