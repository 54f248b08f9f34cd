"""Tests for parsing published blocklists into URL filter rules. All domains are fictional."""

import pytest

from genoledger.llm.blocklists import parse_list, read_list
from genoledger.llm.url_filter import classify_urls
from tests.support import create_df, to_sorted_tuples

SUPPORTED_RULES = {
    "spam.example": [("block", "spam.example", "")],
    "\ufeff  *.wild.example.\t# since May": [("block", "wild.example", "")],
    "HTTPS://shop.example/Sale/": [("block", "shop.example", "/Sale/")],
    "bücher.example": [("block", "bücher.example", "")],
    "0.0.0.0 one.example\ttwo.example # both": [
        ("block", "one.example", ""),
        ("block", "two.example", ""),
    ],
    "||ads.example^": [("block", "ads.example", "")],
    "@@||ads.example/about": [("allow", "ads.example", "/about")],
}
IGNORED_LINES = [
    None,
    "",
    " \t",
    "# remark",
    "! remark",
    "[Filter list 2.0]",
    "127.0.0.1 localhost",
    "::1 ip6-localhost",
]
UNSUPPORTED_RULES = [
    "||news.example^$third-party",
    "||news.example/*/banner",
    "news.example##.advert",
    "news.example/page?id=7",
    "news.example:8080",
    "192.0.2.1 intranet.example",
    "word " * 200_000 + "end",
]


def test_parses_supported_formats_without_broadening_unsupported_rules(spark):
    rows = [
        (line, "a clashing column")
        for line in [*SUPPORTED_RULES, *IGNORED_LINES, *UNSUPPORTED_RULES] * 2
    ]
    lines_df = create_df(spark, "line string, host string", rows)
    rules_df = parse_list(lines_df)
    expected = [rule for rules in SUPPORTED_RULES.values() for rule in rules] * 2
    assert to_sorted_tuples(
        rules_df.filter("host IS NOT NULL"), "action", "host", "path"
    ) == sorted(expected)
    assert to_sorted_tuples(rules_df.filter("host IS NULL"), "line") == sorted(
        (line,) for line in UNSUPPORTED_RULES * 2
    )
    assert parse_list(lines_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="action"):
        parse_list(lines_df, "deny")


def test_classifies_urls_using_blocklist_and_allowlist_files(spark, tmp_path):
    (tmp_path / "block [1].txt").write_bytes(
        b"# list\r\nspam.example\r\n||news.example^$script\r\n"
    )
    (tmp_path / "allow.txt").write_text("docs.spam.example/manual/\n")
    rules_df = read_list(spark, f"{tmp_path}/block [1].txt").union(
        read_list(spark, f"{tmp_path}/allow.txt", "allow")
    )
    expected = {
        "http://spam.example": "block",
        "http://docs.spam.example/shop": "block",
        "http://docs.spam.example/manual/1": "allow",
        "http://news.example/": "allow",
    }
    pages_df = create_df(spark, "page_id bigint, url string", enumerate(expected))
    assert (
        dict(to_sorted_tuples(classify_urls(pages_df, rules_df), "url", "verdict"))
        == expected
    )
