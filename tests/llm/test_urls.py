"""Test URL rules and path templates against hand-computed results. The URLs are synthetic."""

from hailmill.llm import reports
from hailmill.llm.urls import Rule, TreeSettings, classify_urls
from hailmill.sources.inputs import read_as_stored
from tests.llm.made_up import preserves_clashing_columns, table, with_clashing_columns

NAMES = [first + second for first in "ghjk" for second in "mnpqr"]


def judged(spark, rows, *args, **kwargs):
    pages = table(spark, rows, url="string", spam="boolean")
    classified = classify_urls(pages, *args, unwanted="spam", **kwargs).collect()
    assert len(classified) == len(rows)
    return {row.url: row for row in classified}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net?x=/y": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        "://#/": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows_by_url = judged(
        spark, [(url, None) for url in expected] * 2, reports.URL_RULES
    )
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in rows_by_url.items()
    } == expected


def test_high_purity_template_blocks_unlabelled_urls_on_same_host_only(spark):
    rows = [
        (f"http://a.test/tag/{name}/{7 * n}.html", True) for n, name in enumerate(NAMES)
    ]
    rows += [(f"http://a.test/news/{n}", n == 0) for n in range(20)]
    rows += [(f"http://a.test/rare/{n}", True) for n in range(2)]
    unlabelled_urls = [
        "http://a.test/tag/new/1.html",
        "http://b.test/tag/new/1.html",
        "http://a.test/news/99",
    ]
    rows_by_url = judged(spark, rows + [(url, None) for url in unlabelled_urls])
    assert [
        rows_by_url[url][-3:] for url in (*unlabelled_urls, "http://a.test/rare/1")
    ] == [
        ("block", "/{band 4}/*/{n}.html", 21 / 22),
        ("allow", "/tag/new/{n}.html", 0.5),
        ("allow", "/{band 0}/{n}", 2 / 22),
        ("allow", "/rare/{n}", 3 / 4),
    ]


def test_merges_label_counts_of_similar_branches_but_not_unlabelled_branches(spark):
    rows = [
        (f"http://a.test/{segment}/{n}", True)
        for segment in ("de", "es", "it")
        for n in range(5)
    ]
    rows += [(f"http://a.test/help/{n}", None) for n in range(5)]
    rows_by_url = judged(spark, rows, tree=TreeSettings(block_purity=0.9))
    assert rows_by_url["http://a.test/es/1"][-3:] == ("block", "/{alike}/{n}", 16 / 17)
    assert rows_by_url["http://a.test/help/1"][-3:] == ("allow", "/help/{n}", 0.5)


def test_tree_learns_from_rules_without_overriding_them(spark):
    rules = [Rule("block", "a.test", "/item/1"), Rule("allow", "a.test", "/item/777")]
    rows = [(f"http://a.test/item/{n}", None) for n in (*range(100, 130), 200, 777)]
    rows_by_url = judged(spark, rows, rules)
    assert [rows_by_url[f"http://a.test/item/{n}"].verdict for n in (200, 777)] == [
        "block",
        "allow",
    ]


def test_preserves_deep_path_templates_and_other_columns(spark):
    pages = table(
        spark, [("http://a.test" + "/x/1" * 2000, "old")], url="string", host="string"
    )
    rows = classify_urls(
        with_clashing_columns(pages), tree=TreeSettings(merged_levels=1)
    ).collect()
    assert [(row.host, row.template) for row in rows] == [("a.test", "/x/{n}" * 2000)]
    assert preserves_clashing_columns(rows)
    assert classify_urls(pages.limit(0)).collect() == []


def test_all_sample_pages_are_classified_without_python_udfs(spark, sample_dir):
    verdicts = reports.url_verdicts(spark, sample_dir)
    pages = read_as_stored(spark, sample_dir, "pages").select("page_id")
    assert sorted(
        verdicts.filter("verdict IN ('allow', 'block')").select("page_id").collect()
    ) == (sorted(pages.collect()))
    assert "Python" not in verdicts._jdf.queryExecution().executedPlan().toString()
