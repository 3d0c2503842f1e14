import random

from exospark.llm import queries, queries_sql
from exospark.llm.components import connected_components
from exospark.llm.corpus import TABLE_SCHEMAS
from exospark.llm.url_filter import (
    infer_redirect_links,
    extract_declared_links,
    filter_urls,
    build_normalization_links,
)
from exospark.runtime import create_local_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_by_id, run_sql, with_conflicting_columns

# All URLs and pages in this module are synthetic.
RULES_SCHEMA = "action string, host string, path string"


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_connected_components_on_chain_star_and_random_edges(spark, scattered):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 150))]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    edges_df = create_local_table(
        spark, [*edges, *edges[:5], (None, 3), (300, 300)], "one int, other int"
    )
    actual = collect_by_id(connected_components(edges_df, "one", "other"), "component")
    assert actual == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_extracts_declared_links_as_absolute_urls(spark):
    cases = {
        make_canonical_link_html(
            "http://b.test/x?p=1&amp;q=2"
        ): "http://b.test/x?p=1&q=2",
        make_canonical_link_html("//b.test/x"): "https://b.test/x",
        make_canonical_link_html("/top/"): "https://a.test/top/",
        make_canonical_link_html("next"): "https://a.test/one/two/next",
        make_canonical_link_html("./../up"): "https://a.test/one/up",
        make_canonical_link_html("../../../../up"): "https://a.test/up",
        make_canonical_link_html(".."): "https://a.test/one/",
        '<base href="//b.test/root/"><base href="/later/">'
        + make_canonical_link_html("next"): "https://b.test/root/next",
        '<base target="_top"><BASE HREF=../>'
        + make_canonical_link_html("beside"): "https://a.test/one/beside",
        make_canonical_link_html("?page=1"): "https://a.test/one/two/page?page=1",
        "<LINK HREF=/bare REL=canonical>": "https://a.test/bare",
        """<meta http-equiv="Refresh" content="0; URL='/moved'">""": "https://a.test/moved",
        '<link rel="stylesheet" href="/style.css">': None,
        f"<!-- {make_canonical_link_html('/old')} --><script>'{make_canonical_link_html('/quoted')}'</script>": None,
        make_canonical_link_html("mailto:someone@a.test"): None,
    }
    pages = [
        (f"https://a.test/one/two/page?case={i}", html) for i, html in enumerate(cases)
    ]
    actual = collect_by_id(
        extract_declared_links(
            create_local_table(spark, pages, "url string, html string")
        ),
        "target",
    )
    assert actual == {url: cases[html] for url, html in pages if cases[html]}


def test_infers_redirects_from_url_conventions(spark):
    expected = {
        "HTTP://WWW.Site.test:80/Path/?utm_source=a&id=3&gclid=9#top": "https://site.test/Path?id=3",
        "https://m.site.test/?utm_medium=b": "https://site.test",
        "https://m.test/a#b?c": "https://m.test/a",
    }
    urls_df = create_local_table(
        spark,
        [(url,) for url in (*expected, "ftp://site.test/", "site.test", None)],
        "url string",
    )
    assert collect_by_id(infer_redirect_links(urls_df), "target") == expected


def test_links_url_variants_to_normalized_form(spark):
    expected = {
        "http://trusted.test@Spam.test.:80/a?b=%41#c": "http://Spam.test/a?b=%41#c",
        "https://site.test:443?x": "https://site.test/?x",
        "https://site.test/a/%2e%2E/%64%65/%7Eme%2Fyou%20%zz%": "https://site.test/de/~me%2Fyou%20%zz%",
        "https://site.test/../a/./b/..": "https://site.test/a/",
    }
    unchanged_urls = [
        "https://site.test:8080/.well-known/a..b",
        "https://site.test/?to=me@site.test",
        "ftp://a@b",
        "",
        None,
    ]
    urls_df = create_local_table(
        spark, [(url,) for url in (*expected, *unchanged_urls)], "url string"
    )
    assert collect_by_id(build_normalization_links(urls_df), "target") == expected


def test_obfuscated_urls_do_not_bypass_block_rules(spark):
    expected = {
        "http://spam.test:80/": "block",
        "https://spam.test.": "block",
        "https://guest@spam.test/a": "block",
        "https://mixed.test/fine/../%62ad/b": "block",
        "https://short.test/1": "block",
        "https://spam.test@mixed.test/fine": "allow",
    }
    verdicts_df = filter_urls(
        create_local_table(
            spark,
            [(i, url, None) for i, url in enumerate(expected)],
            TABLE_SCHEMAS["pages"],
        ),
        create_local_table(
            spark,
            [("block", "spam.test", "/"), ("block", "mixed.test", "/bad/")],
            RULES_SCHEMA,
        ),
        create_local_table(
            spark,
            [("https://short.test/1", "https://spam.test:443/c")],
            "url string, target string",
        ),
    )
    assert collect_by_id(verdicts_df, "rule", "verdict") == {
        i: (None, verdict) for i, verdict in enumerate(expected.values())
    }


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    expected = {
        "https://A.Example.ORG/es/X?y#z": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test", "allow"),
        "x://É.com/de/://": ("É.com", "/de/://", "com/de/", "block"),
        "http://"
        + "a." * 20_000
        + "com/de/": ("a." * 20_000 + "com", "/de/", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [
        (i, url, "<link " * 50_000 if i == 0 else None)
        for i, url in enumerate(expected)
    ]
    pages = create_local_table(
        spark,
        [*pages, *pages[:3], (None, "http://example.org/", "")],
        TABLE_SCHEMAS["pages"],
    )
    edge_case_rules = [
        ("allow", "tie.test", None),
        ("block", "TIE.test", ""),
        (None, "org", "/en/2"),
        ("block", None, ""),
    ]
    rules_df = create_local_table(
        spark, [*queries.URL_RULES * 2, *edge_case_rules], RULES_SCHEMA
    )
    actual = collect_by_id(
        filter_urls(with_conflicting_columns(pages), rules_df),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == dict(enumerate(expected.values()))


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (1, "https://short.test/1", None),
        (
            2,
            "https://mirror.test/a",
            make_canonical_link_html("http://www.short.test/1#again"),
        ),
        (
            3,
            "https://trusted.test/a",
            make_canonical_link_html("https://mirror.test/a"),
        ),
        (4, "https://other.test/a", make_canonical_link_html("https://trusted.test/b")),
    ]
    redirects = [
        ("https://short.test/1", "https://hop.test/"),
        ("https://hop.test/", "https://spam.test/x"),
    ]
    verdicts_df = filter_urls(
        create_local_table(spark, pages, TABLE_SCHEMAS["pages"]),
        create_local_table(
            spark,
            [("block", "spam.test", "/"), ("allow", "trusted.test", "/")],
            RULES_SCHEMA,
        ),
        create_local_table(
            spark, [*redirects, ("", None)], "url string, target string"
        ),
    )
    assert collect_by_id(verdicts_df, "rule", "verdict", "blocked_alias") == {
        1: (None, "block", "https://spam.test/x"),
        2: (None, "block", "https://spam.test/x"),
        3: ("trusted.test/", "allow", None),
        4: (None, "allow", None),
    }


def test_verdicts_match_union_find_reference(spark):
    rng = random.Random(8)
    hosts = (
        "a.test",
        "spam.test",
        "sub.spam.test",
        "notspam.test",
        "b.test",
        "c.test",
        "d.test",
    )
    urls = [f"https://{rng.choice(hosts)}/{rng.choice('xyz')}/{i}" for i in range(400)]
    rules = [
        ("block", "spam.test", "/x"),
        ("allow", "sub.spam.test", "/x/1"),
        ("allow", "a.test", "/"),
    ]
    canonical_links = {url: rng.choice(urls) for url in urls[:90]}
    redirects = [(rng.choice(urls), rng.choice(urls)) for _ in range(110)]

    parents = {url: url for url in urls}

    def find_root(url: str) -> str:
        return url if parents[url] == url else find_root(parents[url])

    def get_rule_action(url: str) -> str | None:
        host, _, path = url.removeprefix("https://").partition("/")
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and f"/{path}".startswith(rule[2])
        ]
        return max(
            matching_rules, key=lambda rule: len(rule[1] + rule[2]), default=[None]
        )[0]

    for link in (*canonical_links.items(), *redirects):
        min_root, max_root = sorted(map(find_root, link))
        parents[max_root] = min_root
    blocked_roots = {find_root(url) for url in urls if get_rule_action(url) == "block"}
    fetched_urls = dict(enumerate(urls[:300]))
    expected = {
        i: get_rule_action(url)
        or ("block" if find_root(url) in blocked_roots else "allow")
        for i, url in fetched_urls.items()
    }
    assert {
        get_rule_action(url)
        for url in fetched_urls.values()
        if find_root(url) in blocked_roots
    } == {"allow", "block", None}

    pages = [
        (
            i,
            url,
            (
                make_canonical_link_html(canonical_links[url])
                if url in canonical_links
                else None
            ),
        )
        for i, url in fetched_urls.items()
    ]
    verdicts_df = filter_urls(
        create_local_table(spark, pages, TABLE_SCHEMAS["pages"]),
        create_local_table(spark, rules, RULES_SCHEMA),
        create_local_table(spark, redirects, "url string, target string"),
    )
    assert collect_by_id(verdicts_df, "verdict", "alias_class") == {
        i: (expected[i], find_root(url)) for i, url in fetched_urls.items()
    }


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            create_local_table(spark, [], TABLE_SCHEMAS["pages"]),
            create_local_table(spark, [], RULES_SCHEMA),
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, folder):
    matched_df = (
        queries.url_verdicts(spark, folder)
        .where("rule IS NOT NULL")
        .drop("alias_class", "blocked_alias")
    )
    assert_same_rows(matched_df, run_sql(folder, queries_sql.URL_RULES_SQL))
