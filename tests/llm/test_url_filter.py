"""URL rules and path-template trees. All URLs are fictitious."""

from itertools import product

from leafline.llm import jobs
from leafline.llm.url_filter import (
    Branch,
    TreeSettings,
    classify_urls,
    merge_similar_branches,
)
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import make_prose, with_conflicting_columns
from tests.support import collect_by_key, read_stored_rows


def run_url_filter(spark, rows, rules=jobs.URL_RULES, labels=None, **settings):
    pages_df = with_conflicting_columns(
        create_local_table(spark, "page_id bigint, url string", rows)
    )
    rules = create_local_table(spark, "host string, path string, verdict string", rules)
    labels = labels and create_local_table(spark, "page_id bigint, bad boolean", labels)
    return collect_by_key(
        classify_urls(pages_df, rules, labels, TreeSettings(**settings)), "page_id"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?/es/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.org#http://b.net/es/", "a.org", "", None, "allow"),
        ("://net/es/" + "a/" * 5000, "net", "/es/" + "a/" * 5000, "net/es/", "block"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(i, case[0]) for i, case in enumerate(cases)]
    result = run_url_filter(
        spark, [*rows, rows[0], (None, "http://a.com/")], max_depth=2
    )
    columns = ("host", "path", "rule", "verdict")
    assert [tuple(result[i][c] for c in columns) for i in sorted(result)] == [
        c[1:] for c in cases
    ]
    assert result[8]["template"].count("/") == 3


def test_templates_generalise_merge_and_block_only_with_sufficient_evidence(spark):
    rows, labels = [], []
    sections = [("casino", 60, 1), ("bets", 60, 1), ("news", 300, 20), ("wiki", 60, 20)]
    for section, n_pages, bad_label_interval in sections:
        for n in range(n_pages):
            slug = make_prose(len(rows), 4).replace(" ", "-")
            if n % 3:
                labels.append((len(rows), n % bad_label_interval == 0))
            rows.append((len(rows), f"http://a.org/{section}/{2000 + n}/{slug}"))
    other_urls = ["http://b.org/casino/1/x"] * 2 + ["http://a.org/about/1/x"] * 3
    labels += [(1000, True), (1001, True)]
    result = run_url_filter(spark, [*rows, *enumerate(other_urls, 1000)], [], labels)

    outcomes = {
        (row["host"], row["template"], row["verdict"]) for row in result.values()
    }
    assert outcomes == {
        ("a.org", "/(bets|casino)/{n}/*", "block"),
        ("a.org", "/(news|wiki)/{n}/*", "allow"),
        ("a.org", "/about/{n}/x", "allow"),
        ("b.org", "/*/*/*", "allow"),
    }
    assert (result[0]["purity"], result[1000]["purity"]) == (82 / 84, 4 / 6)


def test_high_cardinality_siblings_are_classified_by_their_own_labels(spark):
    sections = ["".join(letters) for letters in product("ghijklmnopqr", repeat=3)]
    bad_sections = set(sections[-40::2])
    rows = list(
        enumerate(f"http://a.org/{name}/{n}" for name in sections for n in range(6))
    )
    labels = [
        (page_id, url.split("/")[3] in bad_sections)
        for page_id, url in rows
        if page_id % 6
    ]
    result = run_url_filter(spark, rows, [], labels).values()
    assert {
        row["path"].split("/")[1] for row in result if row["verdict"] == "block"
    } == bad_sections
    assert {row["template"] for row in result} == {
        "/(ggg|...|rrr)/{n}",
        f"/({min(bad_sections)}|...|{max(bad_sections)})/{{n}}",
    }


def test_templates_include_deep_path_suffixes_and_escape_literal_asterisks(spark):
    paths = (
        ["a/b/c/bets/1"] * 20 + ["*"] * 20 + ["a/b/c/news/1"] * 20 + list("pqrstuvwxyz")
    )
    rows = list(enumerate(f"http://a.org/{path}" for path in paths))
    result = run_url_filter(
        spark, rows, [], [(n, n < 40) for n in range(len(rows))], max_depth=1
    )
    assert {(row["template"], row["verdict"]) for row in result.values()} == {
        ("/a/b/c/bets/{n}", "block"),
        ("/a/b/c/news/{n}", "allow"),
        ("/\\*", "block"),
        ("/*", "allow"),
    }


def test_merges_only_branches_with_similar_rates():
    rates = {"a": 2, "b": 4, "c": 40, "d": 44, "e": 100}
    merged = merge_similar_branches(
        [Branch((name,), 100, n_bad) for name, n_bad in rates.items()], 3.84
    )
    assert merged == [(("a", "b"), 200, 6), (("c", "d"), 200, 84), (("e",), 100, 100)]


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [("org", "/", "allow"), ("ORG", "/", "block"), (None, None, "block")]
    assert run_url_filter(spark, [(0, "http://a.org/")], rules)[0]["verdict"] == "block"
    assert run_url_filter(spark, []) == {}


def test_job_applies_rules_to_sample_tables(spark, small_farm):
    result = collect_by_key(jobs.filter_urls(spark, small_farm), "page_id")
    assert len(result) == len(read_stored_rows(small_farm, "pages"))
    for row in result.values():
        matching_rules = [
            (len(host + path), host + path, verdict)
            for host, path, verdict in jobs.URL_RULES
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
