import re

from ordermill.llm.url_filters import RULES, Automaton, Rule, judge_urls


def by_hand(host, path, rules):
    """The longest fitting rule, found by string tests alone."""
    fits = []
    for i, r in enumerate(rules):
        rule_host, slash, rule_path = r.pattern.partition("/")
        host_rx = re.escape(rule_host).replace(r"\*", ".*")
        path_rx = re.escape(slash + rule_path).replace(r"\*", ".*")
        if re.fullmatch(rf"(?s)(.*\.)?{host_rx}", host) and re.match(f"(?s){path_rx}", path):
            fits.append((len(r.pattern), -i))
    return -max(fits)[1] if fits else -1


def test_automaton_agrees_with_string_tests():
    hosts = ["a.example.net", "example.net", "badexample.net", "net", "", "x.org", "org", "a.b.example.com", "example.com:80"]
    paths = ["", "/", "/en/", "/en", "/de/x", "/fr/", "/x/y.net/", "/x.net/en/", "/fr/" + "long/" * 3000]
    more = [*RULES, Rule("*.shop.example.com/", "block"), Rule("b.exam*e.com/d*/x", "block"), Rule("org/*/long/", "block"),
            *(Rule(f"host{i}.example.org/path/", "block") for i in range(20))]
    for rules in (list(RULES), more, []):
        machine = Automaton(rules)
        pairs = [(h, p) for h in [*hosts, "host7.example.org", "q.shop.example.com"] for p in [*paths, "/path/1"]]
        got = machine.best([h for h, _ in pairs], [p for _, p in pairs])
        assert [int(x) for x in got] == [by_hand(h, p, rules) for h, p in pairs]


def test_odd_urls(spark):
    rows = [(1, None), (2, ""), (3, "example.net/en/"), (4, "HTTP://WWW.Example.NET/en/A?b#c"), (5, "https://x.net?/q"),
            (6, "a://b://c.net/"), (6, "a://b://c.net/"), (7, "http://a.org/fr/\nx#y"), (8, "://net/")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS rule")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "", "", None, "allow"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "www.example.net", "/en/A", "example.net/en/", "allow"), (5, "x.net", "", None, "allow"),
        (6, "b:", "//c.net/", None, "allow"), (6, "b:", "//c.net/", None, "allow"),
        (7, "a.org", "/fr/\nx", "org/fr/", "allow"), (8, "net", "/", "net/", "block")], key=str)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
