from sessionlens.llm import url_filter

ALLOW, BLOCK = ["org/", "com/fr/"], ["example.org/es/", "com/de/"]


def judged(spark, rows, **given):
    df = spark.createDataFrame(rows, "page_id int, url string, html string, rule int")
    return {r.page_id: r for r in url_filter.judged(df, ALLOW, BLOCK, **given).collect()}


def test_longest_rule_decides(spark):
    urls = ["HTTP://A.Example.ORG/es/1?x=/fr/", "http://example.org/en#top", "http://a.com/FR/", "http://x.com/fr/2", "http://com/de/",
            "http://xorg/", None, "no url", "http://a.org", "x://y://z/w", "http://a.net/fr/://org/", ""]
    out = judged(spark, [(i, u, None, 5) for i, u in enumerate(urls)])
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en", "org/"), ("a.com", "/FR/", None),
        ("x.com", "/fr/2", "com/fr/"), ("com", "/de/", "com/de/"), ("xorg", "/", None), ("", "", None), ("", "", None),
        ("a.org", "", None), ("y:", "//z/w", None), ("a.net", "/fr/://org/", None), ("", "", None)]
    assert [out[i].verdict for i in (0, 1, 3, 4, 6)] == ["block", "allow", "allow", "block", "allow"]


def test_trust_follows_links_and_distrust_goes_back(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">x</a>' for h in hosts) + '<a href="/own">y</a>'
    rows = [(1, "http://good.org/a", link("friend.net"), 0), (2, "http://bad.com/de/1", None, 0),
            (3, "http://friend.net/", link("bad.com"), 0), (4, "http://farm.net/", link("bad.com", "BAD.com"), 0),
            (5, "http://sub.farm.net/", "", 0), (6, "http://lone.net/", link("lone.net"), 0), (6, "http://lone.net/", None, 0)]
    out = judged(spark, rows, keep=["page_id"])
    assert {i: r.verdict for i, r in out.items()} == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow"}
    assert set(out[1].asDict()) == {"page_id", "host", "path", "rule", "verdict"}


def test_spread_equals_plain_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("b", "a", 3), ("c", "a", 1), ("d", "a", 1)]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 2.0)}
    expected = []
    for kind, ways in enumerate((edges, [(b, a, n) for a, b, n in edges])):
        start = {h: s[kind] for h, s in seeds.items()}
        now = start
        for _ in range(60):
            new = dict(start)
            for a, b, n in ways:
                new[b] = new.get(b, 0) + 0.7 * now.get(a, 0) * n / sum(m for c, _, m in ways if c == a)
            now = new
        expected.append(now)
    trust, distrust = expected
    out = url_filter.spread(spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
                            spark.createDataFrame(edges, "source string, target string, links long"), settled=1e-5)
    assert out.count() == 4
    for r in out.collect():
        assert abs(r.trust - trust.get(r.host, 0)) <= 4e-5 * r.trust
        assert abs(r.distrust - distrust.get(r.host, 0)) <= 4e-5 * r.distrust


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    hosts = [f"h{i}.net" for i in range(30)] + ["bad.com"]
    rows = [(i, f"http://{h}/", f'<a href="http://{to}/">x</a>', 0) for i, (h, to) in enumerate(zip(hosts, hosts[1:]))]
    out = judged(spark, [*rows, (99, "http://bad.com/de/", None, 0)])
    assert {r.verdict for r in out.values()} == {"block"}


def test_no_pages(spark):
    assert url_filter.judged(spark.createDataFrame([], "page_id int, url string, html string"), ALLOW, BLOCK).count() == 0
