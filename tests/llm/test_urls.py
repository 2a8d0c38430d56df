"""URL rules and the classifier of words.  All hosts and pages are made up for the test."""

import itertools
import math
import random

from ledgerlane.llm import urls

SCHEMA = "page_id long, url string, html string, host long, words string"


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min(rest.find(c) if c in rest else len(rest) for c in "/?#")
    host, path = rest[:end], rest[end:]
    path = path[: min(path.find(c) if c in path else len(path) for c in "?#")]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.text)).text if fits else None


def test_rules_and_odd_urls(spark):
    given = [
        "http://a.example.net/en/1", "http://a.example.net/de/1", "https://EXAMPLE.com/de/x?q=/en/", "http://example.com#/de/", "http://net",
        "http://net/", "http://planet/", "http://b.org/fr/", "http://b.org/FR/", "x://y://z/de/", "no scheme", "", None, "http://", "a\n://ÄB.net/\n?",
    ]
    rows = [(k, u, None, 1, "z") for k, u in enumerate(given)] + [(0, "http://net/", "<p>again", None, None)]
    found = urls.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "") for r in found) == sorted(
        (k, *plain_rule(u)[:2], plain_rule(u)[2] or "") for k, u, *_ in rows
    )
    verdicts = {r.text: r.verdict for r in urls.RULES}
    assert all(r.verdict == verdicts[r.rule] for r in found if r.rule)


def test_no_pages(spark):
    assert urls.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_likeliest_words():
    rng = random.Random(5)
    for _ in range(200):
        name = "".join(rng.choice("abc") for _ in range(rng.randint(1, 8)))
        spans = [(i, n) for i in range(len(name)) for n in range(2, len(name) - i + 1)]
        costs = {s: rng.random() * 5 for s in rng.sample(spans, len(spans) // 2)}

        def cost(cuts):
            edges = [0, *cuts, len(name)]
            return sum(costs.get((a, b - a), 6 + (b - a - 1) * math.log(10)) for a, b in zip(edges, edges[1:]))

        best = min(cost(c) for n in range(len(name)) for c in itertools.combinations(range(1, len(name)), n))
        words = urls.cut_name(name, costs, 6)
        assert "".join(words) == name and math.isclose(cost(list(itertools.accumulate(map(len, words)))[:-1]), best)


def test_words_that_keep_bad_company(spark):
    """Hosts without any listed word are found by the words that stand beside one elsewhere."""
    rng = random.Random(9)
    plain, trade = ["garden", "river", "stone", "music", "school", "bread"], ["royal", "spin", "lucky", "win"]
    text = "<p>" + " ".join((plain + trade) * 3) + "</p>"
    hosts = ["".join(rng.sample(plain, 2)) for _ in range(300)] + [rng.choice(trade) + "casino" + rng.choice(trade) for _ in range(60)]
    unseen = ["luckyspin", "royalwin", "riverbread", "musicstone"]
    rows = [(k, f"http://www.{h}.example.com/{k}/page.html", text, None, None) for k, h in enumerate(hosts + unseen)]
    found = {r.host.split(".")[1]: r for r in urls.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["luckyspin"].words[1:3] == ["lucky", "spin"]
    assert [found[h].verdict for h in unseen] == ["block", "block", "allow", "allow"]
    assert all((r.verdict == "block") == ("casino" in h) for h, r in found.items() if h not in unseen)
