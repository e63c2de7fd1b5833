"""Url rules decide as a plain loop over all rules does."""

import re

import numpy as np

from flightdeck.llm import url_rules

RULES = url_rules.URL_RULES
URLS = [
    None, "", "no scheme.net/x", "http://a.net", "HTTP://A.NET?q", "https://www.example.net/en/1", "https://example.net/de/1",
    "https://badexample.net/en/", "https://example.com/de/x#y", "https://example.com/d", "x://org/fr/", "x://a.org/fr?x", "x://a.org/fr/?x",
    "://net/", "a://b.net://c.org/fr/", "https://Ünet.org/fr/ü", "https://..net/", "https://net./", "https://example.net:80/en/", "https://" + "a." * 3000 + "net/" + "x" * 9000,
]


def _judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_rules_match_hosts_subdomains_and_paths(spark):
    pages = spark.createDataFrame([(n, url, "x", "y") for n, url in enumerate(URLS)], "page_id long, url string, host string, rule string")
    names = url_rules.write_rule_files(spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, verdict string"), rules_per_file=3)
    assert len(names) == 2
    found = {r[0]: tuple(r[1:]) for r in url_rules.judge_urls(pages, names).collect()}
    assert found == {n: _judged(url) for n, url in enumerate(URLS)}
    assert url_rules.judge_urls(pages.limit(0), names).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def test_hash_collisions_decide_nothing(tmp_path):
    text = b"net\n/\nblock"
    parts = [np.array([1], "<i8"), np.array([77], "<i8"), np.array([len(text)], "<i8")]
    (tmp_path / "one.rules").write_bytes(b"".join(p.tobytes() for p in parts) + text)
    file = url_rules.RuleFile(str(tmp_path / "one.rules"))
    same_digest = np.array([77, 77], np.int64)
    assert list(file.find(same_digest, [("com", "/"), ("net", "/")])) == [(1, "block")]
