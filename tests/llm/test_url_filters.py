import random
import re

import pytest

from eddyline.llm.url_filters import CONTENT_RULES, Rule, judge_urls, site_rule

SITES = {"com/": "allow", "a.com/en/": "block", "www.a.com/en/": "allow", "net/es/": "block", "a.com/e": "block"}


def brute_force(url):
    match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = []
    for site in SITES:
        name, _, start = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(site)
    rule = max(fits, key=len, default=None)
    return host, path, rule, SITES.get(rule, "allow")


def test_site_rules_equal_brute_force(spark):
    rng = random.Random(5)
    hosts = ["a.com", "www.a.com", "x.www.A.com", "ba.com", "com", "net", "b.net", "a.com:80", "", "com.net", "es.org"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/EN/1", "/es/2", "/ex", "/x/es/", "?/en/", "#/en/", "/en/?q=://b.net/es/"]
    urls = [rng.choice(["http", "s", ""]) + rng.choice(["://", "://", ":/"]) + h + p for h in hosts for p in paths]
    urls += [None, "", "://", "a\nb://a.com/en/\n", urls[0]]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, [site_rule(*x) for x in SITES.items()]).collect()}
    assert got == {i: brute_force(u) for i, u in enumerate(urls)}


def test_content_rules(spark):
    urls = ["http://b.org/login", "http://b.org/Login?x", "http://b.org/loginhelp", "http://b.org/a.zip#x", "http://best-casino.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = judge_urls(pages, CONTENT_RULES).orderBy("page_id").collect()
    assert [r["rule"] for r in rules] == ["page:login", "page:login", None, "file:zip", "host:casino"]


def test_no_pages_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, CONTENT_RULES).collect() == []
    assert judge_urls(pages, []).collect() == []
    with pytest.raises(ValueError):
        judge_urls(pages, [Rule("any", "block", ".*", ())])
