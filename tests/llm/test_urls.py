from cinelytics.llm import urls


def test_longest_rule_decides(spark):
    rules = [*urls.CRAWL_RULES, ("block", "a.example.org", "/x/pre"), ("allow", "a.example.org", "/x/pre/in/")]
    cases = {
        "https://M.Example.NET/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/enough": ("example.net", "/enough", "net/", "block"),
        "http://sub.example.com/de/#x": ("sub.example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/den": ("example.com", "/den", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://a.example.org/x/prefix/y": ("a.example.org", "/x/prefix/y", "a.example.org/x/pre", "block"),
        "http://a.example.org/x/pre/in/y": ("a.example.org", "/x/pre/in/y", "a.example.org/x/pre/in/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "ftp://É.net/?a": ("É.net", "/", "net/", "block"),
        "no scheme/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    found = urls.filter_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(cases.values())
    assert urls.filter_urls(pages.limit(0), rules).count() == 0
