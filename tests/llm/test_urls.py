from __future__ import annotations

from leakless.llm.urls import Rules, filter_urls, fit_url_model, split_url, url_features


def test_parts_of_urls():
    assert split_url("https://WWW.Example.ORG/A/b?x=/c#d") == ("www.example.org", "/A/b")
    assert split_url("http://h?q") == ("h", "") and split_url("no scheme/x") == ("", "") and split_url(None) == ("", "")


def test_longest_fitting_rule_wins():
    rules = Rules({"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"})
    assert rules.find("a.example.org", "/en/12") == "example.org/en/1"
    assert rules.find("example.org", "/en/2") == "org/"
    assert rules.find("notexample.org", "/es/") == "org/"
    assert rules.find("org", "") is None and rules.find("example.com", "/") is None


def test_model_judges_urls_without_a_rule(spark):
    # Made-up hosts.
    good = [f"https://{w}.example.com/{i}" for i, w in enumerate(["garden-news", "city-news", "news-school", "music-news", "newsroom"] * 4)]
    bad = [f"http://{w}.example.com/{i}" for i, w in enumerate(["casino-one", "big-casino", "casinos", "casino-win", "my-casino"] * 4)]
    model = fit_url_model(spark.createDataFrame([(u, 0) for u in good] + [(u, 1) for u in bad] + [(None, 1), ("x://y", None)], "url string, blocked int"))
    urls = spark.createDataFrame([(1, "http://new-casino.example.net/5"), (2, "http://the-news.example.net/5"), (3, None), (4, "http://casino.org/")], "id int, url string")
    found = {r["id"]: r["judged"] for r in filter_urls(urls, model, {"org/": "allow"}).collect()}
    assert [found[i]["verdict"] for i in (1, 2, 4)] == ["block", "allow", "allow"]
    assert (found[3]["host"], found[3]["path"], found[3]["rule"]) == ("", "", None) and found[4]["rule"] == "org/"


def test_one_label_only(spark):
    model = fit_url_model(spark.createDataFrame([("http://a/", 0)], "url string, blocked int"))
    assert model.block_probability("b", "/") < 0.01


def test_the_whole_path_counts():
    start = "/ab" * 1000
    assert len(url_features("h", start + "/casino")) > len(url_features("h", start))
