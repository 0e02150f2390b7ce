"""URL rules, name splitting and the classifier. All sites are made up for the tests."""

from __future__ import annotations

import random

import pytest

from sparkvault.llm.url_filter import judge_urls, split_name, split_names, word_counts

WORDS = {"cheap": 50, "pills": 20, "online": 90, "new": 200, "news": 80, "sport": 60, "sports": 40, "garden": 30,
         "casino": 25, "bonus": 25, "the": 900, "rap": 10, "therapist": 15, "a": 500, "i": 400}


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def counts(spark):
    return spark.createDataFrame(list(WORDS.items()), "word string, n long")


@pytest.mark.parametrize("name, words", [
    ("cheappillsonline", ["cheap", "pills", "online"]), ("newsport", ["new", "sport"]), ("therapist", ["therapist"]),
    ("qzxv", ["qzxv"]), ("a", ["a"]), ("q" * 60, ["q" * 60])])
def test_names_split_into_likely_words(spark, name, words):
    assert split_name(name, WORDS, sum(WORDS.values())) == words


def test_split_names_meet_the_counts_of_their_pieces(spark):
    names = ["cheappillsonline", "qzxv", "größe"]
    split = split_names(spark.createDataFrame([(n,) for n in names], "name string"), counts(spark))
    assert {r.name: r.words for r in split.collect()} == {n: split_name(n, WORDS, sum(WORDS.values())) for n in names}


def test_words_are_counted_outside_markup(spark):
    html = [("<p class='x'>The the</p> Größe",), (None,), ("",)]
    assert {r.word: r.n for r in word_counts(spark.createDataFrame(html, "text string")).collect()} == {"the": 2, "größe": 1}


def test_rules_decide_first_and_the_longest_wins(spark):
    cases = {"http://a.net/x": ("net/", "block"), "http://a.net": (None, "allow"), "http://WWW.Example.NET/en/7?q": ("example.net/en/", "allow"),
             "http://example.net/de/": ("net/", "block"), "http://badexample.com/de/": (None, "allow"), "x://example.com/de/#a": ("example.com/de/", "block"),
             "https://b.org/fr/": ("org/fr/", "allow"), "https://b.org/FR/": (None, "allow"), "no scheme.net/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    found = judge_urls(pages(spark, cases), counts(spark)).collect()
    assert {list(cases)[r.page_id]: (r.rule, r.verdict) for r in found} == cases
    parts = {list(cases)[r.page_id]: (r.host, r.path) for r in found}
    assert parts["http://WWW.Example.NET/en/7?q"] == ("www.example.net", "/en/7") and parts["no scheme.net/"] == ("", "")


def test_company_of_unwanted_words_is_learned(spark):
    rng = random.Random(1)
    bad = [f"http://{''.join(rng.sample(['cheap', 'bonus', 'pills', 'casino'], 3))}{k}.com/" for k in range(60)]
    good = [f"http://{''.join(rng.sample(['news', 'garden', 'sports', 'online'], 2))}{k}.com/" for k in range(90)]
    held_out = {"http://cheapbonus.com/": "block", "http://bonusonline.com/cheap/bonus": "block", "http://gardennews.com/the": "allow"}
    found = judge_urls(pages(spark, [*bad, *good, *held_out]), counts(spark))
    verdicts = {r.page_id: r.verdict for r in found.collect()}
    assert [verdicts[k] for k in range(153)] == ["block"] * 60 + ["allow"] * 90 + list(held_out.values())


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), counts(spark)).collect() == []
