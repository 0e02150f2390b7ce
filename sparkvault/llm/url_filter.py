"""URL filter: explicit rules first, then a classifier over the words in host and path.

Sites often run words together (``cheappillsonline``). Such names are split in three steps:

1. a unigram model: how often each word occurs in a body of text;
2. every distinct name is cut into the most likely words (Viterbi);
3. a multinomial naive Bayes model scores the words of host and path.

The model learns from the URLs themselves. Those whose words include one of a few plainly
unwanted terms count as blocked, all others as allowed, so words that keep such company
weigh against a URL too.

Names are split and weighed once each, not once per page, however many pages a site has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus, stored

LONGEST_WORD = 24   # letters; a longer name can still be one word as a whole

# What example URLs are labelled by: words for advertising, adult, betting, pharmacy, malware and spam sites.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "phishing",
                  "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx")

# Verdict and the host and start of path that it holds for.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first '://', up to '/', '?' or '#', with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to '?' or '#'; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]] = SITE_RULES) -> Column:
    """The longest rule (verdict, rule) that fits, or null. Of equally long ones the first wins.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((F.col(host) == site) | F.endswith(F.col(host), F.lit("." + site))) & F.startswith(F.col(path), F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def word_counts(texts: DataFrame) -> DataFrame:
    """word, n: how often each word occurs in ``text``, markup left out."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"<[^>]*>|(\p{L}+)"), 1)
    return (texts.select(F.explode(words).alias("word")).where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words of ``name``.

    A piece that is no known word is the less likely the longer it is, so that unknown
    names stay whole rather than fall into letters.
    """
    letter = math.log(10)
    unknown = letter - math.log(max(total, 1))
    best: list[tuple[float, int]] = [(0.0, 0)]  # of each beginning: log-likelihood, start of its last word
    for end in range(1, len(name) + 1):
        options = [(unknown - end * letter, 0)]
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            options.append((best[start][0] + (math.log(n / total) if n else unknown - (end - start) * letter), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """name, words: every distinct name cut into its most likely words.

    Each name meets only the counts of its own pieces, so the vocabulary is never held whole.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    n = F.length("name")
    pieces = names.select("name", F.explode(F.sequence(F.lit(1), n)).alias("start")).select(
        "name", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), n - F.col("start") + 1)),
                                      lambda k: F.substring("name", F.col("start"), k))).alias("word")).distinct()
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(name, {k["word"]: k["n"] for k in own or ()}, total)
                     for name, own in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.record_batch([batch.column("name"), pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return names.join(known, "name", "left").select("name", "known").mapInArrow(split, "name string, words array<string>")


def word_weights(examples: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes over examples (words, blocked): weight of each word, and the prior.

    A weight is the log of how much likelier the word is in blocked examples; add-one smoothing.
    """
    words = examples.select("blocked", F.explode("words").alias("word"))
    counted = stored(words.groupBy("word").agg(F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")),
                     "word-classes")
    size = counted.agg(F.count(F.lit(1)).alias("words"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    share = math.log(((size["good"] or 0) + size["words"] + 1) / ((size["bad"] or 0) + size["words"] + 1))
    classes = examples.agg(F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")).first()
    prior = math.log((classes["bad"] + 1) / (classes["good"] + 1))
    return counted.select("word", (F.log((F.col("bad") + 1) / (F.col("good") + 1)) + share).alias("weight")), prior


def url_scores(urls: DataFrame, counts: DataFrame, unwanted: Sequence[str] = UNWANTED_WORDS) -> tuple[DataFrame, float]:
    """url, score of every distinct URL with a name in it, and the score of URLs without any.

    Above 0, a URL is likelier blocked than allowed.
    """
    parts = F.lower(F.concat(url_host("url"), F.lit("/"), url_path("url")))
    named = stored(urls.select("url").distinct()
                   .select("url", F.explode(F.regexp_extract_all(parts, F.lit(r"(\p{L}+)"), 1)).alias("name")), "url-names")
    words = stored(split_names(named.select("name").distinct(), counts), "name-words")
    split = named.join(words, "name").groupBy("url").agg(F.flatten(F.collect_list("words")).alias("words"))
    blocked = F.arrays_overlap("words", F.array(*[F.lit(w) for w in unwanted]))
    weights, prior = word_weights(split.select("words", blocked.alias("blocked")))
    of_name = (words.select("name", F.explode("words").alias("word")).join(weights, "word")
               .groupBy("name").agg(F.sum("weight").alias("weight")))
    return named.join(of_name, "name").groupBy("url").agg((F.sum("weight") + prior).alias("score")), prior


def judge_urls(pages: DataFrame, counts: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES,
               unwanted: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, score.

    ``counts`` (word, n) is the unigram model. A rule's verdict stands; else a score above 0
    blocks. A null URL, or one without '://', has an empty host and path and no rule, and is
    judged by how common blocked URLs are. Repeated rows each get their own. Other columns
    are ignored.
    """
    scores, prior = url_scores(pages, counts, unwanted)
    judged = (pages.select("page_id", "url").join(scores, "url", "left")
              .select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                      F.coalesce("score", F.lit(prior)).alias("score"))
              .withColumn("rule", matching_rule("host", "path", rules)))
    verdict = F.coalesce("rule.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"), "score")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL; the pages' own text gives the unigram model."""
    pages = read_corpus(spark, tables_dir, "pages")
    counts = stored(word_counts(pages.select(F.col("html").alias("text"))), "word-counts")
    return judge_urls(pages, counts)
