"""Runs of repeated words, centroid clusters and URL verdicts on made-up rows, against plain versions of the same."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cohortpulse.llm.centroids import CentroidTree, cluster_vectors
from cohortpulse.llm.periodic_runs import find_runs, word_runs
from cohortpulse.llm.url_templates import Rule, judge_urls

VECTORS = "vec_id long, embedding array<double>, distance string"


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, whatever the words; of equal stretches the one of the smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(seed: int) -> list[int]:
    choose = random.Random(seed)
    words = [choose.randrange(choose.choice([1, 2, 3, 8])) for _ in range(choose.randrange(60))]
    if words and seed % 2:
        start = choose.randrange(len(words))
        period = choose.randint(1, len(words) - start)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_word_runs_equal_plain_search(least):
    for seed in range(1500):
        words = made_up_words(seed)
        assert word_runs(words, least) == plain_runs(words, least), words


def test_runs_of_texts(spark):
    texts = [None, "", " \n", "again " * 40, "é\u00a0x \tb\x0b" * 9, "same words here " * 3, *(" ".join(map(str, made_up_words(i))) for i in range(300))]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    found = find_runs(spark.createDataFrame([(i, text, "mine") for i, text in rows], "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[3 if row.doc_id is None else row.doc_id] or "").encode().split()
        wanted = plain_runs(words, 12)
        repeated = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == wanted
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in repeated)


def test_tree_finds_the_first_of_the_nearest_centroids():
    choose = np.random.default_rng(3)
    for count in (1, 2, 3, 16, 40):
        centroids, vectors = choose.integers(-3, 4, (count, 4)), choose.integers(-4, 5, (500, 4))
        squared = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster, distance = CentroidTree(centroids).nearest(vectors)
        assert (cluster == squared.argmin(1)).all() and (distance == squared.min(1)).all()


@pytest.mark.parametrize("count", [0, 3, 400])
def test_clusters_equal_plain_rounds(spark, count):
    choose = random.Random(count)
    vectors = {i: [choose.randint(-9, 9) / 7 for _ in range(3)] for i in range(count)}
    odd = [(-1, None), (-2, [1.0, None, 0.0]), (-3, [1.0]), (-4, [math.nan, 0.0, 0.0]), (-5, [math.inf, 0.0, 0.0]), (-6, [1e300, 0.0, 0.0]), (-7, [])]
    rows = spark.createDataFrame([(i, v, "mine") for i, v in [*vectors.items(), *odd]], VECTORS)
    found = {row.vec_id: row for row in cluster_vectors(rows, clusters=5, rounds=3, size=3, scale=64).collect()}

    whole = {i: np.array([math.floor(64 * x) for x in v]) for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]
    centroids = [whole[i] for i in first]

    def nearest(vector: np.ndarray) -> tuple[int, int]:
        return min((int(((vector - c) ** 2).sum()), number) for number, c in enumerate(centroids))
    for _ in range(3):
        cluster = {i: nearest(v)[1] for i, v in whole.items()}
        for number in set(cluster.values()):
            members = [whole[i] for i in whole if cluster[i] == number]
            centroids[number] = sum(members) // len(members)
    result = {i: nearest(v) for i, v in whole.items()}
    assert {i: (row.distance, row.cluster) for i, row in found.items()} == result
    for i, row in found.items():
        assert row.centroid == centroids[row.cluster].tolist() and row.inertia == sum(distance for distance, _ in result.values())
        assert row.cluster_inertia == sum(distance for distance, number in result.values() if number == row.cluster)


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "shop.org", "/item/sale-")]


def test_longest_rule_decides(spark):
    urls = {"http://a.NET/x": "net/", "http://www.example.net/en/1?q": "net/ example.net/en/", "http://xexample.net/en/1": "net/", "ftp://net?x/": None,
            "net/": None, None: None, "": None, "http://a.b://net/": None, "http://example.net/en": "net/", "http://u/?http://a.net/": None}
    rows = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = {row.page_id: row for row in judge_urls(rows, RULES).collect()}
    for number, rules in enumerate(urls.values()):
        assert found[number].rule == (rules and rules.split(" ")[-1])
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "block", "allow"]
    assert (found[0].host, found[1].path, found[3].host, found[3].path, found[5].host) == ("a.net", "/en/1", "net", "", "")


def test_templates_merge_like_branches_and_reject_blocked_ones(spark):
    """On a made-up shop nearly all items are on sale, which a rule blocks; one item escapes the rule."""
    urls = [f"http://shop.org/item/sale-{i}" for i in range(300)] + ["http://shop.org/item/last-one"]
    urls += [f"http://shop.org/{language}/{i}" for i in range(100) for language in ("en", "fr")]
    urls += [f"http://shop.org/about/{'team' if i % 2 else 'press'}" for i in range(100)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[row.page_id].removeprefix("http://shop.org"): row for row in judge_urls(rows, RULES).collect()}
    assert (found["/item/last-one"].template, found["/item/last-one"].verdict, found["/item/last-one"].rule) == ("/item/*", "block", None)
    assert found["/en/7"].template == found["/fr/8"].template == "/(en|fr)/*" and found["/en/7"].verdict == "allow"
    assert found["/about/team"].template == "/about/(press|team)"


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
