import random
import re
from collections import Counter
from math import log2
from time import perf_counter

import numpy as np
import pyarrow as pa
import pytest
from made_up import ODD, text
from pyspark.sql import functions as F

from pollwise.llm import language_id, quality_net, quality_rules, toxicity

DOCS = "doc_id long, text string, lang string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, rng.randrange(8, 90), ("north", "south")[i % 2]), ("north", "south")[i % 2], "") for i in range(600)]
    return spark.createDataFrame(rows + [(1000 + i, x, None, None) for i, x in enumerate(ODD)], DOCS).cache()


def code_length(value: bytes, seen: list[bytes], order: int) -> float:
    """Bits of a text by partial matching, from counts made for each byte anew."""
    seen = [bytes(order) + x for x in seen]
    padded, bits = bytes(order) + value, 0.0
    for at in range(order, len(padded)):
        for k in range(order, -1, -1):
            context = padded[at - k:at]
            after = Counter(x[i] for x in seen for i in range(order, len(x)) if x[i - k:i] == context)
            if after[padded[at]]:
                bits += log2((sum(after.values()) + len(after)) / after[padded[at]])
                break
            if after.total():
                bits += log2((sum(after.values()) + len(after)) / len(after))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_counting_anew(spark):
    seen = {"a": ["abracadabra", "abba"], "b": ["banana band"]}
    rows = [(i, x, lang, "") for i, (lang, x) in enumerate((k, x) for k, v in seen.items() for x in v)]
    model = language_id.train(spark.createDataFrame(rows, DOCS), order=2)
    texts = ["abracadabra", "bandana", "zebra", "ä", ""]
    bits, _ = model.score(pa.array(texts))
    expected = [[code_length(x.encode(), [y.encode() for y in seen[k]], 2) for k in model.languages] for x in texts]
    assert np.allclose(bits, expected, atol=1e-3)


def test_languages_of_held_out_texts(docs):
    model = language_id.train(docs.where("doc_id % 3 != 0"))
    rows = docs.select("doc_id", "lang", "text", language_id.identify(F.col("text"), model).alias("found")).collect()
    assert all(r.found.language == r.lang for r in rows if r.lang)
    for r in rows:
        assert (r.found.language == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.found.score <= 1
    untaught = language_id.train(docs.where("lang is null"))
    assert {r.x for r in docs.select(language_id.identify(F.col("text"), untaught)["language"].alias("x")).collect()} == {"und"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; bad ones shout or repeat a word, toxic ones hold one of two made-up slurs."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        value, good, toxic = text(rng, rng.randrange(20, 120)), int(i % 4 != 0), int(i % 5 == 0)
        if not good:
            value = " ".join(x.upper() + "!!" for x in value.split()) if i % 8 else " ".join([rng.choice(value.split())] * 40)
        if toxic:
            value += f" and you {rng.choice(['snorkwit', 'grubface'])} go"
        rows.append((i, value, good, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_held_out_quality(labelled):
    docs, labels = labelled
    learned = labels.where("doc_id % 3 != 0")
    net = quality_net.train(docs, learned)
    verdict = quality_rules.train(docs, learned)
    rows = docs.where("doc_id % 3 = 0").join(labels, "doc_id").select(
        "quality", (quality_net.probability(F.col("text"), net) >= quality_net.GOOD).alias("net"),
        quality_rules.judge(F.col("text"), verdict)["kept"].alias("rules")).collect()
    for name in ("net", "rules"):
        assert np.mean([r[name] == bool(r.quality) for r in rows]) > 0.95


def test_held_out_toxicity_and_its_passages(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels.where("doc_id % 3 != 0"))
    rows = docs.where("doc_id % 3 = 0").join(labels, "doc_id").select("text", "toxic", toxicity.toxicity(F.col("text"), model).alias("found")).collect()
    assert np.mean([(r.found.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.95
    marked = [r.text[p.begin:p.end] for r in rows if r.toxic for p in r.found.passages]
    assert marked and all("snorkwit" in x or "grubface" in x for x in marked)


def test_segments_equal_repeated_best_splits():
    """The definition: the best segment, then the same on what lies left and right of it."""

    def split(scores, shift=0):
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[b] - sums[a], -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return [*split(scores[:a], shift), (a + shift, b + shift, float(best[0])), *split(scores[b:], shift + b)]

    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.normal(-0.3, 1, rng.integers(0, 14))
        found = toxicity.passages(scores)
        assert [x[:2] for x in found] == [x[:2] for x in split(scores)]
        assert np.allclose([x[2] for x in found], [x[2] for x in split(scores)])


def test_segment_search_takes_linear_time():
    """Every third of 300,000 tokens above zero, and no two can be joined: a scan of all earlier ones would take minutes."""
    scores = np.where(np.arange(300_000) % 3 == 0, 1.0, -0.9)
    began = perf_counter()
    assert len(toxicity.passages(scores)) == 100_000
    assert perf_counter() - began < 10


def test_rule_counts_equal_a_plain_count(spark):
    rng = random.Random(8)
    texts = [*ODD, "a\na\n", "a\n a\na", "b\r\nb\r\n", "a b c d e a b c d e", *("\n".join(text(rng, 4) for _ in range(i)) for i in range(30))]
    model = quality_rules.fit(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in table.select("text", quality_rules.judge(F.col("text"), model).alias("found")).collect():
        value = r.text or ""
        words = WORD.findall(value)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        lines = [x for x in value.split("\n") if WORD.search(x)]
        assert tuple(r.found)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value)), len(lines) - len(set(lines)), len(covered))
        assert r.found.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_tables_without_rows_or_labels(labelled, docs):
    rows, labels = labelled
    none = labels.where("false")
    for column in (quality_net.probability(F.col("text"), quality_net.train(rows, none)),
                   quality_rules.judge(F.col("text"), quality_rules.train(rows, none))["quality"],
                   toxicity.toxicity(F.col("text"), toxicity.train(rows, none))["score"]):
        assert all(0 <= r.x <= 1 for r in docs.select(column.alias("x")).collect())
        assert docs.where("false").select(column).count() == 0
