import random
import re

import pytest
from made_up import ODD, text
from pyspark import cloudpickle

from pollwise.llm import near_copies
from pollwise.llm.storage import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(value):
    words = WORD.findall((value or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """Every pair of documents compared on full sets."""
    sets = {i: shingles(x) for i, x in docs}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    found = list(ODD)
    for size in (12, 60, 200):
        base = text(rng, size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 25)):
                copy[rng.randrange(size)] = "changed"
            found += [" ".join(copy), " ".join(copy).upper()]
        found += [text(rng, size) for _ in range(10)]
    rng.shuffle(found)
    return list(enumerate(found, 5))


def test_groups_equal_brute_force(spark, docs):
    table = spark.createDataFrame([(i, x, 0) for i, x in docs], "doc_id long, text string, component long")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(table).collect()}
    assert found == brute_force(docs)


def test_dense_groups_take_the_second_pass(spark, docs, monkeypatch):
    monkeypatch.setattr(near_copies, "FIRST_CONFIRMED", 1)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(table).collect()}
    assert found == brute_force(docs)


@pytest.fixture(scope="module")
def pages():
    """Made-up pages of one template, most just under the wanted similarity, some pairs just over it."""
    template = [f"t{i}" for i in range(100)]
    found = []
    for i in range(300):
        own = [f"p{i}w{j}" for j in range(17)]
        if i % 4 == 1:
            own[:2] = found[-1].split()[100:102]
        found.append(" ".join(template + own))
    random.Random(4).shuffle(found)
    return list(enumerate(found))


@pytest.fixture
def small_window(monkeypatch):
    """A window of few classes, in the Python workers too."""
    monkeypatch.setattr(near_copies, "WINDOW", 4)
    cloudpickle.register_pickle_by_value(near_copies)
    yield
    cloudpickle.unregister_pickle_by_value(near_copies)


def test_regions_beyond_the_window_lose_no_links(spark, pages, small_window):
    table = spark.createDataFrame(pages, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(table).collect()}
    assert found == brute_force(pages)


def test_regions_may_span_many_partitions(spark, monkeypatch):
    """Forty classes with the same keys, of which only the first and the last have like codes."""
    codes = [bytes([i % 39]) * near_copies.CODE_BYTES for i in range(40)]
    monkeypatch.setattr(near_copies, "TREES", 1)
    keys = bytes(4 * near_copies.KEY_HASHES)
    classes = spark.createDataFrame([(i, keys, code, i) for i, code in enumerate(codes)], "id long, keys binary, code binary, component long")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = near_copies._candidates(classes, 3, Workspace(spark, "test")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in found if r.b is not None} == {(0, 39)}


def test_unlikely_codes_lose_no_link(spark):
    """Two made-up texts that are 75.8 % alike, with only 34 of 64 code bytes in common."""
    shared = [f"s3978w{i}" for i in range(104)]
    texts = [(n, " ".join(shared + [f"{x}3978v{i}" for i in range(16)])) for n, x in enumerate("ab")]
    found = near_copies.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_empty_table(spark):
    assert near_copies.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
