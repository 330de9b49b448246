import random
import re
from collections import Counter, defaultdict

import numpy as np

from pollwise.llm.source_audit import audit_sources, billionths


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plainly(rows, least, shown):
    """The same report with Python's whole numbers, one term at a time."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        each = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(whole[t] - each[s][t], t.encode()) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, shown)):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:most])}
    return out


def made_up_rows():
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("Wor", "tél", "ß", "x", "日本") for b in ("d", "É", "zz", "Q", "")]
    texts = [" 7, ".join(draw.choices(words, k=draw.randrange(30))) for _ in range(400)]
    rows = [(t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", "", None])) for t in texts]
    rows += [(None, "en", "silent"), ("", "de", "only"), ("one two", "it", "x"), ("42 --", "it", "y"), ("long " * 300_000, "en", "a"), rows[0], rows[0]]
    return rows


def test_report_equals_whole_number_arithmetic(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(7)
    for least, shown in ((30, 3), (1, 50), (10 ** 6, 5)):
        found = [tuple(r) for r in audit_sources(docs, least_documents=least, shown=shown).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plainly(rows, least, shown)


def test_many_shards_give_the_same_report(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), "text string, lang string, source string")
    one = audit_sources(docs, least_documents=2).collect()
    monkeypatch.setattr("pollwise.llm.source_audit.SHARD_COUNTS", 8)
    assert sorted(one) == sorted(audit_sources(docs, least_documents=2).collect())


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_shares_of_large_counts_are_exact():
    count, total, terms = 10 ** 15 - 7, 8 * 10 ** 15 + 3, 10 ** 6
    assert billionths(np.array([count]), np.array([total]), np.array([terms]))[0] == 1 + 10 ** 9 * (count + 5) // (total + 5 * terms)
