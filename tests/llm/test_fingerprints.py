import hashlib
import random

import numpy as np
import pyarrow as pa

from pollwise.llm.fingerprints import PrefixHashes, common_start, fingerprint_documents, fingerprints, likeness, read_fingerprint


def test_spans_and_extensions_equal_a_direct_comparison():
    draw = random.Random(3)
    data = bytes(draw.choice(b"ab") for _ in range(300)) * 2
    hashes = PrefixHashes(np.frombuffer(data, np.uint8))
    for _ in range(500):
        i, j = draw.randrange(600), draw.randrange(600)
        n = draw.randrange(600 - max(i, j))
        assert (hashes.span(i, i + n) == hashes.span(j, j + n))[0] == (data[i:i + n] == data[j:j + n])
        longest = next((k for k in range(600 - max(i, j)) if data[i + k] != data[j + k]), 600 - max(i, j))
        assert hashes.extension(i, j)[0] == longest
    assert (hashes.spans_of(16) == hashes.span(np.arange(585), np.arange(16, 601))).all()


def made_up_words(draw, n):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(n))


def test_likeness_follows_the_shared_part():
    draw = random.Random(5)
    text, other = made_up_words(draw, 2000), made_up_words(draw, 2000)
    n = len(text)
    cases = {text: 1, other: 0, text[:n // 2] + other[n // 2:]: 0.5, other[:n // 10] + text[n // 10:]: 0.9, "new start " + text: 1,
             text * 300: 0.003, "": 0}  # the last but one is over a megabyte long
    found = fingerprints(pa.array([text, *cases]))
    for wanted, x in zip(cases.values(), found[1:], strict=True):
        assert abs(likeness(found[0], x) - wanted) < 0.2
        assert likeness(found[0], x) == likeness(x, found[0])
    assert likeness(found[-1], found[-1]) == 1
    assert all(read_fingerprint(x.text()) == x for x in found)
    assert common_start(found[0], found[3]) <= n // 2 < common_start(found[0], found[3]) + 2 * found[0].step


def expected(rows):
    """The order of documents and their edited texts, plainly."""
    line = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    out = []
    for (key, text), (_, after) in zip(line, line[1:] + line[:1], strict=True):
        text, after = text or "", after or ""
        k = len(text) // 4
        out.append((key, len(text), hashlib.sha256((text[:len(text) - k] + after[:k]).encode()).hexdigest()))
    return sorted(out, key=str)


def test_documents_follow_each_other_across_ranges(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(-900, 900) * 7, made_up_words(draw, draw.randrange(60))) for _ in range(300)]
    rows += [(5, None), (6, ""), (12, "é"), (13, "日本語のテキスト"), (None, "no key"), (20, "x" * 100_000), (21, "x" * 100_000), (rows[0][0], rows[0][1])]
    for part in (rows, rows[:1], []):
        docs = spark.createDataFrame([(k, t, 1, "r") for k, t in part], "doc_id long, text string, bucket int, fingerprint string").repartition(5)
        found = fingerprint_documents(docs).collect()
        assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=str) == expected(part)
    found = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[20].fingerprint == found[21].fingerprint and found[20].near_next == 1 and found[20].near_edited == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())
