import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from pollwise.llm import alignment
from pollwise.llm.alignment import Rows, align_documents, tokenizers
from pollwise.llm.tokens import vocabulary_folder


def test_product_equals_the_dense_one():
    draw = np.random.default_rng(2)

    def sparse(dense):
        row, column = np.nonzero(dense)
        return Rows(np.searchsorted(row, np.arange(len(dense) + 1)), column, dense[row, column], dense.shape[1])

    def dense(rows):
        out = np.zeros((len(rows.first) - 1, rows.width), np.int64)
        out[np.repeat(np.arange(len(out)), np.diff(rows.first)), rows.columns] = rows.values
        return out

    for n, k, m in ((4, 7, 5), (1, 1, 1), (20, 3, 9), (5, 5, 0)):
        one, other = (draw.integers(0, 3, s) * draw.integers(0, 2, s) for s in ((n, k), (k, m)))
        assert (dense(sparse(one) @ sparse(other)) == one @ other).all()
        assert (dense(sparse(one).transposed()) == one.T).all()


def plainly(texts):
    """Every pair of tokens by its byte ranges, from both tokenizers on whole texts."""
    tokens, links, out = tokenizers(vocabulary_folder()), [], []
    for text in texts:
        a = tokens.one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tokens.other.encode(text or "")
        data = [[table[i] for i in ids] for ids, table in ((a, tokens.one_bytes), (b, tokens.other_bytes))]
        if not text or any(b"".join(x) != (" " + text).encode() for x in data):
            links.append([])
            out.append((0, 0, 0, ""))
            continue
        one, other = ([0, *accumulate(map(len, x))] for x in data)
        links.append([(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if one[i] < other[j + 1] and other[j] < one[i + 1]])
        common = [0, *sorted(set(one[1:]) & set(other[1:]))]
        groups = [[",".join(str(x) for x, at in zip(ids, ends[1:], strict=True) if start < at <= end) for ids, ends in ((a, one), (b, other))]
                  for start, end in zip(common[:-1], common[1:], strict=True)]
        out.append((len(a), len(b), len(groups), hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest()))
    counts, most = Counter(x for found in links for x in found), defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*x, len(found), sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found)) for x, found in zip(out, links, strict=True)]


TEXTS = [
    None, "", " ", "  ", "a ", "a  ", " lead", "one\n two\n\n  three \n", "x  y  z", "x　  y", "no   break", "a▁b", "plain ▁ sign",
    "<|endoftext|> </s> <s> <0x41> x<|endoftext|>", "tab\t b\r\n c", "“quote” x … y", "nul\0 byte", "日本語 テキスト  ok", "é é ok", "\x85  q",
    "don't  's  x's we'll", "🙂🙂 🙂", "\n", "unbrokenletters" * 40, "the same words the same words", "the same words the same words", "Zürich, São Paulo; 12345 678",
]


def test_documents_equal_a_plain_comparison_of_byte_ranges(spark, monkeypatch):
    rows = [(i if i != 7 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, n_a int").repartition(4)
    wanted = sorted(((k, *x) for (k, *_), x in zip(rows, plainly(TEXTS), strict=True)), key=str)
    for size in (alignment.GROUP_BYTES, 50):
        monkeypatch.setattr(alignment, "GROUP_BYTES", size)
        found = align_documents(docs, vocabulary_folder()).select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum")
        assert sorted((tuple(r) for r in found.collect()), key=str) == wanted


def test_empty_table_and_long_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(empty, vocabulary_folder()).collect() == []
    long_text = " ".join(f"word{i % 1000}" for i in range(200_000))
    row = align_documents(spark.createDataFrame([(1, long_text)], empty.schema), vocabulary_folder()).first()
    assert row.n_links >= max(row.n_a, row.n_b) >= row.n_groups >= 200_000
