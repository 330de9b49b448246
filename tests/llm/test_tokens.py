import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from made_up import ODD, text

from pollwise.llm import id_blocks, packing, token_files, tokens

TEXTS = [*ODD, "it's  I'LL<|endoftext|> hi", "a b\n\n c ", "x \n y  z", "é, è\n“q”… ×, ü÷", *(text(random.Random(i), 50 * i) for i in range(9))]


@pytest.fixture(scope="module")
def plain():
    encoder = tokens.encoder(tokens.vocabulary_path()).tokenizer
    return [[*encoder.encode(x or "", add_special_tokens=False).ids, 0] for x in TEXTS]


def test_pieces_give_the_ids_of_whole_texts(plain):
    found = []
    for ids, first in tokens.Encoder(tokens.vocabulary_path()).encode(pa.array(TEXTS)):
        found += [ids[a:b].tolist() for a, b in itertools.pairwise(first)]
    assert found == plain


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("limit", [1, 2, 300, 50_257, 1 << 32])
def test_id_blocks_round_trip(size, limit):
    ids = np.random.default_rng(size).integers(0, limit, size, dtype=np.uint64).astype(np.uint32)
    ids[::50] = limit - 1
    coded = id_blocks.encode(ids)
    assert (id_blocks.decode(coded) == ids).all()
    assert (id_blocks.decode(coded, size // 3, size // 2) == ids[size // 3:size // 2]).all()


def test_token_files_hold_every_document_in_order(spark, plain, tmp_path):
    docs = spark.createDataFrame([(3 * i, x, 1) for i, x in enumerate(TEXTS)], "doc_id long, text string, key int").repartition(5)
    token_files.write_token_files(docs, f"{tmp_path}/ids", tokens.vocabulary_path())
    start, expected = 0, []
    for i, ids in enumerate(plain):
        expected.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()] == expected


def test_no_other_widths_pad_less():
    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths = np.sort(rng.choice(30, rng.integers(1, 8), replace=False) + 1)
        counts, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))

        def padding(widths):
            return sum(int(n) * (min(w for w in widths if w >= x) - int(x)) for x, n in zip(lengths, counts, strict=True))

        found = packing.best_widths(lengths, counts, buckets)
        others = itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
        assert len(found) <= buckets and padding(found) == min(padding([*x, lengths[-1]]) for x in others)


def test_batches_hold_every_token_once_within_budget(spark, plain):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.pack(packing.token_counts(docs, tokens.vocabulary_path()), most=64, buckets=4, budget=200).collect()
    spans = sorted((r.doc_id, r.start, r.length) for r in rows)
    assert spans == [(i, at, min(64, len(ids) - at)) for i, ids in enumerate(plain) for at in range(0, len(ids), 64)]
    assert all(r.length <= r.width and (r.slot + 1) * r.width <= 200 for r in rows)
    assert len({(r.width, r.batch, r.slot) for r in rows}) == len(rows)
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
