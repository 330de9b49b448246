"""Language identification by prediction by partial matching (PPM).

For every language a context tree holds how often each byte followed each context of up to
``order`` bytes. A text costs, in each language, the bits an arithmetic coder would spend on
it: a byte seen after the longest known context costs -log2(count / (total + kinds)), and
otherwise an escape of -log2(kinds / (total + kinds)) bits is paid and the next shorter
context is asked, down to a flat 8 bits. The statistics are frozen after training, so the
cost of a byte depends only on it and the ``order`` bytes before it; all costs are tabulated
once and a text is scored by table lookups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.lookup import Lookup
from pollwise.llm.sampling import thin
from pollwise.llm.textbytes import Block, blocks, sum_rows

UNDETERMINED = "und"
RESULT = "language string, score double, bits_per_byte double"
FLAT_BITS = 8.0


def contexts(block: Block, order: int) -> np.ndarray:
    """Every byte with the ``order`` bytes before it, packed into an integer, byte itself lowest.

    Bytes before the start of a text count as zero."""
    packed = block.data.astype(np.uint64)
    for back in range(1, order + 1):
        packed[back:] |= block.data[:-back].astype(np.uint64) << np.uint64(8 * back)
    for place in range(order):
        at = block.starts + place
        at = at[at < block.ends]
        packed[at] &= np.uint64((1 << 8 * (place + 1)) - 1)
    return packed


@dataclass
class ContextTrees:
    """Code lengths in bits, one column per language, for every known byte in context."""

    languages: list[str]
    order: int
    symbols: list[tuple[Lookup, np.ndarray]]
    escapes: list[tuple[Lookup, np.ndarray]]

    @classmethod
    def build(cls, languages: list[str], order: int, grams: np.ndarray, language: np.ndarray,
              counts: np.ndarray) -> ContextTrees:
        """From the count of every packed byte-in-context of the highest order per language."""
        symbols, escapes = [], []
        for k in range(order + 1):
            seen, at = np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            count = np.zeros((len(seen), len(languages)))
            np.add.at(count, (at, language), counts)
            context, of = np.unique(seen >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(context), len(languages)))
            np.add.at(total, of, count)
            np.add.at(kinds, of, count > 0)
            known = total > 0
            escape = np.where(known, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
            shorter = np.full(count.shape, FLAT_BITS)
            if k:
                table, bits = symbols[-1]
                shorter = bits[table.find(seen & np.uint64((1 << 8 * k) - 1))]
            direct = np.log2(np.maximum((total + kinds)[of], 1) / np.maximum(count, 1))
            symbols.append((Lookup(seen), np.where(count > 0, direct, shorter + escape[of]).astype(np.float32)))
            escapes.append((Lookup(context), escape.astype(np.float32)))
        return cls(languages, order, symbols, escapes)

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Code length of every packed byte-in-context in each language."""
        table, known = self.symbols[self.order]
        found = table.find(packed)
        out = known.take(found, axis=0)
        todo = np.flatnonzero(found < 0)
        out[todo] = 0
        for k in range(self.order, -1, -1):
            if k < self.order:
                table, known = self.symbols[k]
                found = table.find(packed[todo] & np.uint64((1 << 8 * (k + 1)) - 1))
                out[todo[found >= 0]] += known[found[found >= 0]]
                todo = todo[found < 0]
            table, escape = self.escapes[k]
            context = table.find((packed[todo] >> np.uint64(8)) & np.uint64((1 << 8 * k) - 1))
            out[todo[context >= 0]] += escape[context[context >= 0]]
        out[todo] += FLAT_BITS
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Total bits of every text in each language, and its length in bytes."""
        bits = np.zeros((len(texts), len(self.languages)))
        size = np.zeros(len(texts))
        for block in blocks(texts if self.languages else texts[:0]):
            rows = slice(block.first, block.first + len(block.starts))
            bits[rows] = sum_rows(self.bits(contexts(block, self.order)), np.append(block.starts, len(block.data)))
            size[rows] = block.ends - block.starts
        return bits, size


def train(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          order: int = 4, texts_per_language: int = 1500) -> ContextTrees:
    """Count bytes in context over about ``texts_per_language`` whole texts of each language.

    Rows without text or label are skipped. The counts are made by the tasks and summed by
    Spark; what reaches the driver is bounded by the number of training texts.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(key, text, label)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).dictionary_encode()
            of = labels.indices.to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                packed = contexts(block, order)
                language = np.repeat(of[block.first:block.first + len(block.starts)], block.ends - block.starts)
                for i in np.unique(language):
                    grams, n = np.unique(packed[language == i], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "language": pa.DictionaryArray.from_arrays(np.full(len(grams), i, np.int32),
                                                                   labels.dictionary).cast(pa.string()),
                        "gram": grams.astype(np.int64), "n": n.astype(np.int64)})

    sample = thin(rows, label, key, texts_per_language).select(text, F.col(label).cast("string"))
    table = (sample.mapInArrow(count, "language string, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table["language"].unique().to_pylist()))
    place = {x: i for i, x in enumerate(languages)}
    coded = table["language"].combine_chunks().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    column = np.array([place[x] for x in coded.dictionary.to_pylist()], np.int64)
    return ContextTrees.build(languages, order, table["gram"].to_numpy().astype(np.uint64),
                              column[coded.indices.to_numpy()] if languages else np.zeros(0, np.int64),
                              table["n"].to_numpy())


def identify(text: Column, model: ContextTrees) -> Column:
    """A struct of the text's language, the score and the bits per byte in that language.

    The score is the language's posterior probability when all are equally likely before.
    Null texts, texts without a letter, and all texts under a model without languages give
    ``und`` with score 0 and null bits.
    """

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        bits, size = model.score(texts)
        clear = lettered.fill_null(False).to_numpy(zero_copy_only=False) & bool(model.languages)
        best = bits.argmin(axis=1) if model.languages else np.zeros(len(size), int)
        least = bits[np.arange(len(best)), best] if model.languages else np.zeros(len(size))
        share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1) if model.languages else least
        names = np.array([*model.languages, UNDETERMINED], object)
        return pa.StructArray.from_arrays(
            [pa.array(np.where(clear, names[best], UNDETERMINED), pa.string()),
             pa.array(np.where(clear, share, 0.0)),
             pa.array(least / np.maximum(size, 1), mask=~clear)],
            ["language", "score", "bits_per_byte"])

    return scored(text, text.rlike(r"\p{L}"))


def keeps(text: Column, model: ContextTrees) -> Column:
    """Whether a text is in one of the model's languages: it has one, and the language's
    statistics code the text in fewer bits than its plain bytes take."""
    return F.coalesce(identify(text, model)["bits_per_byte"] < FLAT_BITS, F.lit(False))
