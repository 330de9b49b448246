"""Quality rules for documents: fixed thresholds on counts, then a learned verdict.

The counts describe whole texts: words, symbols, repeated lines and repeated five-word
windows. What passes their limits is judged by a logistic regression on hashed word and
character n-grams, whose probability is calibrated on texts that it didn't learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.sampling import labelled
from pollwise.llm.textbytes import WORD_BYTE, Block, Words, blocks, mix, row_of, span_hashes, sum_rows, words

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
KEEP = 0.35
WINDOW_WORDS = 5
BITS = 18
CHARACTERS = 4
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, quality double, kept boolean")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeated(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For every key, how many equal ones its row holds, itself included."""
    _, at, n = np.unique(mix(keys + mix(rows.astype(np.uint64))), return_inverse=True, return_counts=True)
    return n[at]


def counts(block: Block, found: Words, hashes: np.ndarray) -> np.ndarray:
    """Columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of every text."""
    size = len(block.data)
    edges = np.append(block.starts, size)
    first_bytes = (block.data & 0xC0) != 0x80
    chars = sum_rows((first_bytes & WORD_BYTE[block.data]).astype(np.int64), edges)
    symbols = sum_rows(_SYMBOL[block.data].astype(np.int64), edges)

    breaks = np.flatnonzero(block.data == 10)
    begin = np.unique(np.concatenate([block.starts, breaks + 1]))
    begin = begin[begin < size]
    end = np.append(begin[1:], size)
    end = end - ((end > begin) & (block.data[end - 1] == 10)) if size else end
    worded = np.searchsorted(found.starts, begin) < np.searchsorted(found.starts, end)
    begin, end = begin[worded], end[worded]
    line_row = np.searchsorted(block.starts, begin, "right") - 1
    lines = np.bincount(line_row, minlength=len(block.starts))
    distinct = np.unique(mix(span_hashes(block.data, begin, end) + mix(line_row.astype(np.uint64))), return_index=True)[1]
    duplicate = lines - np.bincount(line_row[distinct], minlength=len(block.starts))

    of = row_of(found.first)
    at = np.flatnonzero(np.arange(len(of)) + WINDOW_WORDS <= found.first[of + 1])
    window = np.zeros(len(at), np.uint64)
    for place in range(WINDOW_WORDS):
        window = mix(window + hashes[at + place])
    again = at[repeated(window, of[at]) > 1]
    covered = np.zeros(len(of) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW_WORDS, -1)
    inside = (np.cumsum(covered)[:-1] > 0).astype(np.int64)
    return np.column_stack([np.diff(found.first), chars, symbols, duplicate, sum_rows(inside, found.first)])


def features(block: Block, found: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed buckets and where each text's begin, for words, word pairs and character n-grams."""
    of = row_of(found.first)
    pair = np.flatnonzero(of[1:] == of[:-1])
    grams = block.data.astype(np.uint32)
    for back in range(1, CHARACTERS):
        grams[back:] |= block.data[:-back].astype(np.uint32) << np.uint32(8 * back)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    low = np.uint64((1 << BITS) - 1)
    return [((hashes & low).astype(np.int64), found.first),
            ((mix(hashes[pair] + hashes[pair + 1] * np.uint64(3)) & low).astype(np.int64), np.searchsorted(pair, found.first)),
            (grams, np.append(block.starts, len(block.data)))]


@dataclass
class Verdict:
    """Weights of the hashed features, one row per kind, and the calibrated curve."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, block: Block, found: Words, hashes: np.ndarray) -> np.ndarray:
        """Each kind of feature counts by its mean weight, so long texts aren't louder. The first
        characters of a text see a few of the text before it in the block, so they're left out."""
        out = np.zeros(len(block.starts))
        for weight, (buckets, first) in zip(self.weights, features(block, found, hashes), strict=True):
            value = weight[buckets]
            if len(buckets) == len(block.data) and buckets.dtype == np.uint32:
                value = _without_edges(value, block)
            out += sum_rows(value, first) / np.maximum(np.diff(first), 1)
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def _without_edges(value: np.ndarray, block: Block) -> np.ndarray:
    for place in range(CHARACTERS - 1):
        at = block.starts + place
        value[at[at < block.ends]] = 0
    return value


def fit(texts: pa.Array, good: np.ndarray, weight: np.ndarray, steps: int = 40, rate: float = 8.0, decay: float = 1e-5) -> Verdict:
    """Logistic regression by AdaGrad over all texts at once, then a calibration of its margin.

    Every fourth text is kept out of the regression; on those, a two-parameter logistic curve
    turns the margin into a probability."""
    held_out = np.arange(len(good)) % 4 == 0
    entries: list[list[np.ndarray]] = [[], [], []]
    for block in blocks(texts):
        found = words(block)
        hashes = span_hashes(block.data, found.starts, found.ends)
        for kind, (buckets, first) in enumerate(features(block, found, hashes)):
            keep = np.ones(len(buckets), np.float32)
            if kind == 2:
                keep = _without_edges(keep, block)
            row = row_of(first)
            key, at = np.unique(row << BITS | buckets.astype(np.int64), return_inverse=True)
            share = np.bincount(at, keep / np.maximum(np.diff(first), 1)[row], len(key))
            entries[kind].append(np.column_stack([(key >> BITS) + block.first, key & ((1 << BITS) - 1), share]))
    held = [np.concatenate(x) if x else np.zeros((0, 3)) for x in entries]
    row = np.concatenate([x[:, 0] for x in held]).astype(np.int64)
    bucket = np.concatenate([x[:, 1] + (k << BITS) for k, x in enumerate(held)]).astype(np.int64)
    share = np.concatenate([x[:, 2] for x in held])
    weights, squares, bias = np.zeros(3 << BITS), np.full(3 << BITS, 1e-12), 0.0
    learns = ~held_out / max(1, (~held_out).sum())
    for _ in range(steps):
        margin = np.bincount(row, weights[bucket] * share, len(good)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good) * learns
        slope = np.bincount(bucket, error[row] * share, 3 << BITS) + decay * learns.max(initial=0) * weights
        squares += slope * slope
        weights -= rate * slope / np.sqrt(squares)
        bias -= error.sum()
    model = Verdict(weights.reshape(3, -1).astype(np.float32))
    margin = np.bincount(row, weights[bucket] * share, len(good))[held_out]
    x = np.column_stack([margin, np.ones(len(margin))])
    curve = np.array([1.0, bias])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        pull = np.array([1e-3, 1e-3])
        down = x.T @ (weight[held_out] * (good[held_out] - p)) - pull * curve
        curve = curve + np.clip(np.linalg.solve((x * (weight[held_out] * p * (1 - p))[:, None]).T @ x + np.diag(pull), down), -1, 1)
    model.slope, model.offset = curve.tolist()
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
          per_label: int = 1200) -> Verdict:
    """Learn from about ``per_label`` whole texts of either label."""
    rows = labelled(docs, labels, label, per_label, text, key).toArrow()
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy(), rows["weight"].to_numpy())


def judge(text: Column, model: Verdict) -> Column:
    """A struct of the counts, ``base_failed`` (under ``LEAST_WORDS`` words, or over
    ``MOST_REPEATED_PERCENT`` % of them in repeated windows), the calibrated ``quality`` and
    ``kept`` (base not failed, quality at least ``KEEP``). Null counts as empty."""

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        table, quality = [np.zeros((0, 5), np.int64)], [np.zeros(0)]
        for block in blocks(texts):
            found = words(block)
            hashes = span_hashes(block.data, found.starts, found.ends)
            table.append(counts(block, found, hashes))
            quality.append(model.probability(model.margin(block, found, hashes)))
        n, *others = np.concatenate(table).T
        good = np.concatenate(quality)
        failed = (n < LEAST_WORDS) | (100 * others[-1] > MOST_REPEATED_PERCENT * n)
        return pa.StructArray.from_arrays([*map(pa.array, (n, *others, failed, good, ~failed & (good >= KEEP)))],
                                          [x.split()[0] for x in RESULT.split(", ")])

    return judged(text)
