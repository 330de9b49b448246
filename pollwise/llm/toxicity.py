"""Toxic passages by maximum-scoring segments over token log-odds.

Each token scores the log-odds of its use by toxic against clean texts under a Dirichlet prior,
less a fixed cost, so that only tokens with a strong lean are above zero. A word too rare to
judge speaks through its stem (its first bytes), which covers inflected forms. Clean text
scores below zero on average; then every run of text that can't be improved by
growing or shrinking is a passage, and one scan finds them all. The best passages of clean
texts follow an extreme-value distribution, which turns a passage's sum into evidence that
doesn't grow with the length of the text, and a logistic curve turns a text's evidence into
its probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.lookup import Lookup
from pollwise.llm.sampling import labelled
from pollwise.llm.textbytes import LOWER, Block, Words, blocks, mix, row_of, span_hashes, sum_rows, words

STEM_BYTES = 5
PRIOR = 0.3
TOKEN_COST = 2.0
LEAST_SEEN = 4
RESULT = "score double, passages array<struct<begin int, end int, evidence double>>"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def tokens(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """Runs of letters, with the hashes of each in lower case and of its stem."""
    found = words(block, _LETTER)
    data = LOWER[block.data]
    stems = span_hashes(data, found.starts, np.minimum(found.ends, found.starts + STEM_BYTES))
    return found, span_hashes(data, found.starts, found.ends), mix(stems + np.uint64(1))


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, sum) of a row of token scores.

    Only tokens above zero can open or close a segment, so only they are visited. A segment
    is kept with the sums before and after it, and with the place of the nearest earlier one
    that starts at a lower sum. A new segment absorbs those before it while that raises its
    sum; it follows these places, so the time grows in proportion to the tokens."""
    after = np.cumsum(scores)
    held: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        high = float(after[at])
        low, begin, j = high - float(scores[at]), at, len(held) - 1
        while True:
            while j >= 0 and held[j][0] >= low:
                j = held[j][4]
            if j < 0 or held[j][1] >= high:
                break
            low, _, begin, _, lower = held[j]
            del held[j:]
            j = lower
        held.append((low, high, begin, at + 1, j))
    return [(begin, end, high - low) for low, high, begin, end, _ in held]


@dataclass
class Lexicon:
    """Token scores, the extreme-value parameters of clean text, and the logistic curve."""

    table: Lookup
    scores: np.ndarray
    rate: float = 1.0
    scale: float = 0.0
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def learn(cls, texts: pa.Array, toxic: np.ndarray) -> Lexicon:
        found: list[np.ndarray] = []
        label: list[np.ndarray] = []
        for block in blocks(texts):
            held, *kinds = tokens(block)
            row = row_of(held.first)
            for hashes in kinds:
                once = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True)[1]
                found.append(hashes[once])
                label.append(toxic[block.first + row[once]])
        both, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True)
        used = np.bincount(at, minlength=len(both)).astype(float)
        bad = np.bincount(at, np.concatenate([np.zeros(0), *label]), len(both))
        good = used - bad
        size = [max(x.sum(), 1) for x in (good, bad)]
        lean = np.log((bad + PRIOR) / (good + PRIOR * size[0] / size[1]) * size[0] / size[1])
        judged = used >= LEAST_SEEN
        model = cls(Lookup(both[judged]), np.maximum(lean[judged], -TOKEN_COST) - TOKEN_COST)
        chance = (good[judged] + PRIOR) / (good[judged] + PRIOR).sum() if judged.any() else np.zeros(0)
        model.rate = decay(model.scores, chance)
        return model

    def token_scores(self, whole: np.ndarray, stems: np.ndarray) -> np.ndarray:
        at = self.table.find(whole)
        rare = np.flatnonzero(at < 0)
        at[rare] = self.table.find(stems[rare])
        return np.append(self.scores, -TOKEN_COST)[at]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Two measures of evidence per text (of its best passage, and the log of the sum over
        its significant ones) and those passages as character ranges."""
        measures = np.zeros((len(texts), 2))
        spans: list[list[tuple[int, int, float]]] = []
        for block in blocks(texts):
            held, whole, stems = tokens(block)
            score = self.token_scores(whole, stems)
            counts = np.diff(held.first)
            raised = sum_rows((score > 0).astype(np.int64), held.first)
            measures[block.first:block.first + len(counts), 0] = -self.scale - np.log(np.maximum(counts, 1))
            for i, n in enumerate(raised.tolist()):
                if not n:
                    spans.append([])
                    continue
                first = held.first[i]
                found = [(a, b, self.rate * s - self.scale - np.log(counts[i])) for a, b, s in passages(score[first:held.first[i + 1]])]
                strong = [x for x in found if x[2] > 0]
                measures[block.first + i] = max(x[2] for x in found), np.log1p(sum(x[2] for x in strong))
                place = np.cumsum((block.data[block.starts[i]:block.ends[i]] & 0xC0) != 0x80) if strong else []
                spans.append([(int(place[held.starts[first + a] - block.starts[i]]) - 1,
                               int(place[held.ends[first + b - 1] - block.starts[i] - 1]), float(e)) for a, b, e in strong])
        return measures, spans

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ np.array(self.curve[:2]) + self.curve[2], -500, 500)))

    def calibrate(self, texts: pa.Array, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Fit the scale of clean texts' best passages (by the mean of a Gumbel distribution)
        and the logistic curve, on texts that the scores weren't learned from."""
        clean = self.search(texts.filter(pa.array(toxic == 0)))[0]
        if len(clean):
            self.scale += float(clean[:, 0].mean()) - np.euler_gamma
        measures = self.search(texts)[0]
        x = np.column_stack([measures, np.ones(len(measures))])
        fit = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            slope = x.T @ (weight * (toxic - p)) - 0.1 * fit
            fit += np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope), -1, 1)
        self.curve = tuple(fit.tolist())


def decay(scores: np.ndarray, chance: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) is 1: how fast large sums get
    rare in clean text. Found by halving; 1 where no token scores above zero."""
    if not (scores > 0).any() or scores @ chance >= 0:
        return 1.0
    low, high = 1e-6, 1.0
    while np.exp(high * scores) @ chance < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.exp(middle * scores) @ chance < 1 else (low, middle)
    return low


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
          per_label: int = 3000) -> Lexicon:
    """Learn from about ``per_label`` whole texts of either label: the scores from two thirds
    of them without repeated texts, the calibration from the others."""
    rows = labelled(docs, labels, label, per_label, text, key).toArrow()
    toxic, weight = rows["label"].to_numpy(), rows["weight"].to_numpy()
    third = np.arange(len(toxic)) % 3 == 0
    seen = rows["text"].combine_chunks()
    distinct = np.zeros(len(toxic), bool)
    distinct[np.unique(seen.dictionary_encode().indices, return_index=True)[1]] = True
    chosen = ~third & distinct
    model = Lexicon.learn(seen.filter(pa.array(chosen)), toxic[chosen])
    model.calibrate(seen.filter(pa.array(third)), toxic[third], weight[third])
    return model


def toxicity(text: Column, model: Lexicon) -> Column:
    """A struct of the probability that a text is toxic and its toxic passages, each with the
    characters it spans and its evidence. Null and empty texts have no passages."""

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        measures, spans = model.search(texts)
        found = [[dict(zip(("begin", "end", "evidence"), x, strict=True)) for x in row] for row in spans]
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(model.probability(measures)), pa.array(found, kind)], ["score", "passages"])

    return scored(text)
