"""Document quality from a small convolutional network over bytes, written in NumPy.

A text is cut into overlapping chunks that cover all of it. Every learned filter looks at
each chunk: at its bytes, through a learned byte embedding, and at how many of its bytes
recur at each distance, which shows repetition of words the network never saw. A filter's
strongest response anywhere in the text is kept, and the responses are combined into one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.sampling import labelled
from pollwise.llm.textbytes import Block, blocks

WIDTH = 64
STRIDE = 32
DISTANCES = 40
#: Texts of at least this probability count as good.
GOOD = 0.7


def chunks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of every chunk, its squared share of recurring bytes by distance, and the first
    chunk of every text. Texts are set apart by zeros, so that none sees its neighbour; an
    empty text is one chunk of zeros."""
    size = block.ends - block.starts
    count = np.maximum(-(-(size - WIDTH) // STRIDE), 0) + 1
    at = np.cumsum((count + 3) * STRIDE) - (count + 1) * STRIDE
    laid = np.zeros(int(at[-1]) + (int(count[-1]) + 1) * STRIDE, np.uint8)
    laid[np.arange(len(block.data)) + np.repeat(at - block.starts, size)] = block.data
    first = np.cumsum(count) - count
    places = np.arange(int(count.sum())) + np.repeat(at // STRIDE - first, count)
    steps = laid.reshape(-1, STRIDE)
    recurs = np.empty((len(steps), DISTANCES), np.float32)
    filled = laid != 0
    for back in range(1, DISTANCES + 1):
        same = np.zeros(len(laid), bool)
        np.equal(laid[back:], laid[:-back], out=same[back:])
        same &= filled
        recurs[:, back - 1] = same.reshape(-1, STRIDE).sum(axis=1, dtype=np.uint8)
    seen = np.concatenate([steps[places], steps[places + 1]], axis=1)
    return seen, ((recurs[places] + recurs[places + 1]) / WIDTH) ** 2, first


@dataclass
class Network:
    """Parameters: byte embedding, filters over embedded bytes, filters over recurrence,
    filter offsets, output weights, and the output offset."""

    embedding: np.ndarray
    filters: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, filters: int, depth: int, seed: int) -> Network:
        draw = np.random.default_rng(seed)
        sizes = (256, depth), (WIDTH * depth, filters), (DISTANCES, filters), (filters,), (filters,), (1,)
        scales = 0.5, 1 / np.sqrt(WIDTH * depth), 0.3, 0, 1 / np.sqrt(filters), 0
        return cls(*((draw.standard_normal(n) * s).astype(np.float32) for n, s in zip(sizes, scales, strict=True)))

    def responses(self, seen: np.ndarray, recurs: np.ndarray) -> np.ndarray:
        embedded = self.embedding[seen].reshape(len(seen), -1)
        return embedded @ self.filters + recurs @ self.repeats + self.offsets

    def logits(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for block in blocks(texts):
            seen, recurs, first = chunks(block)
            strongest = np.maximum(np.maximum.reduceat(self.responses(seen, recurs), first, axis=0), 0)
            out[block.first:block.first + len(first)] = strongest @ self.output + self.bias
        return out

    def gradients(self, seen: np.ndarray, recurs: np.ndarray, first: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss. Only the chunk with a filter's strongest response passes one on."""
        response = self.responses(seen, recurs)
        strongest = np.maximum.reduceat(response, first, axis=0)
        texts, filters = strongest.shape
        text = np.repeat(np.arange(texts), np.diff(np.append(first, len(seen))))
        chunk, of = np.nonzero(response == strongest[text])
        best = np.zeros((texts, filters), np.int64)
        best[text[chunk], of] = chunk
        held = np.maximum(strongest, 0)
        error = ((1 / (1 + np.exp(-(held @ self.output + self.bias))) - label) / texts).astype(np.float32)
        passed = error[:, None] * self.output * (strongest > 0)
        bytes_ = seen[best]
        embedded = self.embedding[bytes_].reshape(texts, filters, -1)
        inward = np.einsum("tf,if->tfi", passed, self.filters).reshape(-1, self.embedding.shape[1])
        embedding = np.stack([np.bincount(bytes_.ravel(), part, 256) for part in inward.T], axis=1)
        return [embedding, np.einsum("tf,tfi->if", passed, embedded), np.einsum("tf,tfi->if", passed, recurs[best]),
                passed.sum(axis=0), error @ held, error.sum(keepdims=True)]


def fit(texts: pa.Array, label: np.ndarray, weight: np.ndarray, filters: int = 24, depth: int = 6,
        epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Network:
    """Train with Adam on batches of texts that mix the labels evenly.

    The output offset is then moved by the odds of the labels in the whole table, which the
    weights carry, so that scores are probabilities there."""
    net = Network.fresh(filters, depth, seed)
    draw = np.random.default_rng(seed)
    names = list(net.__dataclass_fields__)
    mean, square = ([np.zeros_like(getattr(net, x)) for x in names] for _ in range(2))
    step, steps = 0, epochs * -(-len(label) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for rows in (order[at:at + batch] for at in range(0, len(order), batch)):
            (block,) = blocks(texts.take(pa.array(rows)), 1 << 62)
            step += 1
            pace = rate * (1 - step / (steps + 1))
            for i, g in enumerate(net.gradients(*chunks(block), label[rows])):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                move = mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
                setattr(net, names[i], (getattr(net, names[i]) - pace * move).astype(np.float32))
    ones, zeros = label == 1, label == 0
    if ones.any() and zeros.any():
        net.bias = net.bias + np.float32(np.log(weight[ones].mean() / weight[zeros].mean()))
    return net


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
          key: str = "doc_id", per_label: int = 1200) -> Network:
    """Learn from about ``per_label`` whole texts of either label."""
    rows = labelled(docs, labels, label, per_label, text, key).toArrow()
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy(), rows["weight"].to_numpy())


def probability(text: Column, net: Network) -> Column:
    """The probability that a text has good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(net.logits(texts), -500, 500))))

    return scored(text)
