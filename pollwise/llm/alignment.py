"""Aligning the tokens of two tokenizers over the same bytes.

Each tokenizer cuts a text's bytes into tokens. Its incidence matrix has a row per token and a
column per byte, with a one where the token covers the byte. The product of one matrix with the
transpose of the other holds, for every pair of tokens, the bytes they share: its non-zeros are
the overlap links. Places where tokens of both end cut the text into groups, and the product of
the token-by-group matrices links the tokens that share a group. The matrices are stored by
compressed rows and multiplied row by row.

Both tokenizers encode what stands between two spaces by itself, so texts are cut there and
every distinct piece is aligned only once in a block of documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pollwise.llm.lookup import Lookup
from pollwise.llm.storage import Workspace
from pollwise.llm.textbytes import WORD_BYTE, Block, blocks, row_of, span_hashes, sum_rows

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Bytes of text whose pieces share one table, and which a task later scores together.
GROUP_BYTES = 16 << 20
#: Bytes of text that are cut and looked up together.
BLOCK_BYTES = 1 << 19
#: New pieces that are encoded in one go.
JOINED_PIECES = 256
_SPACE_SIGN = "▁"


class Rows(NamedTuple):
    """A sparse matrix by compressed rows: row i has ``values[first[i]:first[i + 1]]`` in ``columns``."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def ones(cls, first: np.ndarray, columns: np.ndarray, width: int) -> Rows:
        return cls(first, columns, np.ones(len(columns), np.int64), width)

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        first = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return Rows(first, row_of(self.first)[order], self.values[order], len(self.first) - 1)

    def __matmul__(self, other: Rows) -> Rows:
        """Gustavson's product: each row is the sum of the other's rows that its non-zeros name."""
        begin, end = other.first[self.columns], other.first[self.columns + 1]
        size = end - begin
        cut = np.cumsum(np.append(0, size))
        taken = np.arange(cut[-1]) + np.repeat(begin - cut[:-1], size)
        place = np.repeat(row_of(self.first), size) * other.width + other.columns[taken]
        terms = np.repeat(self.values, size) * other.values[taken]
        order = np.argsort(place, kind="stable")
        place = place[order]
        opens = np.flatnonzero(np.diff(place, prepend=-1))
        sums = np.add.reduceat(terms[order], opens) if len(opens) else terms
        row, column = np.divmod(place[opens], max(other.width, 1))
        return Rows(np.searchsorted(row, np.arange(len(self.first))), column, sums, other.width)


def incidence(ends: np.ndarray, size: int) -> Rows:
    """Tokens by bytes, for tokens that follow each other and end at ``ends``."""
    return Rows.ones(np.append(0, ends), np.arange(size), size)


class Alignment(NamedTuple):
    """Two token sequences over the same bytes: links (one, other) between their tokens, and the
    group of every token."""

    one: np.ndarray
    other: np.ndarray
    one_group: np.ndarray
    other_group: np.ndarray


def align(one_ends: np.ndarray, other_ends: np.ndarray) -> Alignment:
    """Align two sequences of non-empty tokens, given where each token ends."""
    size = int(one_ends[-1]) if len(one_ends) else 0
    links = incidence(one_ends, size) @ incidence(other_ends, size).transposed()
    common = np.intersect1d(one_ends, other_ends, assume_unique=True)
    return Alignment(row_of(links.first), links.columns, np.searchsorted(common, one_ends), np.searchsorted(common, other_ends))


def group_links(found: Alignment) -> np.ndarray:
    """For every token of the first sequence, how many of the other share its group: the product
    of the token-by-group matrices, summed over its columns before it is multiplied out."""
    groups = int(found.one_group[-1]) + 1 if len(found.one_group) else 0
    mine = Rows.ones(np.arange(len(found.one_group) + 1), found.one_group, groups)
    theirs = Rows.ones(np.arange(len(found.other_group) + 1), found.other_group, groups).transposed()
    linked = mine @ (theirs @ Rows.ones(np.arange(theirs.width + 1), np.zeros(theirs.width, np.int64), 1))
    return linked.values


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand
    for themselves, the others are numbered from 256 on in their order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """Both tokenizers and the bytes of their tokens. Strings of special tokens are plain text."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.one = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
        self.one.encode_special_tokens = True
        self.other = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        values = _byte_values()
        self.one_bytes = [b""] * self.one.get_vocab_size()
        for token, i in self.one.get_vocab().items():
            self.one_bytes[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        pieces = [self.other.id_to_piece(i) for i in range(len(self.other))]
        self.other_bytes = [bytes([int(p[3:5], 16)]) if self.other.is_byte(i) else p.replace(_SPACE_SIGN, " ").encode() for i, p in enumerate(pieces)]
        self.one_sizes, self.other_sizes = (np.array(list(map(len, x))) for x in (self.one_bytes, self.other_bytes))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, list[int], list[int], np.ndarray]:
        """Token ids of pieces that begin with a space, by each tokenizer.

        Pieces are joined and encoded many at a time, apart from those that end in white space.
        Returns the order in which they were encoded, both sequences of ids, and for every piece
        in that order whether it has tokens. It has none where their bytes are not its own."""
        joined, alone = [], []
        for i, piece in enumerate(pieces):
            (alone if piece[-1].isspace() else joined).append(i)
        units = [joined[i:i + JOINED_PIECES] for i in range(0, len(joined), JOINED_PIECES)] + [[i] for i in alone]
        order, one, other, known = [], [], [], []
        while units:
            texts = ["".join([pieces[i] for i in unit]) for unit in units]
            again = []
            for unit, text, a, b in zip(units, texts, self.one.encode_batch_fast(texts, add_special_tokens=False),
                                        self.other.encode([x[1:] for x in texts], num_threads=1), strict=True):
                ids, data = a.ids, text.encode()
                same = b"".join([self.one_bytes[x] for x in ids]) == data and b"".join([self.other_bytes[x] for x in b]) == data
                if not same and len(unit) > 1:
                    again += [[i] for i in unit]
                    continue
                order += unit
                known += [same] * len(unit)
                if same:
                    one += ids
                    other += b
            units = again
        return np.array(order), one, other, np.array(known)


_loaded: dict[str, Tokenizers] = {}


def tokenizers(folder: str) -> Tokenizers:
    """This process's tokenizers from the files in ``folder``."""
    if folder not in _loaded:
        _loaded[folder] = Tokenizers(folder)
    return _loaded[folder]


def _cuts(block: Block) -> np.ndarray:
    """Where pieces begin: at every text, and at spaces after anything but white space.

    The bytes that can end a white-space character outside ASCII count as white space too, and a
    text's last byte opens no piece, since a lone space can't be encoded by itself."""
    data = block.data
    opens = np.zeros(len(data), bool)
    opens[1:] = (data[1:] == 32) & WORD_BYTE[data[:-1]]
    before, last = data[:-2], data[1:-1]
    wide = (last >= 0x80) & (((before == 0xC2) & np.isin(last, [0x85, 0xA0])) | np.isin(before, [0x80, 0x81, 0x9A]))
    opens[2:] &= ~wide
    opens[block.ends - 1] = False
    opens[block.starts] = True
    return np.flatnonzero(opens)


def _join(first: np.ndarray, texts: pa.Array, by: str) -> pa.Array:
    """Join the texts of every row, given where each row's begin."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), texts), by)


class Pieces:
    """The distinct pieces of a group of documents, aligned as they are met."""

    def __init__(self, tokens: Tokenizers):
        self.tokens = tokens
        self.table = Lookup()
        self.counts = np.zeros((0, 5), np.int64)
        self.groups = pa.array([], pa.string())
        self.links: list[np.ndarray] = []
        self.used = np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str], sizes: np.ndarray) -> None:
        order, one, other, known = self.tokens.encode(pieces)
        a, b = np.array(one, np.int64), np.array(other, np.int64)
        one_ends, other_ends = np.cumsum(self.tokens.one_sizes[a]), np.cumsum(self.tokens.other_sizes[b])
        found = align(one_ends, other_ends)
        # Both sequences end a token at the end of every piece, so that no link or group crosses it.
        ends = np.cumsum(np.append(0, sizes[order] * known))
        first, second = np.searchsorted(one_ends, ends, "right"), np.searchsorted(other_ends, ends, "right")
        link_cut = np.searchsorted(found.one, first)
        opens = np.flatnonzero(np.diff(found.one_group, prepend=-1, append=-2)), np.flatnonzero(np.diff(found.other_group, prepend=-1, append=-2))
        group_cut = np.searchsorted(opens[0], first)
        self.counts = np.concatenate([self.counts, np.stack([
            np.diff(first), np.diff(second), np.diff(group_cut), np.diff(link_cut), sum_rows(group_links(found), first)], axis=1)])
        self.links.append(a[found.one] << 32 | b[found.other])
        texts = [_join(cut, pa.array(ids).cast(pa.string()), ",") for cut, ids in zip(opens, (a, b), strict=True)]
        text = _join(group_cut, pc.binary_join_element_wise(*texts, "|"), ";")
        self.groups = pa.concat_arrays([self.groups, text])
        self.used = np.append(self.used, np.zeros(len(pieces), np.int64))
        self.table.add(hashes[order])

    def describe(self, block: Block) -> tuple[np.ndarray, list[str], list[bytes]]:
        """For every text, which begins with a space: its counts, the digest of its groups, and its pieces."""
        starts = _cuts(block)
        ends = np.append(starts[1:], len(block.data))
        hashes = span_hashes(block.data, starts, ends)
        at = self.table.find(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh, which = np.unique(hashes[new], return_index=True)
            begin, end = starts[new[which]], ends[new[which]]
            raw = block.data.tobytes()
            self._learn(fresh, [raw[i:j].decode() for i, j in zip(begin.tolist(), end.tolist(), strict=True)], end - begin)
            at[new] = self.table.find(hashes[new])
        first = np.searchsorted(starts, np.append(block.starts, len(block.data)))
        whole = (sum_rows((self.counts[at, 0] == 0).astype(np.int64), first) == 0) & (block.ends - block.starts > 1)
        counts = sum_rows(self.counts[at], first) * whole[:, None]
        self.used += np.bincount(at[np.repeat(whole, np.diff(first))], minlength=len(self.used))
        texts = _join(first, self.groups.take(pa.array(at)), ";").to_pylist()
        digests = [hashlib.sha256(x.encode()).hexdigest() if good else "" for x, good in zip(texts, whole.tolist(), strict=True)]
        held, cut = at.astype(np.int32), first.tolist()
        return counts, digests, [held[i:j].tobytes() if good else b"" for i, j, good in zip(cut[:-1], cut[1:], whole.tolist(), strict=True)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked pairs of ids, how often each is linked, and every piece's links as
        places among them with where each piece's begin."""
        links = np.concatenate([np.zeros(0, np.int64), *self.links])
        self.links = [links]
        sizes = self.counts[:, 3]
        pair, place = np.unique(links, return_inverse=True)
        times = np.zeros(len(pair), np.int64)
        np.add.at(times, place, np.repeat(self.used, sizes))
        return pair, times, place, np.cumsum(np.append(0, sizes))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
_HELD = pa.schema([("group", pa.int64()), ("key", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()),
                   ("pieces", pa.binary()), ("pair", pa.binary()), ("times", pa.binary()), ("place", pa.binary()), ("first", pa.binary())])
_HELD_SQL = ", ".join(f"`{f.name}` {'binary' if f.type == pa.binary() else 'string' if f.type == pa.string() else 'long'}" for f in _HELD)


def _described(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """A row for every document, and after each group of documents one with its pieces' links."""
    tokens, task, groups = tokenizers(folder), TaskContext.get().partitionId(), 0
    pieces, size = Pieces(tokens), 0

    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(columns["pieces"]) if "pieces" in columns else 1
        number = pa.array(np.full(n, task << 32 | groups))
        return pa.RecordBatch.from_arrays([number if f.name == "group" else columns.get(f.name, pa.nulls(n, f.type)) for f in _HELD], schema=_HELD)

    def closing() -> pa.RecordBatch:
        names = ["pair", "times", "place", "first"]
        return rows({c: pa.array([x.astype(np.int64).tobytes()], pa.binary()) for c, x in zip(names, pieces.pairs(), strict=True)})

    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    for batch in batches:
        step = max(1, len(batch) * 8 * BLOCK_BYTES // max(batch.nbytes, 1))
        for part in (batch.slice(start, step) for start in range(0, len(batch), step)):
            texts = pc.binary_join_element_wise(space, pc.fill_null(part.column(1), "").cast(pa.large_string()), nothing)
            for block in blocks(texts, BLOCK_BYTES):
                counts, digests, held = pieces.describe(block)
                yield rows({"key": part.column(0).slice(block.first, len(held)), **{c: pa.array(counts[:, i]) for i, c in enumerate(_COUNTS)},
                            "groups_sha256": pa.array(digests, pa.string()), "pieces": pa.array(held, pa.binary())})
                size += len(block.data)
                if size > GROUP_BYTES:
                    yield closing()
                    pieces, size, groups = Pieces(tokens), 0, groups + 1
    if size:
        yield closing()


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, pair, times in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            pair, times = np.frombuffer(pair, np.int64), np.frombuffer(times, np.int64)
            for start in range(0, len(pair), 100_000):
                part = pair[start:start + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), group)), pa.array(np.arange(start, start + len(part))),
                                                  pa.array(part), pa.array(times[start:start + 100_000])], ["group", "at", "pair", "times"])


def _scored(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the links of every document in a group."""
    closes = pc.is_valid(documents["first"])
    table = documents.filter(closes)
    place, first = (np.frombuffer(table[c][0].as_py(), np.int64) for c in ("place", "first"))
    total = np.zeros((len(counts), 2), np.int64)
    total[counts["at"].to_numpy()] = np.stack([counts["total"].to_numpy(), counts["best"].to_numpy()], axis=1)
    each = sum_rows(total[place], first)
    documents = documents.filter(pc.invert(closes))
    pieces = documents["pieces"].to_pylist()
    cut = np.cumsum([0, *(len(x) // 4 for x in pieces)])
    sums = sum_rows(each[np.frombuffer(b"".join(pieces), np.int32)], cut)
    return pa.table({"key": documents["key"], **{c: documents[c] for c in _COUNTS}, "groups_sha256": documents["groups_sha256"],
                     "count_sum": sums[:, 0], "n_best": sums[:, 1]})


def align_documents(docs: DataFrame, folder: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Align the tokens that two tokenizers make of every text, with a space before it.

    Returns ``key`` and the numbers of tokens (``n_a``, ``n_b``), of groups, of overlap links, of
    links within groups, of links between a pair of ids that is the most frequent one of its
    second id (``n_best``), the sum of the links' frequencies in all documents (``count_sum``),
    and the SHA-256 of the groups' ids, written as ``1,2|3;4|5``. Null and empty texts, and those
    that a tokenizer changes, have no tokens: all numbers are 0 and the digest is ''. Repeated
    rows count repeatedly. ``key`` is an integer and can be null. ``folder`` has both vocabularies.

    Frequencies are summed by pairs of ids over groups of documents. What a group needs of them
    comes back to it, so no task ever holds the pairs of the whole corpus.
    """
    work = Workspace(docs.sparkSession, "alignment")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    held = work.save(rows.mapInArrow(partial(_described, folder=folder), _HELD_SQL), "documents")
    pairs = held.where("pair is not null").select("group", "pair", "times").mapInArrow(_pair_rows, "`group` long, at long, pair long, times long")
    pairs = work.save(pairs, "pairs")
    other = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    totals = work.save(pairs.groupBy("pair").agg(F.sum("times").alias("total")), "totals")
    most = totals.groupBy(other.alias("other")).agg(F.max("total").alias("most"))
    known = totals.withColumn("other", other).join(most, "other").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    counts = pairs.join(known, "pair").select("group", "at", "total", "best")
    kinds = ", ".join(f"{c} long" for c in _COUNTS)
    found = held.drop("pair", "times").groupBy("group").cogroup(counts.groupBy("group")).applyInArrow(
        lambda documents, counts: _scored(documents, counts), f"key long, {kinds}, groups_sha256 string, count_sum long, n_best long")
    return found.withColumnRenamed("key", key)
