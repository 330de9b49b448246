"""Token ids of whole texts with a tokenizer file, encoding every distinct piece only once.

Byte-level BPE always cuts a text where white space follows other characters and where
punctuation follows a letter, and encodes the parts by themselves. So a text's ids are those
of its pieces in a row, and a piece that was met before needs no encoding. Texts with white
space outside ASCII or with special tokens, where a cut could differ, are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pollwise.llm.lookup import Lookup
from pollwise.llm.textbytes import WORD_BYTE, Block, Words, blocks, span_hashes

VOCABULARY = "byte_bpe_50k.json"
#: The id that ends every text.
END = 0
CACHED_PIECES = 2_000_000

_OTHER_SPACE = re.compile("[\x85\xa0  -     　]")
_LEADS_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
#: First bytes of U+00C0 to U+024F, which are all letters but for two signs.
_LATIN = np.isin(np.arange(256), range(0xC3, 0xCA))
_SIGNS = np.isin(np.arange(256), [0x97, 0xB7])
_encoders: dict[str, Encoder] = {}


def vocabulary_folder() -> str:
    """The folder of vocabulary files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or vocabulary_folder(), VOCABULARY)


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; its known pieces serve later tasks too."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def pieces(block: Block) -> Words:
    """The pieces of every text: white space belongs to what follows it."""
    data, n = block.data, len(block.data)
    word, letter = WORD_BYTE[data], _LETTER[data]
    letter[1:] |= _LATIN[data[:-1]] & (~_SIGNS[data[1:]] | (data[:-1] != 0xC3))
    opens = np.zeros(n, bool)
    opens[1:] = (~word[1:] & word[:-1]) | (_PUNCTUATION[data[1:]] & letter[:-1])
    opens[block.starts[block.starts < n]] = True
    starts = np.flatnonzero(opens)
    return Words(starts, np.append(starts[1:], n)[:len(starts)], np.searchsorted(starts, np.append(block.starts, n)))


class Encoder:
    """A tokenizer and the pieces it has encoded, up to ``CACHED_PIECES`` before it starts anew."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = (re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values())
        self.special = re.compile(b"|".join(special) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.table = Lookup()
        self.ids, self.used = np.zeros(1 << 20, np.int32), 0
        self.first = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, block: Block, found: Words, hashes: np.ndarray, new: np.ndarray) -> None:
        fresh, at = np.unique(hashes[new], return_index=True)
        raw = block.data.tobytes()
        spans = zip(found.starts[new[at]].tolist(), found.ends[new[at]].tolist(), strict=True)
        ids = self._encode([raw[a:b].decode() for a, b in spans])
        flat = np.array(list(chain.from_iterable(ids)), np.int32)
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(flat), np.int32)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
        self.table.add(fresh)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids of every block of texts, and where each text's ids begin and the last
        one's end. Every text ends with ``END``; null counts as empty."""
        for block in blocks(texts):
            found = pieces(block)
            hashes = span_hashes(block.data, found.starts, found.ends)
            if self.table.count > CACHED_PIECES:
                self._forget()
            known = self.table.find(hashes)
            new = np.flatnonzero(known < 0)
            if len(new):
                self._learn(block, found, hashes, new)
                known[new] = self.table.find(hashes[new])
            begin = self.first[known]
            sizes = self.first[known + 1] - begin
            ends = np.cumsum(sizes)
            ids = self.ids[np.arange(int(sizes.sum())) + np.repeat(begin - (ends - sizes), sizes)]
            cut = np.concatenate([[0], ends])[found.first]
            yield self._whole(block, np.insert(ids, cut[1:], END), cut + np.arange(len(cut)))

    def _whole(self, block: Block, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode those texts anew that hold special tokens or white space outside ASCII."""
        special = [x.start() for x in self.special.finditer(block.data)]
        places = np.append(np.flatnonzero(_LEADS_SPACE[block.data]), np.array(special, np.int64))
        texts = {int(i): block.data[block.starts[i]:block.ends[i]].tobytes().decode()
                 for i in np.unique(np.searchsorted(block.starts, places, "right") - 1)}
        anew = {i: np.array([*self._encode([x])[0], END], np.int32) for i, x in texts.items()
                if _OTHER_SPACE.search(x) or self.special.search(x.encode())}
        if not anew:
            return ids, first
        parts = [anew.get(i, ids[first[i]:first[i + 1]]) for i in range(len(block.starts))]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
