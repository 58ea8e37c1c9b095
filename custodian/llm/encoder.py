"""Token ids of whole texts, calling the tokenizer once per distinct piece.

Natural text repeats its words. A tokenizer that first splits a text at white
space and at the edges between letters and punctuation gives each such piece
the same ids wherever it stands, so the encoder cuts texts there, encodes the
pieces it has not met yet and puts the ids of the whole text together with
numpy. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import numpy as np

from custodian.llm.text import BYTE_BASE, BYTE_VALUES, FOLD, SPACES, distinct, ragged, slice_hashes

MOST_PIECES = 1_200_000
"""Once more pieces than these are remembered, the half not met lately is forgotten; results do not depend on it."""
PIECES_AT_ONCE = 10_000
"""Pieces per call of the tokenizer, whose answers take far more memory than the ids in them."""
LONG_PIECE = 256
"""Longer pieces (in bytes) are told apart by a cryptographic hash."""
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
"""Pieces that the tokenizer neither splits nor composes, so that its merges can be applied directly.

İ is missing, whose lower case has two characters."""

_B = np.arange(256)
LETTER = ((_B >= 0x41) & (_B <= 0x5A)) | ((_B >= 0x61) & (_B <= 0x7A))
MARK = (_B > 0x20) & (_B < 0x7F) & ~LETTER & ~((_B >= 0x30) & (_B <= 0x39)) & (_B != ord("'"))
MAYBE_SPACE = SPACES | np.isin(_B, [0x00, *range(0x1C, 0x20), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
"""White space, and bytes that may begin a white-space character beyond ASCII."""


class Encoder:
    """Encodes with a ``tokenizers`` file given as text. Special tokens' strings are ordinary text.

    Supported are byte-pair files whose pieces either keep the blank before a
    word (byte-level) or drop white space and case.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = "Lowercase" in json.dumps(json.loads(spec)["normalizer"])
        self.letters = str.maketrans({c: self.prepared(c) for c in map(chr, range(0x250)) if LATIN_WORD.fullmatch(c) or c == " "})
        self.clock = 0
        self.keys = np.zeros(0, np.uint64)
        self.met = np.zeros(0, np.int64)
        self.slots = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    @staticmethod
    @lru_cache(maxsize=2)
    def of(spec: str) -> Encoder:
        """This process's encoder for a tokenizer, so that tasks share the pieces it has met."""
        return Encoder(spec)

    def prepared(self, text: str) -> str:
        """A text as the merges take it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def forget(self) -> None:
        """Drop the pieces not met lately."""
        keep = self.met > np.median(self.met)
        self.keys, self.met, slots = self.keys[keep], self.met[keep], self.slots[keep]
        lengths = self.ends[slots + 1] - self.ends[slots]
        self.ids = self.ids[ragged(self.ends[slots], lengths)]
        self.ends = np.concatenate([[0], np.cumsum(lengths)])
        self.slots = np.arange(len(slots))

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte bounds of the pieces, in order."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        if len(data) > 1:
            one, two = data[:-1], data[1:]
            letter, mark, space = LETTER[data], MARK[data], SPACES[data]
            solid = ~MAYBE_SPACE[data]
            cut[1:-1] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
            if self.drops_space:
                cut[1:-1] |= space[:-1] != space[1:]
            else:
                # A blank belongs to the word after it; a single line feed stands alone.
                cut[:-2] |= (one == 0x20) & solid[1:]
                alone = (data[1:-1] == 0x0A) & solid[:-2] & solid[2:]
                cut[1:-2] |= alone
                cut[2:-1] |= alone
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        if self.drops_space and len(starts):
            held = ~SPACES[data[starts]]
            starts, ends = starts[held], ends[held]
        return starts, ends

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        merge = self.tokenizer.model.tokenize
        found = [[t.id for t in merge(x.translate(self.letters))] if LATIN_WORD.fullmatch(x) else None for x in texts]
        others = iter(self.tokenizer.encode_batch_fast([x for x, ids in zip(texts, found) if ids is None], add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode new pieces, some at a time, and remember them in the order of their keys."""
        raw = data.tobytes()
        ids, lengths = [self.ids], []
        for at in range(0, len(keys), PIECES_AT_ONCE):
            part = slice(at, at + PIECES_AT_ONCE)
            texts = [raw[s:e].decode() for s, e in zip(starts[part].tolist(), ends[part].tolist())]
            found = self.ids_of(texts)
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        order = np.argsort(keys)
        places = np.searchsorted(self.keys, keys[order])
        self.slots = np.insert(self.slots, places, len(self.ends) - 1 + order)
        self.keys = np.insert(self.keys, places, keys[order])
        self.met = np.insert(self.met, places, self.clock)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin and end."""
        if self.drops_space:
            data = FOLD[data]
        starts, ends = self.pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes = slice_hashes(BYTE_VALUES[data], starts, ends, BYTE_BASE)
        for i in np.flatnonzero(ends - starts > LONG_PIECE).tolist():
            hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest())
        codes, first = distinct(hashes)
        keys = hashes[first]
        if len(self.keys) > MOST_PIECES:
            self.forget()
        places = np.searchsorted(self.keys, keys)
        met = places < len(self.keys)
        met[met] = self.keys[places[met]] == keys[met]
        new = np.flatnonzero(~met)
        if len(new):
            self.learn(data, starts[first[new]], ends[first[new]], keys[new])
        places = np.searchsorted(self.keys, keys)
        self.clock += 1
        self.met[places] = self.clock
        slots = self.slots[places][codes]
        lengths = self.ends[slots + 1] - self.ends[slots]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
        return self.ids[ragged(self.ends[slots], lengths)], bounds


def tokenizer_spec(path: str) -> str:
    """Content of a tokenizer file, read by the caller and sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()
