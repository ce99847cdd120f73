"""Whole texts as token ids of a fixed vocabulary.

Byte-pair merges never cross the borders of a tokenizer's pre-tokens, and the last white space before
a word starts such a border.  So each distinct piece between borders is encoded once per worker and
its ids are reused.  Pieces are told apart by a 64-bit hash.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sellthrough.llm.arrays import span_hashes, text_bytes, words

# Distinct pieces a worker remembers, and the ids that one of them has at most.
REMEMBERED = 500_000
REMEMBERED_IDS = 32
# New pieces are encoded so many at a time, as one text, which costs less than one by one.
JOINED = 50
_ASCII_SPACES = " \t\n\v\f\r"
_OTHER_SPACES = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + sizes[i] - 1`` of each ``i``, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _spaced_pieces(column: pa.Array, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of pieces that together hold every byte of the texts.

    A piece is a word with one white space before it, or the white space that is left over.  A text
    with white space outside ASCII is one piece.
    """
    starts, ends, row = words(x, at)
    first = np.append(True, row[1:] != row[:-1])[:len(row)]
    before = np.where(first, at[row], np.append(0, ends[:-1])[:len(row)])
    begins = np.maximum(before, starts - 1)
    covered = at[:-1].copy()
    covered[row] = ends
    parts = [(begins, ends, row), (before, begins, row), (covered, at[1:], np.arange(len(at) - 1))]
    starts, ends, row = (np.concatenate(p) for p in zip(*parts))
    kept = ends > starts
    whole = pc.fill_null(pc.match_substring_regex(column, _OTHER_SPACES), False).to_numpy(zero_copy_only=False)
    if whole.any():
        kept &= ~whole[row]
        rows = np.flatnonzero(whole)
        starts, ends, row = np.append(starts, at[rows]), np.append(ends, at[rows + 1]), np.append(row, rows)
        kept = np.append(kept, np.ones(len(rows), bool))
    starts, ends, row = starts[kept], ends[kept], row[kept]
    order = np.argsort(starts)
    return starts[order], ends[order], row[order]


class Encoder:
    """Encodes texts with the tokenizer file ``path``.

    ``keeps_spaces`` says whether white space is part of the tokens (byte-level
    vocabularies) or only separates words.  Strings that look like special
    tokens are ordinary text.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        # Spark runs one task a core already; the tokenizer's own threads only cost memory and time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = keeps_spaces
        # Remembered pieces in order of their hashes: the place of their ids among ``ids`` and their number.
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        if keeps_spaces:
            # A byte-level token has one character for each byte.
            self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
            for token, i in self.tokenizer.get_vocab().items():
                self.token_bytes[i] = len(token)
        else:
            (self.bar,) = self.tokenizer.encode("|", add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joins(self, piece: str) -> bool:
        """Whether the piece keeps its tokens between other such pieces."""
        if self.keeps_spaces:
            return piece[0] in _ASCII_SPACES and not piece[1:2].isspace() and not piece[-1].isspace()
        return "|" not in piece

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, and for each piece where its ids start and how many they are."""
        joins = np.fromiter(map(self._joins, pieces), bool, len(pieces))
        joined, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        starts, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        some = [pieces[k] for k in joined.tolist()]
        parts = [some[at:at + JOINED] for at in range(0, len(some), JOINED)]
        texts = ["".join(p) for p in parts] if self.keeps_spaces else [" | ".join([*p, ""]) for p in parts]
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(found, np.uint32) for found in self._encode(texts)]])
        if self.keeps_spaces:
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(p.encode()) for p in some])) + 1
            starts[joined] = np.append(0, ends[:-1])[:len(ends)]
            sizes[joined] = ends - starts[joined]
        else:
            bars = np.flatnonzero(ids == self.bar)
            starts[joined] = np.append(0, bars[:-1] + 1)[:len(bars)]
            sizes[joined] = bars - starts[joined]
        others = self._encode([pieces[k] for k in alone.tolist()])
        sizes[alone] = [len(found) for found in others]
        starts[alone] = len(ids) + np.cumsum(sizes[alone]) - sizes[alone]
        return np.concatenate([ids, *[np.array(found, np.uint32) for found in others]]), starts, sizes

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian ``uint32`` bytes; null is empty."""
        x, at = text_bytes(texts)
        begins, ends, row = _spaced_pieces(texts, x, at) if self.keeps_spaces else words(x, at)
        hashes, first, piece = np.unique(span_hashes(x, begins, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        starts, sizes = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        starts[known], sizes[known] = self.starts[place[known]], self.sizes[place[known]]
        new, data = np.flatnonzero(~known), x.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(begins[first[new]].tolist(), ends[first[new]].tolist())]
        added, starts[new], sizes[new] = self.encode_pieces(spelled)
        starts[new] += len(self.ids)
        ids = np.concatenate([self.ids, added]).astype("<u4")
        encoded = ids[spans(starts[piece], sizes[piece])].tobytes()
        cuts = 4 * np.append(0, np.cumsum(np.bincount(row, sizes[piece], len(at) - 1).astype(np.int64)))
        if len(self.hashes) < REMEMBERED:
            self._remember(hashes[new], starts[new], sizes[new], ids)
        return [encoded[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _remember(self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        short = sizes <= REMEMBERED_IDS
        self.ids = np.concatenate([self.ids, ids[spans(starts[short], sizes[short])]])
        starts = len(self.ids) - np.cumsum(sizes[short][::-1])[::-1]
        order = np.argsort(merged := np.concatenate([self.hashes, hashes[short]]), kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes[short]])[order]


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, keeps_spaces: bool) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if (path, keeps_spaces) not in _encoders:
        _encoders[path, keeps_spaces] = Encoder(path, keeps_spaces)
    return _encoders[path, keeps_spaces]
