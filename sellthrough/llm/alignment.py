"""Alignment of two tokenizers over the same texts.

The first vocabulary is byte-level, the second is made of pieces with byte fallback.  For each
tokenizer a sparse matrix says which bytes a token covers.  The product of one with the transpose of
the other links the tokens that share a byte.  Offsets where tokens of both end cut the tokens into
groups; the product of the token-group matrices links the tokens that share a group.

Both tokenizers cut a text before a lone space or line break, so no token, link or group crosses such
a border.  Each worker therefore aligns a distinct piece of text once, and a document's alignment is
that of its pieces in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sellthrough.llm.arrays import slices, staged
from sellthrough.llm.tokens import encoder, spans

# Distinct pieces a worker remembers; the first it meets are mostly the frequent ones.
REMEMBERED = 150_000
_SPACES = re.compile(r"\s\s")
_BORDER = re.compile(r"(?<=\S)(?=[ \n]\S)")
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
DOCUMENT = "struct<doc_id: bigint, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ", groups_sha256: string>"


def pieces(text: str) -> list[str]:
    """``text`` cut before each space or line break that stands alone between other characters."""
    if "\0" in text:
        return [text]
    if _SPACES.search(text):
        return _BORDER.sub("\0", text).split("\0")
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class Csr(NamedTuple):
    """A sparse matrix of ones: row ``i`` has them at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Csr(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product_sizes(left: Csr, right: Csr) -> np.ndarray:
    """For each row of ``left`` the ones in all rows of ``right`` that it selects, repeats included."""
    total = np.append(0, np.cumsum(np.diff(right.starts)[left.columns]))
    return total[left.starts[1:]] - total[left.starts[:-1]]


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each non-zero of ``left`` times ``right``, in order.

    By Gustavson's scheme: a row of the product unites the rows of ``right`` at the columns of the
    ``left`` row.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    columns = right.columns[spans(right.starts[:-1][left.columns], sizes)]
    return np.divmod(np.unique(rows * right.width + columns), max(1, right.width))


def _coverage(sizes: np.ndarray) -> Csr:
    """The bytes that tokens of these sizes, side by side, cover."""
    total = int(sizes.sum())
    return Csr(np.append(0, np.cumsum(sizes)), np.arange(total), total)


class Aligner:
    """Aligns pieces of text and remembers them: counts, linked id pairs and written groups of each."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.encoder = encoder(byte_tokenizer, True)
        self.model = SentencePieceProcessor(model_file=piece_model)
        size = self.model.vocab_size()
        self.space = self.model.piece_to_id("▁")
        self.written = [str(i) for i in range(max(size, len(self.encoder.token_bytes)))]
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(map(self.model.id_to_piece, range(size)))]
        self.piece_sizes = np.array([len(b) for b in self.piece_bytes])
        self.known: dict[str, int] = {}
        self.links: list[bytes] = []
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self._add([""])

    def _piece_ids(self, new: list[str]) -> list[list[int]]:
        """Ids of the second vocabulary for pieces that start with a space or a line break, or are empty."""
        # The model puts a space before each text; a line break never shares a token with it.
        found = self.model.encode([p[1:] if p[:1] == " " else p for p in new], num_threads=1)
        return [[self.space] if p == " " else ids[1:] if p[:1] == "\n" else ids for p, ids in zip(new, found)]

    def _add(self, new: list[str]) -> None:
        """Align pieces; one whose tokens do not spell it has no groups."""
        a, a_starts, a_sizes = self.encoder.encode_pieces([p or " " for p in new])
        b = self._piece_ids(new)
        data = [p.encode() for p in new]
        b = [ids if b"".join(map(self.piece_bytes.__getitem__, ids)) == x else [] for ids, x in zip(b, data)]
        n_b = np.array([len(ids) for ids in b])
        n = np.stack([np.where(n_b > 0, a_sizes, 0), n_b], axis=1)
        a, b = a[spans(a_starts, n[:, 0])].astype(np.int64), np.concatenate([np.array(ids, np.int64) for ids in b])
        cover_a, cover_b = _coverage(self.encoder.token_bytes[a]), _coverage(self.piece_sizes[b])
        i, j = product(cover_a, cover_b.transposed())
        piece_of_a = np.repeat(np.arange(len(new)), n[:, 0])
        ends = np.intersect1d(cover_a.starts[1:], cover_b.starts[1:])
        group_a, group_b = np.searchsorted(ends, cover_a.starts[1:]), np.searchsorted(ends, cover_b.starts[1:])
        in_group_b = Csr(np.arange(len(b) + 1), group_b, len(ends)).transposed()
        shared = product_sizes(Csr(np.arange(len(a) + 1), group_a, len(ends)), in_group_b)
        last = np.flatnonzero(np.append(group_a[1:] != group_a[:-1], True)) if len(a) else np.zeros(0, np.int64)
        size = len(new)
        counts = np.stack([n[:, 0], n[:, 1], np.bincount(piece_of_a[last], minlength=size), np.bincount(piece_of_a[i], minlength=size),
                           np.bincount(piece_of_a, shared, size).astype(np.int64)], axis=1)

        names_a, names_b = [[self.written[k] for k in ids.tolist()] for ids in (a, b)]
        ends_a = np.append(0, last + 1).tolist()
        ends_b = in_group_b.starts.tolist()
        groups = [",".join(names_a[ends_a[g]:ends_a[g + 1]]) + "|" + ",".join(names_b[ends_b[g]:ends_b[g + 1]]) for g in range(len(ends))]
        links = (a[i] << 32 | b[j]).tobytes()
        link_ends, group_ends = np.append(0, np.cumsum(counts[:, 3])).tolist(), np.append(0, np.cumsum(counts[:, 2])).tolist()
        for k, piece in enumerate(new):
            self.known[piece] = len(self.links)
            self.links.append(links[8 * link_ends[k]:8 * link_ends[k + 1]])
            self.groups.append(";".join(groups[group_ends[k]:group_ends[k + 1]]))
        self.counts = np.concatenate([self.counts, counts])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text its ``COUNTS`` and written groups; and the linked id pairs of all, first id in the high half.

        Texts that are null or empty, or that the tokens of either vocabulary do not spell, have none.
        """
        cut = [[p for p in pieces(" " + t) if p] if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        if new:
            self._add(new)
        numbers = [list(map(self.known.__getitem__, some)) for some in cut]
        flat = np.fromiter((k for some in numbers for k in some), np.int64)
        row = np.repeat(np.arange(len(texts)), [len(some) for some in numbers])
        unspelled = np.bincount(row, self.counts[flat, 2] == 0, len(texts)) > 0
        numbers = [[] if bad else some for some, bad in zip(numbers, unspelled)]
        flat, row = flat[~unspelled[row]], row[~unspelled[row]]
        counts = np.stack([np.bincount(row, self.counts[flat, k], len(texts)) for k in range(len(COUNTS))], axis=1).astype(np.int64)
        groups = [";".join(map(self.groups.__getitem__, some)) for some in numbers]
        links = np.frombuffer(b"".join(map(self.links.__getitem__, flat.tolist())), np.int64)
        if len(self.known) > REMEMBERED:
            for piece in new:
                del self.known[piece]
            kept = len(self.links) - len(new)
            del self.links[kept:], self.groups[kept:]
            self.counts = self.counts[:kept]
        return counts, groups, links


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """This process's aligner for two tokenizer files."""
    if (byte_tokenizer, piece_model) not in _aligners:
        _aligners[byte_tokenizer, piece_model] = Aligner(byte_tokenizer, piece_model)
    return _aligners[byte_tokenizer, piece_model]


def aligned_blocks(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``block, docs, links, pairs, held``: the alignment of a few megabytes of ``docs(doc_id, text)`` in each row.

    ``pairs`` are the distinct linked id pairs of the block and ``held`` the number of its documents that have
    each; ``links`` has the place among ``pairs`` of every link in document order, as compressed ``uint32``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, found = TaskContext.get().partitionId(), 0, aligner(byte_tokenizer, piece_model)
        for batch in slices(batches):
            counts, groups, links = found.align(batch.column("text").to_pylist())
            pairs, at = np.unique(links, return_inverse=True)
            owner = np.repeat(np.arange(len(batch)), counts[:, 3])
            held = np.bincount(np.unique(owner * len(pairs) + at) % max(1, len(pairs)), minlength=len(pairs))
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            about = pa.StructArray.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T), pa.array(digests, pa.string())],
                                               ["doc_id", *COUNTS, "groups_sha256"])
            row = {
                "block": pa.array([part << 32 | number]),
                "docs": pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), about),
                "links": pa.array([pa.compress(at.astype("<u4").tobytes(), "zstd", asbytes=True)], pa.binary()),
                "pairs": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.array(pairs)),
                "held": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.array(held)),
            }
            number += 1
            yield pa.RecordBatch.from_arrays(list(row.values()), list(row))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(align, f"block bigint, docs array<{DOCUMENT}>, links binary, pairs array<bigint>, held array<bigint>")


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``n_best``, ``count_sum`` and ``groups_sha256`` for each row of ``docs(doc_id, text)``.

    The byte-level tokenizer encodes a space and the text, the piece model the text, to which it adds a
    space itself; strings that look like special tokens are ordinary text.  ``n_links`` counts the token
    pairs that share a byte, ``n_shared`` those that share a group.  The count of an id pair is the number
    of documents with a link of these ids.  ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` is how many of them have the highest count of their first id.  ``groups_sha256`` is the
    checksum of the groups' ids, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that the tokens of either vocabulary do not spell exactly, have no
    tokens: all numbers are 0 and the checksum is empty.  Rows that repeat an id are documents of their
    own.  Other columns are ignored; an empty table gives no rows.
    """
    blocks = staged(aligned_blocks(docs, byte_tokenizer, piece_model), "aligned-texts")
    seen = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "pair")).select("block", "at", "pair.*")
    counts = staged(seen.groupBy("pairs").agg(F.sum("held").alias("count")), "link-counts")
    first = F.shiftright("pairs", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    rated = counts.join(highest, first == F.col("first")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = seen.join(rated, "pairs").select(F.col("block").alias("in_block"), "at", "count", "best")

    def finish(block: pa.Table, rated: pa.Table) -> pa.Table:
        about = pa.Table.from_struct_array(block["docs"].combine_chunks().flatten())
        sizes = about["n_links"].to_numpy()
        order = np.argsort(rated["at"].to_numpy())
        data = pa.decompress(block["links"][0].as_py(), int(4 * sizes.sum()), "zstd", asbytes=True) if sizes.sum() else b""
        at, owner = np.frombuffer(data, "<u4"), np.repeat(np.arange(len(sizes)), sizes)
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            value = rated[column].to_numpy().astype(np.int64)[order][at]
            total = np.append(0, np.cumsum(value))
            ends = np.cumsum(sizes)
            about = about.append_column(name, pa.array(total[ends] - total[ends - sizes]))
        return about.select(["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    columns = ", ".join(f"{c} bigint" for c in ("doc_id", *COUNTS, "n_best", "count_sum"))
    return blocks.select("block", "docs", "links").groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        finish, columns + ", groups_sha256 string")
