"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor: the ``GRAM`` bytes within it whose hash is smallest.
Neighbouring strings with equal anchors form a run, and equal strings always have equal anchors.  So runs are first counted
as plain rows: those whose anchor occurs once hold no repeated string, and runs with equal bytes are settled
without being compared.  Only one run of each kind, and only where an anchor has several kinds, sends its bytes to
the others of its anchor.

There the suffixes of all runs are sorted by their first ``LENGTH`` bytes, and equal ones by their place in the corpus.
The longest previous factor of a suffix is what it shares with the nearest suffix on either side that has a smaller place.
It reaches ``LENGTH`` where the neighbour before starts with the same ``LENGTH`` bytes.

An anchor within a passage that very many otherwise different texts share would send a piece of each text to one
task.  Beyond ``MOST_KINDS`` kinds of runs, each string goes to the partition of its own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import SMALL_SLICE_BYTES, numbered, slices, span_hashes, staged, text_bytes, window_hashes

LENGTH = 200
GRAM = 32
MOST_KINDS = 50_000
_NO_ID = -(2**63)


def _parts(x: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The slice itself, or a single long text in parts that share ``length - 1`` bytes; and where each begins."""
    if len(at) > 2 or len(x) <= 2 * SMALL_SLICE_BYTES:
        yield x, at, 0
        return
    for begin in range(0, len(x) - length + 1, SMALL_SLICE_BYTES):
        part = x[begin:begin + SMALL_SLICE_BYTES + length - 1]
        yield part, np.array([0, len(part)]), begin


def _string_starts(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each string of ``length`` bytes that lies within one row."""
    many = np.maximum(np.diff(at) - length + 1, 0)
    row = np.repeat(np.arange(len(many)), many)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + at[row]


def _runs(x: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first byte, end, anchor hash of each run, and whether the anchor occurs several times in it."""
    row, start = _string_starts(at, length)
    if not len(row):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.astype(bool)
    grams = window_hashes(x, (GRAM,))[GRAM]
    low = np.uint64((1 << len(x).bit_length()) - 1)
    least, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    inside = length - GRAM + 1
    while width * 2 <= inside:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    place = (np.minimum(least[start], least[start + inside - width]) & low).astype(np.int64)
    anchor = grams[place]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    last = np.append(first[1:], len(start)) - 1
    return row[first], start[first], start[last] + length, anchor[first], place[first] != place[last]


def text_runs(docs: DataFrame, length: int) -> DataFrame:
    """``id, key, start, end, anchor, whole, inner``: the runs of ``docs(id, key, text)``.

    ``whole`` is a hash of the run's bytes; ``inner`` tells that it may hold a string twice.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SMALL_SLICE_BYTES):
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key"))
            for x, at, begin in _parts(*text_bytes(batch.column("text")), length):
                row, start, end, anchor, inner = _runs(x, at, length)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    ids[row], keys[row], start - at[row] + begin, end - at[row] + begin,
                    anchor.view(np.int64), span_hashes(x, start, end).view(np.int64), inner,
                )], ["id", "key", "start", "end", "anchor", "whole", "inner"])

    return docs.mapInArrow(find, "id long, key long, start long, end long, anchor long, whole long, inner boolean")


def repeated_runs(runs: DataFrame) -> DataFrame:
    """The runs that may hold repeated strings, with ``copies`` (runs of equal bytes), ``first`` (none of them has an
    earlier place) and ``kinds`` (different runs around the same anchor)."""
    often = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("some")).where("n > 1 or some")
    runs = runs.join(often.select("anchor"), "anchor", "left_semi")
    place = F.struct("id", "key", "start")
    whole = runs.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("least"))
    kinds = whole.groupBy("anchor").agg(F.count("*").alias("kinds"))
    return runs.join(whole.join(kinds, "anchor"), ["anchor", "whole"]).where("copies > 1 or kinds > 1 or inner").select(
        *runs.columns, "copies", "kinds", (place == F.col("least")).alias("first"))


def suffix_ranks(x: np.ndarray, length: int) -> np.ndarray:
    """The alphabetical rank of the ``length`` bytes from each place on; equal ones share a rank.

    Ranks of twice the width come from the ranks of two neighbours.
    """
    rank, width = x.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        # Four bytes are their own rank.
        if width < 4:
            rank = rank[:-step] << np.uint64(8 * step) | rank[step:] & np.uint64((1 << 8 * step) - 1)
        else:
            rank = np.unique(rank[:-step] << np.uint64(32) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        width += step
    return rank


def _repeated(name: np.ndarray, place: np.ndarray, keep_first: bool) -> np.ndarray:
    """The strings whose name also stands at another place; with ``keep_first``, at a smaller one."""
    order = np.lexsort((place, name))
    name, place = name[order], place[order]
    heads = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
    size = np.diff(np.append(heads, len(name)))
    # Equal strings stand in the order of their places, so the one before has the next smaller place.
    later = place > np.repeat(place[heads], size)
    if not keep_first:
        later = np.repeat(np.logical_or.reduceat(later, heads), size) if len(heads) else later
    return order[later]


def _spans(row: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the spans that strings at neighbouring places make up."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    heads = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + 1))[:len(row)])
    tails = np.append(heads[1:], len(row))[:len(heads)] - 1
    return row[heads], start[heads], start[tails] + length


def _places(ids: np.ndarray, keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The rank of each place in the corpus; equal places share a rank."""
    order = np.lexsort((start, keys, ids))
    new = np.zeros(len(order), np.int64)
    for c in (ids[order], keys[order], start[order]):
        new[1:] |= c[1:] != c[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


_SENT = "bucket int, id long, key long, start long, end long, name long, piece binary"


def _sent(**columns) -> pa.RecordBatch:
    size = len(columns["id"])
    types = {"bucket": pa.int32(), "piece": pa.binary()}
    names = [c.split()[0] for c in _SENT.split(", ")]
    return pa.RecordBatch.from_arrays([
        pa.array(columns[c], types.get(c, pa.int64())) if c in columns else pa.nulls(size, types.get(c, pa.int64())) for c in names], names)


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, most_kinds: int = MOST_KINDS) -> DataFrame:
    """``id, key, start, end``: byte spans of ``docs(id, key, text)`` made of strings with another copy.

    Other columns are carried along to the comparison, so that a later join of ``docs`` on ``id`` and ``key`` can use the
    same shuffle of the texts.

    With ``keep_first``, only strings that also start at an earlier place count: in a row with a smaller ``id``
    (or equal ``id`` and smaller ``key``), or before in the same text.  Spans may overlap.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = staged(repeated_runs(staged(text_runs(docs.select("id", "key", "text"), length), "text-runs")), "repeated-runs")
    settled = (F.col("copies") > 1) & (~F.col("first") if keep_first else F.lit(True))
    wanted = runs.where("first and (kinds > 1 or inner)").groupBy("id", "key").agg(F.collect_set(F.struct(
        "start", "end", "anchor", (F.col("kinds") > most_kinds).alias("hot"))).alias("wanted"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, at = text_bytes(batch.column("text"))
            runs = batch.column("wanted")
            row = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
            start, end, anchor, hot = (c.to_numpy(zero_copy_only=False) for c in runs.flatten().flatten())
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("id", "key"))
            data = x.tobytes()
            pieces = np.array([data[a:b] for a, b in zip((at[row] + start).tolist(), (at[row] + end).tolist())] + [None], object)[:-1]
            some = ~hot
            yield _sent(bucket=anchor[some] % buckets, id=ids[some], key=keys[some], start=start[some], end=end[some], piece=pieces[some])
            if not hot.any():
                continue
            ids, keys, start = ids[hot], keys[hot], start[hot]
            x, at = text_bytes(pa.array(pieces[hot], pa.binary()))
            piece, byte = _string_starts(at, length)
            name = window_hashes(x, (length,))[length][byte].view(np.int64)
            byte = byte - at[piece] + start[piece]
            place = _places(ids[piece], keys[piece], byte)
            # Of equal strings in this slice the first stands for all; the others are known to be repeated.
            again = _repeated(name, place, True)
            alone = np.ones(len(name), bool)
            alone[again] = False
            known = again if keep_first else _repeated(name, place, False)
            at_piece, first, last = _spans(piece[known], byte[known], length)
            yield _sent(bucket=np.arange(len(first)) % buckets, id=ids[at_piece], key=keys[at_piece], start=first, end=last)
            piece, byte, name = piece[alone], byte[alone], name[alone]
            yield _sent(bucket=name % buckets, id=ids[piece], key=keys[piece], start=byte, end=byte + length, name=name)

    def compare(table: pa.Table) -> pa.Table:
        ids, keys, start, end = (table[c].to_numpy() for c in ("id", "key", "start", "end"))
        named, cut = (table[c].is_valid().to_numpy(zero_copy_only=False) for c in ("name", "piece"))
        known = np.flatnonzero(~named & ~cut)
        found = [(known, start[known], end[known])]
        if named.any():
            rows = np.flatnonzero(named)
            place = _places(ids[rows], keys[rows], start[rows])
            rows = rows[_repeated(table["name"].take(pa.array(rows)).to_numpy(), place, keep_first)]
            found.append((rows, start[rows], end[rows]))
        if cut.any():
            rows = np.flatnonzero(cut)
            x, at = text_bytes(table["piece"].take(pa.array(rows)).combine_chunks())
            piece, byte = _string_starts(at, length)
            place = _places(ids[rows], keys[rows], start[rows])[piece] << 32 | byte - at[piece]
            again = _repeated(suffix_ranks(x, length)[byte], place, keep_first)
            rows, byte = rows[piece[again]], (byte - at[piece])[again]
            found.append(_spans(rows, start[rows] + byte, length))
        row, first, last = (np.concatenate(c) for c in zip(*found))
        return pa.table({"id": ids[row], "key": keys[row], "start": first, "end": last})

    spans = "id long, key long, start long, end long"
    compared = docs.join(wanted, ["id", "key"]).mapInArrow(send, _SENT).groupBy("bucket").applyInArrow(compare, spans)
    return runs.where(settled).select("id", "key", "start", "end").unionAll(compared)


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, most_kinds: int = MOST_KINDS) -> DataFrame:
    """``docs`` with ``_kept`` (the remaining bytes), ``_bytes``, ``_removed`` and ``_spans`` for each row.

    ``docs`` has ``doc_id`` and ``text`` and any other columns.  A byte goes if a string of ``length`` bytes that
    covers it also starts elsewhere in the table, judged on the whole input; with ``keep_first``, if it
    also starts at an earlier place by ``doc_id``.  Strings never reach across rows.  Null texts are
    empty.  Rows that repeat id and text are copies of each other, but one document for ``keep_first``.
    Columns that already have one of the added names are replaced.
    """
    docs = docs.drop("_kept", "_bytes", "_removed", "_spans")
    marked = numbered(docs).withColumns({
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "key": F.xxhash64(F.coalesce("text", F.lit("")))})
    spans = repeated_spans(marked, length, keep_first, most_kinds).groupBy("id", "key").agg(
        F.collect_set(F.struct("start", "end")).alias("found"))
    names = numbered(docs).columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered(docs).schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                data = (text or "").encode()
                left, end, n = [], 0, 0
                for a, b in sorted((s["start"], s["end"]) for s in found or ()):
                    if a > end or not n:
                        left.append(data[end:a])
                        n += 1
                    end = max(end, b)
                left.append(data[end:])
                kept.append(b"".join(left))
                counts.append((len(data), len(data) - len(kept[-1]), n))
            sizes = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(kept, pa.binary()), *(pa.array(v, pa.int64()) for v in sizes)],
                [*names, "_kept", "_bytes", "_removed", "_spans"])

    return marked.join(spans, ["id", "key"], "left").select(*names, "found").mapInArrow(
        apply, f"{fields}, _kept binary, _bytes long, _removed long, _spans long",
    ).toDF(*docs.columns, "_kept", "_bytes", "_removed", "_spans")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes left only at its first place.

    A character that a cut would split goes too.  Rows of which nothing is left are dropped; rows that
    were empty before stay as they are.
    """
    kept = F.col("_kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    found = without_repeats(docs, length, keep_first=True)
    cut = found.withColumn("text", F.when(F.col("_removed") > 0, whole).otherwise(F.col("text")))
    return cut.where("_removed = 0 or text <> ''").select(*docs.columns)
