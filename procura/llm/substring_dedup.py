"""Removal of passages that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. A window
whose word sequence also starts in a document with a smaller id is repeated,
and the words it covers are cut; overlapping repeated windows merge into
maximal intervals.

Documents are dealt to groups by id. Each group sends every distinct window
hash once, with the smallest id it has there, to the bucket that owns the
hash; a passage shared by any number of documents therefore reaches its bucket
at most once a group. The bucket answers with one bit a hash: is there a
smaller id elsewhere? Each group then hashes its texts again and cuts them.
Only 8 bytes a distinct window and one bit back are shuffled besides the text.

Hashes have 64 bits: among n windows about n * n / 2**65 pairs of different
windows share one (below one for six billion windows).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import spans

LAST = np.iinfo(np.int64).max
ADDED = ("n_words", "n_removed", "removed")


def _windows(table: pa.Table, window: int):
    """The group in a fixed order, its words, and its windows' hashes.

    Returns (rows, ids, bytes, offsets, starts, ends, words, first, hashes): ``words``
    are the documents' offsets in words, ``first`` each window's first word.
    """
    table = table.take(pc.sort_indices(table, sort_keys=[("id", "ascending"), ("text", "ascending")]))
    ids = table["id"].fill_null(LAST).to_numpy()
    data, offsets = spans.column_bytes(table["text"])
    starts, ends, words = spans.word_spans(data, offsets)
    hashes = spans.range_hashes(data, starts, ends, spans.BYTE_CODES)
    whole = np.ones(len(starts), dtype=bool)
    for back in range(1, window):
        tail = words[1:] - back
        whole[tail[tail >= words[:-1]]] = False
    first = np.flatnonzero(whole)
    return table, ids, data, offsets, starts, ends, words, first, spans.range_hashes(hashes, first, first + window)


def _distinct(ids, words, first, hashes, buckets: int):
    """Distinct hashes by bucket and then first occurrence, with their first document.

    Documents ascend by id, so the first occurrence has the group's smallest id.
    Also returns, for every window, the position of its hash in that order.
    """
    values, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    bucket = ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((at, bucket))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    document = np.searchsorted(words, first[at[order]], side="right") - 1
    return values[order], bucket[order], document, place[inverse]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13, groups: int | None = None) -> DataFrame:
    """Cut every word covered by a window that starts in a document with a smaller id.

    Returns ``docs`` with what is left of each text (with its own white space; a
    cut word takes the white space after it along) and three more columns:
    ``n_words``, ``n_removed`` and ``removed``, the maximal cut intervals as
    (start, length) in words. They replace columns of the same names.

    A NULL text is treated as empty; a NULL id comes after all others; rows that
    share an id don't cut each other. Windows are judged on the input, not on
    what is left. ``groups`` is the number of document groups and of hash
    buckets, by default twice the session's shuffle partitions: a group's texts
    have to fit in one task.
    """
    spark = docs.sparkSession
    n = groups or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in docs.columns if c not in (text_col, *ADDED)]
    rest = docs.select(F.struct(*others).alias("rest")).schema["rest"]
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("rest")) \
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        sent = hashes_to_send(table)
        spans.release()
        return sent

    def hashes_to_send(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        _, ids, _, _, _, _, words, first, hashes = _windows(table.select(["id", "text"]), window)
        values, bucket, document, _ = _distinct(ids, words, first, hashes, n)
        cuts = np.searchsorted(bucket, np.arange(n + 1))
        rows = [(b, part, values[i:j].tobytes(), runs.tobytes(), ids[docs_].tobytes())
                for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i
                for docs_, runs in [np.unique(document[i:j], return_counts=True)]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, SENT.types)], schema=SENT)

    def answer(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]])
        ids = np.concatenate([np.repeat(np.frombuffer(i.as_py(), np.int64), np.frombuffer(r.as_py(), np.int64))
                              for i, r in zip(table["ids"], table["runs"])])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        least = np.minimum.reduceat(ids[order], heads)
        repeated = np.empty(len(ids), dtype=bool)
        repeated[order] = ids[order] > np.repeat(least, np.diff(np.append(heads, len(ids))))
        ends = np.cumsum([len(x.as_py()) // 8 for x in table["hashes"]])
        bits = [np.packbits(x).tobytes() for x in np.split(repeated, ends[:-1])]
        return pa.table([table["part"], table["bucket"], pa.array(bits, pa.binary())], names=["part", "bucket", "bits"])

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        left = without_repeated(texts, answers)
        spans.release()
        return left

    def without_repeated(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({"rest": texts["rest"], "text": texts["text"], **{f.name: pa.array([], f.type) for f in KEPT}})
        rows, ids, data, offsets, starts, ends, words, first, hashes = _windows(texts, window)
        values, bucket, document, place = _distinct(ids, words, first, hashes, n)
        sizes = np.bincount(bucket, minlength=n)
        seen = np.zeros(len(values), dtype=bool)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        for b, bits in zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist()):
            seen[begins[b]:begins[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[b])
        owner = np.searchsorted(words, first, side="right") - 1
        repeated = first[seen[place] | (ids[owner] > ids[document][place])]
        del hashes, values, bucket, document, place, owner, first
        depth = np.zeros(len(starts) + 1, dtype=np.int32)
        np.add.at(depth, repeated, 1)
        np.add.at(depth, repeated + window, -1)
        removed = np.cumsum(depth[:-1], dtype=np.int32) > 0
        return _kept(rows["rest"], data, offsets, starts, words, removed)

    sent = dealt.groupBy("part").applyInArrow(send, "bucket int, part int, hashes binary, runs binary, ids binary")
    answers = sent.groupBy("bucket").applyInArrow(answer, "part int, bucket int, bits binary")
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        cut, StructType([rest, *StructType.fromDDL("text string, n_words long, n_removed long, removed array<struct<start:long,length:long>>")])) \
        .select(*(F.col("text").alias(text_col) if c == text_col else F.col("rest").getField(c).alias(c)
                  for c in docs.columns if c not in ADDED), *ADDED)


SENT = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()),
                  ("runs", pa.binary()), ("ids", pa.binary())])
SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
KEPT = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(SPAN))])


def _kept(rest, data, offsets, starts, words, removed) -> pa.Table:
    """Texts without the removed words, and the removed intervals by document."""
    # each word's stretch reaches to the next word of its document or to the document's end
    owner = np.searchsorted(words, np.arange(len(starts)), side="right") - 1
    stops = np.minimum(np.append(starts[1:], len(data)), offsets[owner + 1]) if len(starts) else starts
    drop = np.zeros(len(data) + 1, dtype=np.int8)
    drop[starts[removed]] += 1
    np.subtract.at(drop, stops[removed], 1)
    keep = np.cumsum(drop[:-1], dtype=np.int8) == 0
    left = np.concatenate([[0], np.cumsum(keep)])[offsets]
    before = np.concatenate([[False], removed[:-1]]) if len(removed) else removed
    after = np.concatenate([removed[1:], [False]]) if len(removed) else removed
    edge = np.zeros(len(starts) + 1, dtype=bool)
    edge[words] = True
    begins = np.flatnonzero(removed & (~before | edge[:-1]))
    finish = np.flatnonzero(removed & (~after | edge[1:])) + 1
    at = np.searchsorted(begins, words)
    pieces = pa.StructArray.from_arrays([pa.array(begins - words[owner[begins]]), pa.array(finish - begins)], fields=list(SPAN))
    total = np.concatenate([[0], np.cumsum(removed)])[words]
    return pa.table([
        rest, spans.text_column(data[keep], left).cast(pa.string()),
        pa.array(np.diff(words)), pa.array(np.diff(total)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pieces),
    ], names=["rest", "text", *ADDED])
