"""Repeated passages: every byte of a long string that also starts earlier in the corpus.

The method is that of suffix sorting by bucket-pointer refinement, dealt out over many tasks. The
identifier of the 2n bytes from a position is made from those of the n bytes there and of the n bytes
n further on, and is used again for the next length. So identifiers grow from single bytes
to whole windows of ``WINDOW`` bytes, and equal windows get equal ones.

Sorting all windows of a corpus would take far more room than the corpus, so they are refined in steps:

1. *Buckets.* Each window belongs to the bucket of the lowest of its q-grams' identifiers. Equal windows
   fall into the same bucket, and about 25 neighbouring ones share it; such a run is one row.
   Buckets with one run in the whole corpus hold nothing repeated and are dropped.
2. *Runs.* In a bucket, a run equal to an earlier one repeats in full. If all runs of a bucket are
   equal, the first needs no further look.
3. *Windows.* What is left are mostly the edges of repeated passages. Only there, single windows are
   sorted by their identifiers, and all but the first of equal ones repeat.

A bucket or window that a third of all documents share doesn't end in one task: each task
settles what it can among its own rows and sends on one or two for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.llm.storage import stored

WINDOW = 100
GRAM = 48
#: Bytes that a task looks at together; longer texts are taken in parts.
PART = 1 << 21

#: Stands for a missing id.
NO_ID = -(1 << 63)

BYTE_IDS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
STEP = 0x9E3779B97F4A7C15

#: What is known of a run: nothing yet; that its bucket has different runs; that it repeats; that its windows must be looked at.
OPEN, MIXED_BUCKET, REPEATS, LOOK = range(4)

#: A run's place is its start, its number of windows (under 64) and its state in one number, which sorts by start.
RUNS = "bucket long, content long, doc long, place long"

#: The identifier of a window, its document, and its start times two, plus one if it is known to repeat.
WINDOWS = "window long, doc long, place long"

#: Windows from a place in a document on, as :func:`packed`, and what is known of them.
SPANS = "doc long, span long, state int"


def power(n: int) -> np.uint64:
    return np.uint64(pow(STEP, n, 1 << 64))


def joined(left: np.ndarray, right: np.ndarray, offset: int, n: int) -> np.ndarray:
    """Identifiers of strings made of one from ``left`` and one of n bytes from ``right``, ``offset`` further on."""
    size = max(0, min(len(left), len(right) - offset))
    return left[:size] * power(n) + right[offset : offset + size]


def identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the q-gram and of the window from each position."""
    ids = {1: BYTE_IDS[data]}
    for n in (1, 2, 4, 8, 16, 32):
        ids[2 * n] = joined(ids[n], ids[n], n, n)
    grams = joined(ids[32], ids[16], 32, 16)
    return grams, joined(joined(ids[64], ids[32], 64, 32), ids[4], 96, 4)


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Where the minimum of every ``reach`` neighbouring values stands; the first of equal ones."""
    at, span = np.arange(len(values), dtype=np.int32), 1
    while span < reach:
        step = min(span, reach - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def packed(start: np.ndarray, windows: np.ndarray | int) -> np.ndarray:
    """A span as one number, which sorts by its start."""
    return start << 32 | windows


def parts(docs: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together to about ``PART`` bytes: the bytes, and each text's document and start.

    A longer text comes in parts that overlap so that each window is in exactly one.
    """
    held, names, offsets, size = [], [], [], 0
    for doc, text in zip(docs, texts):
        for offset in range(0, max(1, len(text) - WINDOW + 1), PART):
            held.append(text[offset : offset + PART + WINDOW - 1])
            names.append(doc)
            offsets.append(offset)
            size += len(held[-1])
            if size >= PART:
                yield held, np.array(names), np.array(offsets)
                held, names, offsets, size = [], [], [], 0
    if held:
        yield held, np.array(names), np.array(offsets)


def window_runs(held: list[bytes], docs: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``bucket, content, doc, start, windows`` of each run of windows that share a bucket."""
    data = np.frombuffer(b"".join(held), np.uint8)
    if len(data) < WINDOW:
        return [np.empty(0, np.int64)] * 5
    grams, windows = identifiers(data)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(STEP)
    lowest = lowest_in_reach(grams, WINDOW - GRAM + 1)
    begins = np.cumsum([0, *map(len, held)])
    whole = np.zeros(len(windows), bool)
    starts_run = np.append(True, lowest[1:] != lowest[:-1])
    for begin, end in zip(begins, begins[1:]):
        if end - begin >= WINDOW:
            whole[begin : end - WINDOW + 1] = True
            starts_run[begin] = True
    at = np.flatnonzero(whole)
    first = np.flatnonzero(starts_run[at])
    if not len(first):
        return [np.empty(0, np.int64)] * 5
    last = np.append(first[1:], len(at)) - 1
    start, end = at[first], at[last]
    text = np.searchsorted(begins, start, "right") - 1
    # the first and last window hold all bytes of a run, as it has fewer windows than a window has bytes
    content = windows[start] * np.uint64(3) + (windows[end] ^ (windows[end] >> np.uint64(31))) * np.uint64(STEP) + (end - start).astype(np.uint64)
    return [grams[lowest[start]].view(np.int64), content.view(np.int64), docs[text], start - begins[text] + offsets[text], end - start + 1]


def same_as_before(*columns: np.ndarray) -> np.ndarray:
    """For sorted rows, whether a row equals the one before it in all these columns."""
    same = np.zeros(len(columns[0]), bool)
    if len(same):
        same[1:] = np.logical_and.reduce([column[1:] == column[:-1] for column in columns])
    return same


def heads(same: np.ndarray) -> np.ndarray:
    """For each row, the first row of its group."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def settle_runs(bucket: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The new state of runs that are sorted by the first four columns: what these rows say of each other."""
    in_bucket, equal = same_as_before(bucket), same_as_before(bucket, content)
    first = heads(equal)
    repeats = equal & ((doc != doc[first]) | (start != start[first]))
    group = heads(in_bucket)
    mixed = np.zeros(len(bucket), bool)
    mixed[group[(in_bucket & ~equal) | (state == MIXED_BUCKET)]] = True
    return np.where(repeats, REPEATS, np.where(mixed[group], MIXED_BUCKET, OPEN))


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of all texts. Of those in one bucket, only the first goes on to meet other tasks' runs."""
    for batch in batches:
        texts = [text or b"" for text in batch.column(1).to_pylist()]
        for held, docs, offsets in parts(batch.column(0).to_numpy(), texts):
            columns = window_runs(held, docs, offsets)
            order = np.lexsort(columns[3::-1])
            bucket, content, doc, start, windows = (column[order] for column in columns)
            state = settle_runs(bucket, content, doc, start, np.zeros(len(order), int))
            settled = same_as_before(bucket)
            state = np.where(settled & (state == MIXED_BUCKET), LOOK, state)
            # settled runs need no bucket any more, so they are spread by their place
            bucket = np.where(settled & (state >= REPEATS), doc * 1_000_003 + start, bucket)
            yield record(RUNS, bucket, content, doc, start << 8 | windows << 2 | state)


def record(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32()}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(column).cast(kinds[kind]) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that rows with the same first column stay together."""
    rest = None
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        if not len(columns[0]):
            continue
        cut = np.searchsorted(columns[0], columns[0][-1])
        if cut:
            yield [column[:cut] for column in columns]
        rest = [column[cut:] for column in columns]
    if rest is not None:
        yield rest


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat and runs whose windows must be looked at; the others are dropped."""
    for bucket, content, doc, place in whole_groups(batches):
        start, state = place >> 8, place & 3
        done = state >= REPEATS
        going = ~done
        found = state.copy()
        found[going] = settle_runs(bucket[going], content[going], doc[going], start[going], state[going])
        found[found == MIXED_BUCKET] = LOOK
        keep = found >= REPEATS
        yield record(SPANS, doc[keep], packed(start[keep], (place[keep] >> 2) & 63), found[keep])


def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The identifier and place of each window in the given runs, and whether this task has an earlier equal one."""
    for batch in batches:
        found = []
        for doc, text, runs in zip(*(batch.column(name).to_pylist() for name in ("doc", "text", "spans"))):
            text = decompressed(text)
            runs = np.sort(np.array(runs, np.int64))
            start, count = runs >> 32, runs & 0xFFFFFFFF
            for offset in range(0, len(text), PART):
                here = (start >= offset) & (start < offset + PART)
                if here.any():
                    # a run has at most WINDOW windows of WINDOW bytes
                    _, ids = identifiers(np.frombuffer(text[offset : offset + PART + 2 * WINDOW], np.uint8))
                    n = count[here]
                    at = np.repeat(start[here] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
                    found.append((ids[at - offset].view(np.int64), np.full(len(at), doc), at))
        if found:
            window, doc, start = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((start, doc, window))
            window, doc, start = window[order], doc[order], start[order]
            equal = same_as_before(window)
            first = heads(equal)
            repeats = equal & ((doc != doc[first]) | (start != start[first]))
            yield record(WINDOWS, np.where(repeats, doc * 1_000_003 + start, window), doc, start << 1 | repeats)


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of windows that start earlier elsewhere."""
    for window, doc, place in whole_groups(batches):
        start, found = place >> 1, (place & 1) > 0
        going = np.flatnonzero(~found)
        equal = same_as_before(window[going])
        first = going[heads(equal)] if len(going) else going
        found[going] = equal & ((doc[going] != doc[first]) | (start[going] != start[first]))
        yield record(SPANS, doc[found], packed(start[found], 1), np.full(found.sum(), REPEATS))


def compressed(text: Column) -> Column:
    """Texts that take half the room on their way between tasks."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()), pa.binary())

    return compress(text)


def decompressed(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text)


def cut(text: Column, spans: Column) -> Column:
    """``struct<n_bytes, kept, n_removed, n_spans>``: a compressed text without the bytes in ``spans``.

    Each span is a number as :func:`packed`.
    """

    @F.arrow_udf("n_bytes long, kept binary, n_removed long, n_spans long")
    def remove(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(map(decompressed, texts.to_pylist()), lists.to_pylist()):
            if not found:
                out.append((len(text), text, 0, 0))
                continue
            ordered = np.sort(np.array(found, np.int64))
            start = ordered >> 32
            end = np.maximum.accumulate(start + (ordered & 0xFFFFFFFF) + WINDOW - 1)
            opens = np.append(True, start[1:] > end[:-1])
            begin, stop = start[opens], end[np.append(opens[1:], True)]
            pieces = [text[a:b] for a, b in zip([0, *stop.tolist()], [*begin.tolist(), len(text)])]
            out.append((len(text), b"".join(pieces), int((stop - begin).sum()), len(begin)))
        columns = [pa.array([row[c] for row in out], kind) for c, kind in enumerate((pa.int64(), pa.binary(), pa.int64(), pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "kept", "n_removed", "n_spans"])

    # so marked, Spark cuts each text once however many fields are read
    return remove.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, kept, n_removed, n_spans``.

    ``kept`` is the text's UTF-8 bytes without each byte that is covered by a string of ``WINDOW``
    bytes that also starts earlier: in a document with a smaller id, or earlier in the same one. All strings are judged on the
    input. A cut may fall inside a character.

    Ids must be integers. A null text counts as empty, and texts shorter than the window are never
    cut. Rows without an id are left whole and aren't compared. Repeated rows (same id) count as one
    document and get the same result. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # the key is never null, so both joins below can read the same shuffled texts
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(key.alias("doc"), text.alias("text"))
    runs = texts.where(F.col("doc") != NO_ID).mapInArrow(find_runs, RUNS)
    met = runs.repartition("bucket").sortWithinPartitions("bucket", "content", "doc", "place")
    repeated = stored(met.mapInArrow(compare_runs, SPANS), "repeats")

    def by_document(spans: DataFrame, state: int) -> DataFrame:
        return spans.where(F.col("state") == state).groupBy("doc").agg(F.collect_list("span").alias("spans"))

    dealt = texts.select("doc", compressed(F.col("text")).alias("text")).repartition("doc")
    windows = dealt.join(by_document(repeated, LOOK), "doc").mapInArrow(find_windows, WINDOWS)
    sorted_windows = windows.repartition("window").sortWithinPartitions("window", "doc", "place")
    spans = repeated.union(sorted_windows.mapInArrow(compare_windows, SPANS))
    result = dealt.join(by_document(spans, REPEATS), "doc", "left").withColumn("cut", cut(F.col("text"), F.col("spans")))
    return result.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "cut.*")
