"""Removes passages that already stand earlier in the corpus, byte for byte.

A byte goes if a string of 100 bytes around it also starts earlier: in a document
with a smaller id, or further up in the same one. The work takes three passes:

1. Every run of windows has a name that equal windows share (see ``anchors``).
   Counting the names tells which ones occur more than once; only they can hold
   repeats. It also tells whether all runs of a name are equal. Tasks get this as
   bitmaps of fixed size. A full bitmap sends more bytes but never loses a window.
2. The runs with such names meet by name. Where all runs of a name are equal, a
   digest of each is enough. For the others, a suffix sort by prefix doubling
   ranks all positions of a shard, and equal ranks give the equal windows. If
   such a name is very frequent, its windows are sent one by one, each as a
   digest under its own hash, so that equal ones can be combined before the
   shuffle and no name fills a task.
3. The spans found are cut out of their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.llm.anchors import MIX, WINDOW, gram_hashes, window_runs
from catalexis.llm.storage import stored
from catalexis.llm.words import in_chunks, text_bytes

NAME_BITS = 27
SLICE_BITS = 10
HASH_BITS = 23
FREQUENT = 8192
RANKED = 64
CHUNK = 1 << 20  # bytes worked on at a time; the runs of a name that is not frequent fill about as many
FIRST = np.iinfo(np.int64).min
DIGEST = 16
RUNS = "name long, doc_id long, text_hash long, start long, windows long, periodic boolean, body binary"
SPANS = "doc_id long, text_hash long, start long, end long"
COUNTS = {"slice": pa.int64(), "names": pa.binary(), "contents": pa.binary(), "counts": pa.binary()}
#: What is known of a name: its runs are equal, they differ, or they differ and are frequent. 0: it occurs once.
EQUAL, VARIED, CROWDED = 1, 2, 3


def _by_content(names: np.ndarray, contents: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of name and content in sorted order, with the sum of their counts."""
    order = np.lexsort((contents, names))
    names, contents = names[order], contents[order]
    head = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (contents[1:] != contents[:-1])])[: len(names)])
    return names[head], contents[head], np.add.reduceat(counts[order], head) if len(head) else counts


def _name_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names in a partition, a hash of what their runs hold and how often that occurs, packed by slices of the name space.

    Names are cut to the 32 bits after those of the slice. Names that become equal
    by this only count as having different contents.
    """
    names, contents = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for batch in batches:
        for part in in_chunks(batch, most=CHUNK):
            raw, offsets = text_bytes(part.column("text"))
            runs, data = window_runs(raw, offsets), raw.tobytes()
            ends = runs.first + runs.size + WINDOW - 1
            held = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(runs.first.tolist(), ends.tolist(), strict=True)], np.uint64)
            # A periodic run may repeat itself, so it never counts as equal to all others.
            names += [runs.name, runs.name[runs.periodic]]
            contents += [held, ~held[runs.periodic]]
    name = np.concatenate(names) >> np.uint64(32 - SLICE_BITS)
    name, content, count = _by_content(name, np.concatenate(contents), np.ones(len(name), np.uint32))
    cut = np.searchsorted(name >> np.uint64(32), np.arange((1 << SLICE_BITS) + 1)).tolist()
    rows = [
        (i, name[a:b].astype(np.uint32).tobytes(), content[a:b].tobytes(), count[a:b].astype(np.uint32).tobytes())
        for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if a < b
    ]
    columns = zip(*rows, strict=True) if rows else [[]] * len(COUNTS)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COUNTS.values(), strict=True)], list(COUNTS))


def _marked_names(batches: Iterator[pa.RecordBatch], frequent: int) -> Iterator[pa.RecordBatch]:
    """What is known of the names of each slice, as the two bitmaps of EQUAL, VARIED and CROWDED."""
    slices: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            slices.setdefault(row["slice"], []).append(row)
    for number, rows in slices.items():
        packed = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("names", np.uint32), ("contents", np.uint64), ("counts", np.uint32)))
        name, _, count = _by_content(*packed)
        head = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        total, varied = np.add.reduceat(count.astype(np.int64), head), np.diff(np.append(head, len(name))) > 1
        known = np.where(total > 1, EQUAL + varied + (varied & (total > frequent)), 0).astype(np.uint8)
        state = np.zeros(1 << (NAME_BITS - SLICE_BITS), np.uint8)
        np.maximum.at(state, name[head] >> np.uint32(32 + SLICE_BITS - NAME_BITS), known)
        yield pa.RecordBatch.from_pydict({"slice": [number], "low": [np.packbits(state & 1).tobytes()], "high": [np.packbits(state >> 1).tobytes()]})


def _known(bitmaps: np.ndarray, names: np.ndarray) -> np.ndarray:
    place = (names >> np.uint64(64 - NAME_BITS)).astype(np.int64)
    low, high = bitmaps[:, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1
    return low + 2 * high


def _single_windows(raw: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some runs, and a hash of each one's bytes."""
    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    grams, name = gram_hashes(raw), np.zeros(len(at), np.uint64)
    for shift in (0, 32, 64, WINDOW - 32):
        name = (name ^ grams[at + shift]) * MIX
        name ^= name >> np.uint64(31)
    return at, name


def _candidates(batches: Iterator[pa.RecordBatch], bitmaps: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs that may repeat elsewhere. Rows without a body are spans that this partition has settled already."""
    seen: dict[bytes, tuple[int, int, int]] = {}
    for batch in batches:
        for part in in_chunks(batch, most=CHUNK):
            raw, offsets = text_bytes(part.column("text"))
            runs = window_runs(raw, offsets)
            known = _known(bitmaps, runs.name)
            wanted = known > 0
            names, first, size, text = (x[wanted] for x in (runs.name, runs.first, runs.size, runs.text))
            many, whole, periodic = known[wanted] == CROWDED, known[wanted] == VARIED, runs.periodic[wanted]
            if many.any():
                at, own = _single_windows(np.ascontiguousarray(raw), first[many], size[many])
                texts = np.repeat(text[many], size[many])
                names, first = np.concatenate([names[~many], own]), np.concatenate([first[~many], at])
                size, text = np.concatenate([size[~many], np.ones(len(at), np.int64)]), np.concatenate([text[~many], texts])
                whole, periodic = (np.concatenate([x[~many], np.zeros(len(at), bool)]) for x in (whole, periodic))
            ids, hashes = part.column("doc_id").fill_null(FIRST).to_pylist(), part.column("text_hash").to_pylist()
            data, base = raw.tobytes(), offsets.tolist()
            fresh, bodies, done = [], [], []
            for i, (s, n, t, bytes_needed) in enumerate(zip(first.tolist(), size.tolist(), text.tolist(), whole.tolist(), strict=True)):
                body, place = data[s : s + n + WINDOW - 1], (ids[t], hashes[t], s - base[t])
                if not bytes_needed:
                    body = xxhash.xxh3_128_digest(body)
                if (earlier := seen.get(body)) is None or place < earlier:
                    seen[body] = place
                    fresh.append(i)
                    bodies.append(body)
                elif place > earlier:  # an equal place is the same document in a repeated row
                    done.append(i)
            yield _rows(part, names[fresh], first[fresh] - offsets[text[fresh]], size[fresh], text[fresh], periodic[fresh], bodies)
            # Windows side by side become one span.
            done = np.array(done, np.int64)[np.argsort(first[done], kind="stable")] if done else np.zeros(0, np.int64)
            start, end, text = first[done], first[done] + size[done], text[done]
            new = np.concatenate([[True], (start[1:] > end[:-1]) | (text[1:] != text[:-1])])[: len(done)]
            head = np.flatnonzero(new)
            last = np.maximum.reduceat(end, head) if len(head) else end
            yield _rows(part, start[head].astype(np.uint64), start[head] - offsets[text[head]], last - start[head], text[head], np.zeros(len(head), bool), [None] * len(head))


def _rows(part: pa.RecordBatch, names: np.ndarray, start: np.ndarray, size: np.ndarray, text: np.ndarray, periodic: np.ndarray, bodies: list) -> pa.RecordBatch:
    text = pa.array(text)
    return pa.RecordBatch.from_arrays([
        pa.array(names.view(np.int64)), part.column("doc_id").take(text), part.column("text_hash").take(text),
        pa.array(start), pa.array(size), pa.array(periodic), pa.array(bodies, pa.binary()),
    ], ["name", "doc_id", "text_hash", "start", "windows", "periodic", "body"])


def prefix_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all positions by their next RANKED bytes; equal strings have equal ranks.

    Larsson and Sadakane's refinement: a rank is the first place of its group in
    sorted order, and each round sorts only groups that still have several
    members, by the ranks found so far for the positions further on.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    _, inverse, count = np.unique(np.ndarray(n, ">u8", padded, strides=(1,)), return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - count)[inverse]
    open_, known = np.flatnonzero(count[inverse] > 1), 8
    while known < RANKED and len(open_):
        ahead = np.where(open_ + known < n, rank[np.minimum(open_ + known, n - 1)], -1)
        order = np.lexsort((ahead, rank[open_]))
        open_, ahead = open_[order], ahead[order]
        group, every = rank[open_], np.arange(len(open_))
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new = new_group | np.concatenate([[True], ahead[1:] != ahead[:-1]])
        start = np.maximum.accumulate(np.where(new_group, every, 0))
        rank[open_] = group + np.maximum.accumulate(np.where(new, every, 0)) - start
        size = np.diff(np.append(np.flatnonzero(new), len(open_)))
        open_ = open_[np.repeat(size, size) > 1]
        known *= 2
    return rank


def _whole_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches in the order of their names, cut anew so that no name is split."""
    held = []
    for batch in batches:
        name = batch.column("name").to_numpy()
        if cut := int(np.searchsorted(name, name[-1])) if len(name) else 0:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and len(name) and held[-1].column("name")[-1].as_py() != name[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _spans(rows: pa.Table, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    columns = [rows.column(c).combine_chunks() for c in ("doc_id", "text_hash")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array(start + windows + WINDOW - 1)], ["doc_id", "text_hash", "start", "end"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that also start earlier, from runs in the order of their names."""
    for rows in _whole_names(batches):
        settled = rows.filter(pc.is_null(rows.column("body")))
        yield _spans(settled, settled.column("start").to_numpy(), settled.column("windows").to_numpy())
        if settled.num_rows < rows.num_rows:
            yield from _repeats_among(rows.filter(pc.is_valid(rows.column("body"))).combine_chunks())


def _repeats_among(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Spans of windows that also start earlier, among all runs of some names."""
    name, start, windows, hashed = (rows.column(c).to_numpy() for c in ("name", "start", "windows", "text_hash"))
    body = rows.column("body").combine_chunks().dictionary_encode().indices.to_numpy()
    doc = rows.column("doc_id").fill_null(FIRST).to_numpy()
    order = np.lexsort((start, hashed, doc))
    order = order[np.argsort(body[order], kind="stable")]
    first = np.concatenate([[True], body[order][1:] != body[order][:-1]])
    earliest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    same = (doc[order] == doc[earliest]) & (hashed[order] == hashed[earliest]) & (start[order] == start[earliest])
    later = order[~same]
    yield _spans(rows.take(pa.array(later)), start[later], windows[later])
    # One run is left for each body. A name with a single one is settled, and so are runs and windows sent as digests.
    left = order[first]
    left = left[pc.binary_length(rows.column("body")).to_numpy()[left] > DIGEST]
    _, inverse, count = np.unique(name[left], return_inverse=True, return_counts=True)
    left = left[(count[inverse] > 1) | rows.column("periodic").to_numpy()[left]]
    # Equal windows share a name, so the names can be ranked some at a time.
    left = left[np.argsort(name[left], kind="stable")]
    total = np.cumsum(windows[left] + WINDOW - 1)
    part = np.maximum.accumulate(np.where(np.concatenate([[True], name[left][1:] != name[left][:-1]])[: len(left)], total // CHUNK, 0))
    for some in np.split(left, np.flatnonzero(np.diff(part)) + 1) if len(left) else []:
        some = some[np.lexsort((start[some], hashed[some], doc[some]))]
        run, offset, size = repeated_windows(rows.column("body").take(pa.array(some)).to_pylist(), windows[some])
        yield _spans(rows.take(pa.array(some[run])), start[some[run]] + offset, size)


def repeated_windows(bodies: list[bytes], windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(body, offset, number) of all runs of windows that also stand further up in ``bodies``."""
    data = np.frombuffer(b"".join(bodies), np.uint8)
    begin = np.cumsum(windows + WINDOW - 1) - windows - WINDOW + 1
    run = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    rank, at = prefix_ranks(data), begin[run] + offset
    # Two ranks cover a window: its first and its last RANKED bytes.
    pair = rank[at].astype(np.uint64) << np.uint64(32) | rank[at + WINDOW - RANKED].astype(np.uint64)
    repeat = np.ones(len(run), bool)
    repeat[np.unique(pair, return_index=True)[1]] = False
    found = np.flatnonzero(repeat)
    head = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(run[found]) > 0)])[: len(found)])
    return run[found[head]], offset[found[head]], np.diff(np.append(head, len(found)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data = (text.as_py() or "").encode()
            kept, done, removed, runs = hashlib.sha256(), 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > done or not runs:
                    kept.update(data[done:start])
                    runs, done = runs + 1, start
                removed += max(0, end - done)
                done = max(done, end)
            kept.update(data[done:])
            out.append((len(data), removed, runs, kept.hexdigest()))
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))
        ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, text_hash, start, end): byte spans of ``documents`` that stand earlier too; spans may overlap.

    Rows with equal doc_id and text count as one document; documents that share
    only the id are ordered by a hash of their texts. A null id comes first.
    """
    names = documents.select("text").mapInArrow(_name_counts, "slice long, names binary, contents binary, counts binary").repartition("slice")
    marked = names.mapInArrow(lambda b: _marked_names(b, frequent), "slice long, low binary, high binary").collect()
    bitmaps = np.zeros((2, (1 << NAME_BITS) // 8), np.uint8)
    size = bitmaps.shape[1] >> SLICE_BITS
    for row in marked:
        part = slice(row["slice"] * size, (row["slice"] + 1) * size)
        bitmaps[0, part], bitmaps[1, part] = (np.frombuffer(row[c], np.uint8) for c in ("low", "high"))
    shared = documents.sparkSession.sparkContext.broadcast(bitmaps)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(lambda b: _candidates(b, shared.value), RUNS).repartition("name").sortWithinPartitions("name").mapInArrow(_settle, SPANS)


def remove_repeats(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """What is left of every document row (doc_id, text; other columns are ignored).

    Returns doc_id, n_bytes (of the UTF-8 text; null is empty), n_removed, n_spans
    (maximal removed runs) and kept_sha256 (of the bytes that are left). Names that
    occur more than ``frequent`` times are sent window by window; the result is the
    same for any value.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("own_hash"))
    spans = stored(
        repeated_spans(docs, frequent).groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans")),
        "repeated-spans",
    )
    # Only texts that may have spans are shuffled to meet them.
    place = F.shiftrightunsigned("text_hash", 64 - HASH_BITS)
    marked = np.zeros(1 << HASH_BITS, bool)
    marked[spans.select(place.alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(marked))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - HASH_BITS)
        return pd.Series((shared.value[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool))

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    touched = docs.filter(may_repeat("own_hash")).join(spans, same, "left").select("doc_id", "text", "spans")
    whole = docs.filter(~may_repeat("own_hash")).select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return touched.mapInArrow(_cut, columns).unionByName(whole.mapInArrow(_cut, columns))
