"""Removal of passages that an earlier document already has, found through longest previous factors.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id.

1. A text that an earlier document repeats in full goes as a whole.
2. Each window of 50 bytes has a key: the smallest hash of the 24-byte strings in it, where strings that
   many texts have come last. Equal windows have equal keys, and neighbouring windows mostly share
   theirs, so a text has few keys. Only keys of several texts matter; the bytes under such a key's
   windows form a segment.
3. Equal segments are counted once. The suffixes of all segments under a key are sorted; an earlier
   document next to a suffix in that order, with at least 50 bytes in common, is a previous factor.
   A phrase with different text around it each time gives its key more segments the more texts there
   are. Beyond a bound, the key's windows are dealt out by their hashes instead, over all tasks.
4. Each document drops what its windows with a previous factor cover. The first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.blocks import blocks, bytes_of, free_name, light, quoted
from heatwatch.llm.components import discard, release_shuffles, stored
from heatwatch.llm.words import BASE, INVERSE, mixed, powers

#: Least bytes of a repeated passage, and bytes of the strings whose hashes make the keys.
LEAST_BYTES, GRAM = 50, 24
#: Texts whose strings and keys tell which are very common. Such keys count as shared without being looked up.
SAMPLE, COMMON_KEYS = 4000, 100_000
#: Common strings are known by so many bits of their hash. A rare one taken for common is so in every text.
COMMON_BITS = 22
#: Bytes of texts whose keys are compared together. Their keys take about as many bytes.
PART_BYTES = 8 << 20
#: Segment bytes that are sorted together. The windows of a key with more are dealt out.
SORTED_BYTES = 1 << 20
#: Bytes under all windows that hold one string with the smallest hash.
SEGMENT_BYTES = 2 * LEAST_BYTES - GRAM


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` values that follow one another."""
    low, size = values, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the string of `GRAM` bytes at each position."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[:-1], out=sums[1:])
    return mixed((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data))[: len(data) - GRAM + 1])


def common_table(strings: np.ndarray) -> np.ndarray:
    """Marks the common `strings` by the first bits of their hashes."""
    table = np.zeros(1 << COMMON_BITS, np.uint8)
    table[strings >> np.uint64(64 - COMMON_BITS)] = 1
    return table


def window_runs(data: np.ndarray, texts: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one key: the key, first window, number of windows and text of each.

    Strings that the table `common` marks are keys only of windows that have no other.
    """
    none = np.empty(0, np.int64)
    if len(data) < LEAST_BYTES:
        return none.astype(np.uint64), none, none, none
    grams = _grams(data)
    if common is not None:
        grams = grams >> np.uint64(1) | common[grams >> np.uint64(64 - COMMON_BITS)].astype(np.uint64) << np.uint64(63)
    keys = _smallest(grams, LEAST_BYTES - GRAM + 1)
    long = np.flatnonzero(np.diff(texts) >= LEAST_BYTES)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[texts[long]] += 1
    inside[texts[long + 1] - LEAST_BYTES + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[: len(keys)]))
    found = keys[at]
    new = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (at[1:] != at[:-1] + 1)][: len(at)])
    return found[new], at[new], np.diff(np.r_[new, len(at)]), np.searchsorted(texts, at[new], side="right") - 1


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def common_strings(sample: DataFrame) -> np.ndarray:
    """Hashes of strings of `GRAM` bytes that more than two texts of the sample have, at most `COMMON_KEYS`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_grams(data)).view(np.int64))], names=["string"])

    found = sample.select("text").distinct().mapInArrow(light(run), "string long").groupBy("string").count().where("count > 2")
    top = found.orderBy(F.desc("count"), "string").limit(COMMON_KEYS).collect()
    return np.array([row.string for row in top], np.int64).view(np.uint64)


def _text_keys(texts: DataFrame, strings: np.ndarray) -> DataFrame:
    """(key, print) of each text's windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common_table(strings)
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for low, high in blocks(batch.column(1)):
                keys, _, _, text = window_runs(*bytes_of(batch.column(1).slice(low, high - low)), table)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(prints[low + text])], names=["key", "print"])

    return texts.select("print", "text").mapInArrow(light(run), "key long, print long")


def common_keys(sample: DataFrame, share: float, strings: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Keys that several different texts of the sample have, sorted, and those likely to have more than `SORTED_BYTES`.

    The sample is `share` of all texts.
    """
    found = _text_keys(sample, strings).distinct().groupBy("key").count().where("count > 2")
    top = found.orderBy(F.desc("count"), "key").limit(COMMON_KEYS).collect()
    crowded = [row.key for row in top if row["count"] / share * SEGMENT_BYTES > SORTED_BYTES]
    return np.sort(np.array([row.key for row in top], dtype=np.int64).view(np.uint64)), crowded


def _dealt_keys(strings: np.ndarray, common: np.ndarray, parts: int):
    """Of rows (print, text): the keys of all windows and their texts' prints, as one row of bytes for each part of the keys.

    A key's part depends on the key only. Common keys are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common_table(strings)
        for batch in batches:
            prints, found = batch.column(0).to_numpy(), []
            for low, high in blocks(batch.column(1)):
                keys, _, _, text = window_runs(*bytes_of(batch.column(1).slice(low, high - low)), table)
                rare = ~_among(keys, common)
                found.append((keys[rare], prints[low + text[rare]]))
            if not found:
                continue
            keys, owners = (np.concatenate(column) for column in zip(*found))
            part = (keys % np.uint64(parts)).astype(np.int32)  # the first bits are small in most keys, the last ones are even
            order = np.argsort(part, kind="stable")
            given, first = np.unique(part[order], return_index=True)
            ends = pa.py_buffer((np.r_[first, len(keys)] * 8).astype(np.int32))
            packed = [pa.Array.from_buffers(pa.binary(), len(given), [None, ends, pa.py_buffer(column[order])]) for column in (keys, owners)]
            yield pa.RecordBatch.from_arrays([pa.array(given), *packed], names=["part", "keys", "prints"])

    return run


def _shared_keys(part: pa.Table) -> pa.Table:
    """(key, print) of those keys of one part that have more than one print."""
    keys, prints = (np.concatenate([bytes_of(chunk)[0] for chunk in part.column(i).chunks]).view(np.int64) for i in (1, 2))
    order = np.argsort(keys)
    keys, prints = keys[order], prints[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    several = np.repeat(np.minimum.reduceat(prints, new) != np.maximum.reduceat(prints, new), np.diff(np.r_[new, len(keys)]))
    return pa.table({"key": keys[several], "print": prints[several]})


def _segments(strings: np.ndarray, common: np.ndarray):
    """Of rows (doc, print, keys, text): the bytes under the windows of each shared key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common_table(strings)
        for batch in batches:
            for low, high in blocks(batch.column(3)):
                part = batch.slice(low, high - low)
                data, texts = bytes_of(part.column(3))
                keys, start, windows, text = window_runs(data, texts, table)
                wanted = _among(keys, common)
                own = [np.sort(np.array(k or [], np.int64).view(np.uint64)) for k in part.column(2).to_pylist()]
                edges = np.searchsorted(text, np.arange(len(own) + 1))
                for i, known in enumerate(own):
                    at = slice(edges[i], edges[i + 1])
                    wanted[at] |= _among(keys[at], known)
                keys, start, windows, text = (x[wanted] for x in (keys, start, windows, text))
                raw = data.tobytes()
                pieces = [raw[a:b] for a, b in zip(start.tolist(), (start + windows + LEAST_BYTES - 1).tolist())]
                doc, prints = (part.column(i).to_numpy() for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[text]), pa.array(prints[text]), pa.array(start - texts[text]), pa.array(keys.view(np.int64)), pa.array(pieces, pa.binary())],
                    names=["doc", "print", "start", "key", "segment"],
                )

    return run


def suffix_order(data: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at `starts` by their first `LEAST_BYTES` bytes, equal ones by document; and where those bytes change."""
    eight = np.ndarray(max(0, len(data) - 7), ">u8", data.tobytes(), strides=(1,))  # the eight bytes at each position, as a number
    parts = [eight[starts + at].astype(np.uint64) for at in (*range(0, LEAST_BYTES - 8, 8), LEAST_BYTES - 8)]
    order = np.lexsort((docs, *reversed(parts)))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([np.diff(part[order]) != 0 for part in parts])
    return order, np.flatnonzero(new)


def earlier_factors(segments: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each segment, which of its windows a segment of an earlier document has too.

    Windows lie in suffix order. In a stretch where neighbours have 50 bytes in common, the nearest
    suffix of an earlier document, before or after, exists where the stretch's first document is earlier.
    """
    sizes = np.array([len(s) for s in segments])
    data = np.frombuffer(b"".join(segments), np.uint8)
    at = np.r_[0, np.cumsum(sizes)]
    owner = np.repeat(np.arange(len(segments)), sizes)
    whole = np.arange(len(data)) + LEAST_BYTES <= at[owner + 1]
    owned = docs[owner[whole]]
    order, stretch = suffix_order(data, np.flatnonzero(whole), owned)
    first = np.empty_like(owned)
    first[order] = np.repeat(owned[order][stretch], np.diff(np.r_[stretch, len(order)]))
    return np.split(first < owned, np.cumsum(sizes - LEAST_BYTES + 1)[:-1])


def _earlier(most: int, crowded: list[int]):
    """Of rows (key, segment, doc) in order of key: each segment's windows with an earlier match, as '01' text.

    The text is empty where the key has more than `most` bytes or is in `crowded`: its windows aren't compared here.
    """
    known = np.sort(np.array(crowded, np.int64))

    def compared(rows: pa.Table, keys: np.ndarray, large: np.ndarray) -> pa.RecordBatch:
        texts = np.where(large, "", None).astype(object)
        # A key with one segment has no differing neighbours: whoever repeats it repeats all of it.
        same = keys[1:] == keys[:-1]
        several = np.flatnonzero((np.r_[same, False] | np.r_[False, same]) & ~large)
        if len(several):
            part = rows.take(pa.array(several))
            for i, marks in zip(several.tolist(), earlier_factors(part.column(1).to_pylist(), part.column(2).to_numpy())):
                if marks.any():
                    texts[i] = (marks + np.uint8(48)).tobytes().decode()
        columns = [c.combine_chunks() for c in rows.columns]
        return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=["key", "segment", "first", "earlier"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, too_large = 0, None  # the last key, if it is known to have too many bytes

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            """Hands on all keys that are complete or too large, and holds the rest."""
            nonlocal held, size, too_large
            rows = pa.Table.from_batches(held)
            keys = rows.column(0).to_numpy()
            at = np.r_[0, np.cumsum(pc.binary_length(rows.column(1)).to_numpy().astype(np.int64))]
            new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[new[1:], len(keys)]
            large = (at[ends] - at[new] > most) | (keys[new] == too_large if too_large is not None else False) | _among(keys[new], known)
            too_large = keys[-1] if large[-1] else None
            groups = len(new) if last or large[-1] else len(new) - 1
            low = 0
            while low < groups:  # as many keys as fit, or one
                high = min(groups, max(low + 1, int(np.searchsorted(at[ends], at[new[low]] + most, side="right"))))
                here = slice(new[low], ends[high - 1])
                yield compared(rows.slice(here.start, here.stop - here.start), keys[here], np.repeat(large[low:high], (ends - new)[low:high]))
                low = high
            rest = rows.slice(ends[groups - 1] if groups else 0)
            held, size = rest.to_batches(), int(at[-1] - at[len(keys) - len(rest)])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += pc.sum(pc.binary_length(batch.column(1))).as_py()
                if size > most:
                    yield from flush(last=False)
        if held:
            yield from flush(last=True)

    return run


def _as_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (name, first, windows, at): the windows in the list `at` as '01' text."""
    for batch in batches:
        texts = []
        for windows, at in zip(*(batch.column(i).to_pylist() for i in (2, 3))):
            marks = np.full(windows, 48, np.uint8)
            marks[at] = 49
            texts.append(marks.tobytes().decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["name", "first", "earlier"])


def dealt_factors(crowd: DataFrame) -> DataFrame:
    """(name, first, earlier) of those rows (name, first, key, segment) with windows that an earlier document has too.

    Equal windows meet by hash, wherever their segments are, and each keeps its smallest document only.
    """
    count = F.octet_length("segment") - (LEAST_BYTES - 1)
    windows = crowd.select("name", "first", "key", "segment", count.alias("windows"), F.explode(F.sequence(F.lit(0), count - 1)).alias("at"))
    windows = windows.select("name", "first", "key", "windows", "at", F.xxhash64(F.expr(f"substring(segment, at + 1, {LEAST_BYTES})")).alias("window"))
    lowest = windows.groupBy("key", "window").agg(F.min("first").alias("lowest"), F.max("first").alias("highest")).where("lowest < highest")
    found = windows.join(lowest.drop("highest"), ["key", "window"]).where("first > lowest")
    return found.groupBy("name", "first", "windows").agg(F.collect_list("at").alias("at")).mapInArrow(light(_as_marks), "name long, first long, earlier string")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (..., text, whole, spans): the text's bytes without the spans, and how many and what went."""
    for batch in batches:
        for low, high in blocks(batch.column(batch.num_columns - 3)):
            *kept, texts, whole, spans = batch.slice(low, high - low).columns
            data, at = bytes_of(texts)
            owner = np.repeat(at[:-1], spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            starts, ends = (owner + pc.struct_field(spans.flatten(), [i]).to_numpy(zero_copy_only=False) for i in (0, 1))
            all_of_it = np.flatnonzero(whole.fill_null(False).to_numpy(zero_copy_only=False))
            steps = np.zeros(len(data) + 1, np.int32)
            np.add.at(steps, np.r_[starts, at[all_of_it]], 1)
            np.subtract.at(steps, np.r_[ends, at[all_of_it + 1]], 1)
            gone = np.cumsum(steps[:-1], dtype=np.int32) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[at[:-1][at[:-1] < len(data)]] = gone[at[:-1][at[:-1] < len(data)]]  # no span runs from one text into the next
            removed = np.searchsorted(np.flatnonzero(gone), at)
            n_spans = np.diff(np.searchsorted(np.flatnonzero(begins), at))
            edges = pa.py_buffer((at - removed).astype(np.int32))
            rest = pa.Array.from_buffers(pa.binary(), len(texts), [None, edges, pa.py_buffer(data[~gone])])
            found = [pa.array(np.diff(at)), pa.array(np.diff(removed)), pa.array(n_spans), rest]
            yield pa.RecordBatch.from_arrays([*kept, *found], names=[*batch.schema.names[: len(kept)], "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns `keep` (the id by default) of each row, with n_bytes, n_removed, n_spans and the `kept` bytes.

    A null text is empty. A row with a null id keeps its text, and no other row loses any to it.
    Rows with the same id don't take anything from each other. A cut may fall inside a character,
    so `kept` is binary. The columns n_bytes, n_removed, n_spans and kept can't be kept from `docs`.
    """
    keep = [id_col] if keep is None else keep
    texts = docs.select(F.col(quoted(id_col)).alias("doc"), F.col(quoted(text_col)).alias("text"))
    texts = texts.where(f"doc is not null and octet_length(text) >= {LEAST_BYTES}").withColumn("print", F.xxhash64("text"))
    signs = stored(texts.select("doc", "print").distinct(), "text-prints")
    firsts = signs.groupBy("print").agg(F.min("doc").alias("doc"))

    count, size = texts.agg(F.count("text"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    share = min(1.0, SAMPLE / max(count, 1))
    sample = texts.sample(share, seed=1)
    strings = common_strings(sample)
    common, crowded = common_keys(sample, share, strings)
    keys = texts.select("print", "text").mapInArrow(light(_dealt_keys(strings, common, size // PART_BYTES + 1)), "part int, keys binary, prints binary")
    shared = keys.groupBy("part").applyInArrow(_shared_keys, "key long, print long").groupBy("print").agg(F.collect_set("key").alias("keys"))
    shared = stored(shared, "shared-keys")
    release_shuffles(docs.sparkSession)
    wanted = firsts.join(shared, "print", "left")
    told = texts.join(wanted, ["doc", "print"]).select("doc", "print", "keys", "text")
    segments = told.mapInArrow(light(_segments(strings, common)), "doc long, print long, start long, key long, segment binary")
    segments = stored(segments, "segments")
    discard(shared)
    release_shuffles(docs.sparkSession)

    distinct = segments.groupBy("key", "segment").agg(F.min("doc").alias("doc"))
    spread = [F.when(F.col("key").isin(crowded), F.xxhash64("segment"))] if crowded else []
    factors = distinct.repartition("key", *spread).sortWithinPartitions("key").mapInArrow(light(_earlier(SORTED_BYTES, crowded)), "key long, segment binary, first long, earlier string")
    name = F.xxhash64("key", "segment").alias("name")
    left = [F.when(F.col("earlier") == "", F.col(c)).alias(c) for c in ("key", "segment")]
    factors = compared = stored(factors.select(name, "first", "earlier", *left), "factors")
    dealt = []
    release_shuffles(docs.sparkSession)
    crowd = factors.where("earlier = ''").select("name", "first", "key", "segment")
    factors = factors.select("name", "first", F.expr("nullif(earlier, '')").alias("earlier"))
    if not crowd.isEmpty():
        dealt = [stored(dealt_factors(crowd), "dealt-factors")]
        factors = factors.unionAll(*dealt)
        release_shuffles(docs.sparkSession)
    places = segments.select("doc", "print", "start", F.octet_length("segment").alias("size"), name).join(factors, "name")
    places = places.where("doc > first or earlier is not null")
    # Where the document is the segment's first, only the marked windows have an earlier match.
    marked = F.when(F.col("doc") > F.col("first"), F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))).otherwise(
        F.expr(
            f"transform(filter(sequence(1, length(earlier)), i -> substr(earlier, i, 1) = '1'),"
            f" i -> named_struct('start', start + i - 1, 'end', start + i - 1 + {LEAST_BYTES}))"
        )
    )
    spans = places.select("doc", "print", F.explode(marked).alias("span")).groupBy("doc", "print").agg(F.collect_set("span").alias("spans"))
    copies = signs.join(firsts.withColumnRenamed("doc", "first"), "print").select("doc", "print", (F.col("doc") > F.col("first")).alias("whole"))
    gone = stored(copies.join(spans, ["doc", "print"], "left").where("whole or spans is not null"), "removals")
    discard(signs, segments, compared, *dealt)
    release_shuffles(docs.sparkSession)

    names = [free_name([*keep, "found_print"], n) for n in ("gone_doc", "gone_print")]
    gone = gone.toDF(*names, "whole", "spans")
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    rows = docs.join(gone, (F.col(quoted(id_col)) == gone[names[0]]) & (F.xxhash64(F.col(quoted(text_col))) == gone[names[1]]), "left")
    rows = rows.select(*(docs[quoted(c)] for c in keep), text.alias(free_name(keep, "whole_text")), gone["whole"], gone["spans"])
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in docs.select(*map(quoted, keep)).schema)
    return rows.mapInArrow(light(_remove), f"{schema}, n_bytes long, n_removed long, n_spans long, kept binary")


def text_without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with all columns, each text without what an earlier document has.

    Rows that lose everything go. Where a cut fell inside a character, the rest of it goes too.
    """
    clash = {name: free_name([*docs.columns, "kept"], f"{name}_of_row") for name in docs.columns if name.lower() in ("n_bytes", "n_removed", "n_spans", "kept")}
    found = without_repeats(docs.withColumnsRenamed(clash), clash.get(id_col, id_col), clash.get(text_col, text_col), [clash.get(c, c) for c in docs.columns])
    rest = F.when(F.col("n_removed") == 0, F.col(quoted(clash.get(text_col, text_col)))).otherwise(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    left = found.where("n_removed = 0 or n_removed < n_bytes").select(
        *((rest if c == text_col else F.col(quoted(clash.get(c, c)))).alias(c) for c in docs.columns)
    )
    return left


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, with a digest of the bytes that stay."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
