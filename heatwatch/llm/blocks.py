"""Text columns as Arrow arrays, handled inside Spark tasks in blocks of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once; a longer text forms a block of its own and is never cut.
BLOCK_BYTES = 1 << 20

#: Bytes of a batch of rows on its way to Python; Spark's own bound is several times as high.
BATCH_BYTES = 8 << 20

#: What this process keeps from one task to the next, and what of it the present task has used.
KEPT: dict[type, tuple[int, object]] = {}
USED: set[type] = set()

#: Makes the worker of a task; the worker turns a block of texts into one Arrow array per field.
Worker = Callable[[pa.Array], Sequence[pa.Array]]


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts of an Arrow string or binary array, one more than there are texts."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    raw = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    return raw[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text starts in them."""
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = offsets_of(texts)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `most` bytes each, or a single longer text."""
    if not len(texts) or texts.buffers()[1] is None:
        return
    at = offsets_of(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
        yield low, min(high, len(texts))
        low = high


def give_back() -> None:
    """Free what the present task had no use for, and hand free memory to the system."""
    for use in KEPT.keys() - USED:
        del KEPT[use]
    USED.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def light(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`run` for mapInArrow; afterwards the worker, which later tasks use again, gives free memory back.

    Else each keeps what the largest of its tasks needed, beside the workers of other operators. What
    earlier tasks left for others of their kind goes too, if this task had no use for it.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()  # a function of this module, as Spark sends copies of what `whole` itself refers to

    return whole


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send rows to Python in batches of at most `BATCH_BYTES`, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def free_name(taken: Sequence[str], wish: str) -> str:
    """`wish`, lengthened until no column has that name (Spark compares names without case)."""
    names = {name.lower() for name in taken}
    while wish.lower() in names:
        wish += "_"
    return wish


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_results(
    docs: DataFrame, text_col: str, start: Callable[[], Worker], fields: T.StructType, keep: Sequence[str]
) -> tuple[DataFrame, str]:
    """Columns `keep` of each row and a struct of `fields` computed from its text; the struct's name.

    `start` runs once per task. A null text counts as an empty one.
    """
    into = free_name(keep, "found")
    # A text that is kept goes to Python once.
    at = keep.index(text_col) if text_col in keep and isinstance(docs.schema[text_col].dataType, T.StringType) else len(keep)
    schema = T.StructType([docs.schema[name] for name in keep] + [T.StructField(into, fields)])
    names = [*keep, into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(at) if at == len(keep) else batch.column(at).fill_null("")
            for low, high in blocks(texts):
                found = pa.StructArray.from_arrays(work(texts.slice(low, high - low)), names=fields.names)
                kept = [batch.column(i).slice(low, high - low) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, found], names=names)

    columns = [F.col(quoted(name)) for name in keep]
    if at == len(keep):
        columns.append(F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit("")).alias(free_name(keep, "whole_text")))
    bound_batches(docs.sparkSession)
    return docs.select(*columns).mapInArrow(light(run), schema), into


def per_document(
    docs: DataFrame, text_col: str, start: Callable[[], Worker], fields: T.StructType, keep: Sequence[str]
) -> DataFrame:
    """As `text_results`, with the fields as columns of their own after the columns `keep`."""
    found, into = text_results(docs, text_col, start, fields, keep)
    return found.select(*(F.col(quoted(name)) for name in keep), f"{into}.*")
