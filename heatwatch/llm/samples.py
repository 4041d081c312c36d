"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that is kept from learning, by a checksum of its id. Null ids do."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(True))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, leave_out: Column | None = None, per_class: int | None = None
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most `rows` labelled documents, chosen by a hash of doc_id.

    The choice happens on the small table of labels; only the chosen documents' texts reach the
    driver. `per_class` bounds each class by itself. Rows without a label or text are passed over.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if leave_out is not None:
        known = known.where(~leave_out)
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    if per_class:
        chosen = known.where("label = 0").orderBy(order).limit(per_class).unionAll(known.where("label = 1").orderBy(order).limit(per_class))
    else:
        chosen = known.orderBy(order).limit(rows)
    # At most `rows` ids and labels: small whatever the input.
    picked = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    found = sorted((hash(r.text) if r.doc_id is None else r.doc_id, r.text, r.label) for r in picked.toLocalIterator())
    return [text for _, text, _ in found], np.array([y for *_, y in found], dtype=np.int64)
