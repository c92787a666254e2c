"""Held-out split and bounded samples of labelled rows, for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training: one third of all ids. A null id is not held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 3 == 1, F.lit(False))


def drawn(share: Column, key: str = "doc_id") -> Column:
    """Whether a row falls into a sample of the given share. That depends on its key alone, not on how files are laid out."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share * F.lit(1 << 30)


def bounded_sample(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """About ``max_rows`` rows, drawn by ``key``, or all rows if there are no more than that."""
    total = rows.count()
    return rows if total <= max_rows else rows.where(drawn(F.lit(max_rows / total), key))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Texts of about ``max_rows`` labelled documents outside the held-out third.

    The result has ``text`` and the label ``columns``.  Labels without a value,
    and labels of no document, are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", *columns).dropna()
    # The sample holds ids and labels only and has a fixed size, so it is safe to broadcast.
    chosen = F.broadcast(bounded_sample(known, max_rows))
    return docs.select("doc_id", "text").join(chosen, "doc_id").drop("doc_id")
