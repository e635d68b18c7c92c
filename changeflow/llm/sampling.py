"""Bounded samples of labelled rows, for fitting models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from training: CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, max_labels: int = 256) -> list:
    """About ``per_label`` rows of each label, the same on every run, at most twice as many in all.

    The rarest labels beyond ``max_labels`` are left out. ``rows`` should hold
    the columns to learn from alone; rows are chosen by a hash of them.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), label).limit(max_labels)
    chosen = (
        rows.withColumn("_h", F.xxhash64(*rows.columns))
        .join(F.broadcast(counts), label)
        .where(F.pmod("_h", F.lit(1 << 40)) < F.lit(float(1 << 40)) * per_label / F.col("_n"))
    )
    return chosen.orderBy("_h").limit(2 * per_label * max_labels).drop("_h", "_n").collect()
