"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINE = 1 << 30


def per_label(rows: DataFrame, label_col: str, id_col: str, size: int) -> DataFrame:
    """All rows of labels with up to ``size`` rows and about ``size`` of any
    other label, chosen by a hash of the id, so reruns agree.  Rows without a
    label are left out.  The labels must be few: their counts are collected.
    """
    rows = rows.where(F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    share = F.lit(0)
    for label, count in counts.items():
        share = F.when(F.col(label_col) == F.lit(label), int(_FINE * min(1.0, size / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(_FINE)) < share)
