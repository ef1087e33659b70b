"""Artifacts of a profile run as CSV, for people and tools without Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.plans.profiles import Artifacts
from eventlens.session import checkpointed

#: Artifact and the name of its CSV.
CSV_NAMES = {
    "01_raw_events": "01_dataset_bruto.csv",
    "02_missing": "02_missing_values.csv",
    "03_duplicates": "03_duplicidades.csv",
    "04_gap_statistics": "04_estatisticas_intervalos_temporais.csv",
    "05_long_gaps": "05_gaps_longos.csv",
    "06_outliers": "06_outliers_iqr.csv",
    "07_inconsistencies": "07_inconsistencias_logicas.csv",
    "08_treated_events": "08_dataset_eventos_tratado.csv",
    "09_daily_series": "09_serie_temporal_diaria_tratada.csv",
    "10_descriptive_statistics": "10_estatisticas_descritivas.csv",
    "11_correlations": "11_correlacoes.csv",
    "12_anomalous_days": "12_dias_anomalos.csv",
    "13_decomposition": "13_decomposicao_serie.csv",
    "14_top_days": "14_top_dias_atividade.csv",
    "15_summary": "15_resumo_final.csv",
}
#: Artifacts that grow with the events are written in parts, the others as one file.
IN_PARTS = {"01_raw_events", "05_long_gaps", "08_treated_events"}
#: A missing value is written as nothing, an empty text as "", quotes are doubled.
_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Tables are compared in so many parts.
_PARTS = 4096
#: Stands for "" while reading, where Spark would take it for a missing value.
_EMPTY = "\ue000"


def write_csv(df: DataFrame, path: str, one_file: bool = False) -> None:
    """Write ``df`` as the CSV folder ``path``, replacing an earlier one."""
    out = df.coalesce(1) if one_file else df
    out.write.mode("overwrite").options(**_FORMAT, emptyValue='""').csv(path)


def read_csv(like: DataFrame, path: str) -> DataFrame:
    """Read what ``write_csv`` wrote, with the columns of ``like``."""
    found = like.sparkSession.read.schema(like.schema).options(**_FORMAT, emptyValue=_EMPTY, multiLine=True, mode="FAILFAST").csv(path)
    texts = {f.name for f in like.schema.fields if isinstance(f.dataType, T.StringType)}
    return found.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in found.columns])


Stage = Callable[[DataFrame], DataFrame]


def _identity(df: DataFrame) -> DataFrame:
    return df


def _hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit fingerprints of a row."""
    # Hashes pass over nulls, so these are marked.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)]


def totals(columns: list[str]) -> list[Column]:
    """Aggregates that two tables share when they hold the same rows: their number and
    the sums of their fingerprints."""
    sums = [F.sum(h.cast("decimal(20,0)")).alias(f"sum_{i}") for i, h in enumerate(_hashes(columns))]
    return [F.count(F.lit(1)).alias("rows"), *sums]


def compare_rows(a: DataFrame, b: DataFrame, stage: Stage = _identity, known: dict[str, object] | None = None) -> DataFrame:
    """One row: ``rows`` of ``b``, and ``differing_rows`` that only one of the two
    holds, counted with repeats.

    Rows fall into parts by a fingerprint.  Where both tables have as many rows and
    the same sums of 128-bit fingerprints, a part is the same in both; only the rows
    of other parts are moved and compared value by value, so equal tables of any size
    shuffle next to nothing.  ``stage`` stores the sums, one row per part: the row count
    and the search for unlike parts both need them, and each would read both tables.

    ``known`` holds the ``totals`` of ``a`` where a pass over it has taken them.  Only ``b``
    is read then, unless its totals are others."""
    if known is not None and b.agg(*totals(a.columns)).first().asDict() == known:
        return b.sparkSession.createDataFrame([(known["rows"], 0)], "rows bigint, differing_rows bigint")
    both = a.withColumn("_side", F.lit(-1)).unionByName(b.withColumn("_side", F.lit(1)))
    first, second = _hashes(a.columns)
    both = both.withColumn("_h", first).withColumn("_part", F.pmod("_h", F.lit(_PARTS)))
    hashes = [F.col("_h"), second]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = {f"_s{i}": F.sum(F.col("_side") * half) for i, half in enumerate([F.lit(1), *halves])}
    parts = stage(both.groupBy("_part").agg(F.count_if(F.col("_side") == 1).alias("rows"), *[s.alias(c) for c, s in sums.items()]))
    unlike = parts.where(" or ".join(f"{c} <> 0" for c in sums)).select("_part")
    counts = both.join(F.broadcast(unlike), "_part").groupBy(*a.columns).agg(F.abs(F.sum("_side")).alias("_more"))
    zero = F.lit(0).cast("bigint")
    differing = counts.agg(F.coalesce(F.sum("_more"), zero).alias("differing_rows"))
    return parts.agg(F.coalesce(F.sum("rows"), zero).alias("rows")).crossJoin(differing)


def export_artifacts(art: Artifacts, out_root: str) -> DataFrame:
    """Write every artifact as CSV under ``out_root`` and read it back: one row per
    file with its rows and how many differ from the artifact's.  Writing takes the
    artifact's totals along, so it is read once.  Each comparison runs by itself, so the
    driver never plans all fifteen at once."""
    results = []
    for name, file_name in CSV_NAMES.items():
        artifact, path = art.read(name), f"{out_root}/{file_name}"
        written = Observation()
        write_csv(artifact.observe(written, *totals(artifact.columns)), path, one_file=name not in IN_PARTS)
        results.append((file_name, *compare_rows(artifact, read_csv(artifact, path), checkpointed, written.get).first()))
    return art.spark.createDataFrame(results, "file_name string, rows bigint, differing_rows bigint")
