"""Small input tables built by the tests.  Every value here is made up."""

from __future__ import annotations

import datetime as dt

from eventlens.schema import QUAKE_FEED

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ms(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds() * 1000)


def feature(
    fid,
    fetch_id=1,
    pos=0,
    fetched_at=None,
    time=None,
    mag=3.0,
    coords=(10.0, 20.0, 5.0),
    place="10 km N of Testville, Test Region",
    felt=None,
    tsunami=0,
    sig=100,
    status="reviewed",
    updated=None,
    ids=None,
    mag_type="ml",
):
    """One delivered feature as a quake_feed row (a tuple in schema order)."""
    fetched_at = fetched_at or BASE + dt.timedelta(days=400)
    props = (
        ms(time) if time is not None else None,
        updated if updated is not None else (ms(time) if time is not None else 0),
        place,
        mag,
        mag_type,
        felt,
        tsunami,
        sig,
        status,
        ids if ids is not None else (f",{fid}," if fid is not None else None),
        "tt",
        "tremor",
    )
    geometry = None if coords is None else ("Point", list(coords))
    return (fid, fetch_id, pos, fetched_at, props, geometry)


def feed(spark, rows):
    return spark.createDataFrame(rows, QUAKE_FEED)


def write_tables(spark, folder, **tables):
    """Write DataFrames as ``<folder>/<name>.parquet`` table folders."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
