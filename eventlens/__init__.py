"""Spark analytics for catalogues of timestamped, geolocated events.

The library audits a raw event feed (missing values, duplicates, gaps, outliers,
rule violations), applies an ordered treatment, rolls events up to a gap-free
daily series and explores it (statistics, correlation, seasonality, anomalies,
additive decomposition), and serves the filtered views a dashboard shows.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame API, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.  Jobs that must write tables live in ``eventlens.plans``
and ``eventlens.streaming``; ``eventlens.jobs`` runs each named job over a
folder of Parquet tables.
"""

__all__ = ["jobs"]
