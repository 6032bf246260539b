"""Analyst dashboard jobs over the stored daily rollup.

``rollup`` names the one that the feed imports keep; without it, each job reads the one
built from the raw tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import dashboard
from fareline.plans import oracle_sql as q
from fareline.plans.common import zones
from fareline.plans.rollup_store import daily_rollup

# Default chart range: the analyst view's January, end date excluded.
DEFAULT_START, DEFAULT_END = "2017-01-01", "2017-01-31"


def daily_trend(spark: SparkSession, root: str, start: str | None = None,
                end: str | None = None, rollup: str | None = None) -> DataFrame:
    """Trips per cab type and date; unbounded unless a range is given."""
    return dashboard.daily_trend(daily_rollup(spark, root, rollup), start, end)


DAILY_TREND_SQL = q.with_canonical(f""", d AS ({q.DAILY_PICKUPS})
SELECT cab_type, date, SUM(trips)::BIGINT AS trips FROM d GROUP BY ALL""")


def daily_by_location(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, rollup: str | None = None) -> DataFrame:
    """Trips per cab type, date and zone in ``[start, end)``."""
    return dashboard.daily_by_location(daily_rollup(spark, root, rollup), start, end)


def _range(start: str, end: str) -> str:
    return f"date >= DATE '{start}' AND date < DATE '{end}'"


DAILY_BY_LOCATION_SQL = q.with_canonical(f""", d AS ({q.DAILY_PICKUPS})
SELECT cab_type, date, pickup_location_id, SUM(trips)::BIGINT AS trips FROM d
WHERE {_range(DEFAULT_START, DEFAULT_END)} GROUP BY ALL""")


def borough_totals(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, rollup: str | None = None) -> DataFrame:
    """Zero-filled trips by dashboard cab type and borough for a date range."""
    return dashboard.borough_totals(dashboard.daily_by_location(daily_rollup(spark, root, rollup), start, end),
                                    zones(spark, root))


_LABELS = "(VALUES ('yellow', 'Yellow'), ('green', 'Green'), ('fhv', 'FHV')) AS l(cab_type, label)"
_BOROUGH_SUMS = ",\n  ".join(
    f"coalesce(SUM(CASE WHEN z.borough = '{b}' THEN d.trips END), 0)::BIGINT AS {c}"
    for b, c in zip(dashboard.BOROUGHS, dashboard.BOROUGH_COLUMNS))

BOROUGH_TOTALS_BODY = f""", d AS (
  SELECT cab_type, date, pickup_location_id, SUM(trips) AS trips FROM ({q.DAILY_PICKUPS})
  WHERE {_range(DEFAULT_START, DEFAULT_END)} GROUP BY ALL),
bt AS (SELECT l.cab_type, l.label, {_BOROUGH_SUMS}
  FROM {_LABELS}
  LEFT JOIN d ON d.cab_type = l.cab_type
  LEFT JOIN taxi_zones z ON z.locationid = d.pickup_location_id
  GROUP BY l.cab_type, l.label)"""

BOROUGH_TOTALS_SQL = q.with_canonical(BOROUGH_TOTALS_BODY + "\nSELECT * FROM bt")


def trend_series(spark: SparkSession, root: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END, rollup: str | None = None) -> DataFrame:
    """Per dashboard cab type, the daily trend as ordered (epoch ms, trips) pairs."""
    return dashboard.trend_series(dashboard.daily_trend(daily_rollup(spark, root, rollup), start, end))


TREND_SERIES_BODY = f""", t AS (
  SELECT cab_type, date, SUM(trips) AS trips FROM ({q.DAILY_PICKUPS})
  WHERE {_range(DEFAULT_START, DEFAULT_END)} GROUP BY ALL),
ts AS (SELECT l.cab_type, l.label,
  coalesce(list({{'epoch_ms': epoch_ms(CAST(t.date AS TIMESTAMP)), 'trips': t.trips::BIGINT}}
                ORDER BY t.date) FILTER (WHERE t.date IS NOT NULL), []) AS series
  FROM {_LABELS} LEFT JOIN t ON t.cab_type = l.cab_type GROUP BY l.cab_type, l.label)"""

TREND_SERIES_SQL = q.with_canonical(TREND_SERIES_BODY + "\nSELECT * FROM ts")


def analyst_dashboard_view(spark: SparkSession, root: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END, rollup: str | None = None) -> DataFrame:
    """Everything the analyst view shows for a date range, one row per cab type.

    The daily rollup is computed once and feeds both the trend and the borough
    totals.
    """
    d = daily_rollup(spark, root, rollup)
    series = dashboard.trend_series(dashboard.daily_trend(d, start, end))
    totals = dashboard.borough_totals(dashboard.daily_by_location(d, start, end),
                                      zones(spark, root))
    return dashboard.analyst_view(series, totals)


ANALYST_DASHBOARD_VIEW_SQL = q.with_canonical(
    BOROUGH_TOTALS_BODY + TREND_SERIES_BODY + """
SELECT ts.cab_type, ts.label, ts.series, bt.ewr, bt.queens, bt.bronx, bt.manhattan,
  bt.staten_island, bt.brooklyn
FROM ts JOIN bt ON ts.cab_type = bt.cab_type""")
