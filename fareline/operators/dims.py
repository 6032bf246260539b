"""Small dimension tables and the size check that guards broadcasting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side.

    Zone and base registries are a few hundred rows, but they are inputs, not
    constants: a registry that grows past ``max_rows`` is joined by a shuffle
    (sort-merge, with AQE's skew handling) instead of being copied to every
    executor.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


# Chart slots of the six boroughs, in chart order; each maps to a column name.
BOROUGHS = ["EWR", "Queens", "Bronx", "Manhattan", "Staten Island", "Brooklyn"]
BOROUGH_COLUMNS = ["ewr", "queens", "bronx", "manhattan", "staten_island", "brooklyn"]

# Cab types shown on the dashboards and their chart labels.
CAB_LABELS = [("yellow", "Yellow"), ("green", "Green"), ("fhv", "FHV")]

# The two city airport zones (JFK, LaGuardia); Newark (EWR) is excluded.
AIRPORT_ZONES = [132, 138]

# Boroughs outside Manhattan whose demand is compared without the airports.
OUTER_BOROUGHS = ["Bronx", "Brooklyn", "Queens", "Staten Island"]


def cab_labels(spark) -> DataFrame:
    """The three dashboard cab types with their labels (a fixed 3-row list)."""
    return spark.createDataFrame(CAB_LABELS, "cab_type string, label string")
