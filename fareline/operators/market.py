"""Company market share: Uber and Lyft around the January 2017 strike, and
monthly FHV shares by company category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.labels import percent_label
from fareline.operators.dims import broadcast_if_small

# Eras around the January 2017 strike: (label, first day, last day), both inclusive.
STRIKE_ERAS = [
    ("2016", "2016-01-01", "2016-12-31"),
    ("pre_strike", "2017-01-01", "2017-01-28"),
    ("post_strike", "2017-01-29", "2017-02-04"),
    ("rest_of_2017", "2017-02-05", "2017-12-31"),
]
SHARE_START, SHARE_END = "2016-01-01", "2018-01-01"


def era_of(date: Column, eras=STRIKE_ERAS) -> Column:
    expr = None
    for label, first, last in eras:
        cond = date.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def uber_vs_lyft(dwl: DataFrame, eras=STRIKE_ERAS, start: str = SHARE_START,
                 end: str = SHARE_END) -> DataFrame:
    """Uber and Lyft trips and shares per era and pickup zone.

    Two aggregation levels: first per (era, zone, date), which also yields the
    distinct-day count as a plain row count, then per (era, zone).  Both are
    partial aggregations, so no exact distinct-count expansion is needed.
    A company without rows has NULL trips and share, not 0.
    """
    c = F.col
    rows = (dwl.filter(c("car_type").isin("uber", "lyft")
                       & (c("date") >= F.lit(start).cast("date"))
                       & (c("date") < F.lit(end).cast("date")))
            .withColumn("era", era_of(c("date"), eras)))
    per_day = (rows.groupBy("era", "pickup_location_id", "date")
               .agg(F.sum(F.when(c("car_type") == "uber", c("trips"))).alias("u"),
                    F.sum(F.when(c("car_type") == "lyft", c("trips"))).alias("l"),
                    F.sum("trips").alias("t")))
    per_era = (per_day.groupBy("era", "pickup_location_id")
               .agg(F.sum("u").alias("uber_trips"), F.sum("l").alias("lyft_trips"),
                    F.sum("t").alias("total_trips"), F.count(F.lit(1)).alias("days")))
    return per_era.select(
        "era", "pickup_location_id",
        F.try_divide(c("uber_trips"), c("total_trips")).cast("double").alias("uber_share"),
        F.try_divide(c("lyft_trips"), c("total_trips")).cast("double").alias("lyft_share"),
        "uber_trips", "lyft_trips", "total_trips", "days")


CARTO_ERAS = [("pre_strike", "pre_strike_lyft_share"),
              ("post_strike", "post_strike_lyft_share"),
              ("rest_of_2017", "rest_of_2017_lyft_share"),
              ("2016", "lyft_share_2016")]


def uber_vs_lyft_carto_data(shares: DataFrame, zones: DataFrame,
                            min_trips: int = 250) -> DataFrame:
    """Per zone: Lyft's share in each era, its change across the strike week,
    and percent labels computed from exact trip counts; in export order."""
    c = F.col

    def era_val(era: str, col: str) -> Column:
        return F.max(F.when(c("era") == era, c(col)))

    aggs = []
    for era, name in CARTO_ERAS:
        aggs += [era_val(era, "lyft_share").alias(name),
                 era_val(era, "lyft_trips").alias(f"{name}_l"),
                 era_val(era, "total_trips").alias(f"{name}_t")]
    wide = (shares.filter(c("pickup_location_id").isNotNull())
            .groupBy(c("pickup_location_id").alias("locationid")).agg(*aggs)
            .filter(c("pre_strike_lyft_share_t") > min_trips))
    z = broadcast_if_small(zones.select("locationid", "zone", "borough"))
    joined = wide.join(z, "locationid", "inner")

    pre, post = c("pre_strike_lyft_share"), c("post_strike_lyft_share")
    lpre, tpre = c("pre_strike_lyft_share_l"), c("pre_strike_lyft_share_t")
    lpost, tpost = c("post_strike_lyft_share_l"), c("post_strike_lyft_share_t")
    change = F.when(pre.isNull() & post.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(post, F.lit(0.0)) - F.coalesce(pre, F.lit(0.0)))
    both = pre.isNotNull() & post.isNotNull()
    wide_dec = "decimal(38,0)"
    change_n = (F.when(both, lpost.cast(wide_dec) * tpre - lpre.cast(wide_dec) * tpost)
                .when(post.isNotNull(), lpost).when(pre.isNotNull(), -lpre))
    change_d = (F.when(both, tpost.cast(wide_dec) * tpre)
                .when(post.isNotNull(), tpost).when(pre.isNotNull(), tpre))
    share_cols = [name for _, name in CARTO_ERAS]
    out = joined.select(
        "locationid", "zone", "borough", change.alias("lyft_share_change"),
        *share_cols,
        percent_label(change_n, change_d).alias("lyft_share_change_pct"),
        *[F.when(c(name).isNotNull(), percent_label(c(f"{name}_l"), c(f"{name}_t")))
          .alias(f"{name}_pct") for name in share_cols])
    return out.orderBy(F.desc_nulls_first("lyft_share_change"), F.asc("locationid"))


def fhv_company_share_monthly(fhv_with_base: DataFrame) -> DataFrame:
    """FHV trips per pickup month and company category, with the month's share."""
    per = (fhv_with_base.groupBy(F.trunc("pickup_datetime", "month").alias("month"),
                                 "dba_category")
           .agg(F.count(F.lit(1)).alias("trips")))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return per.withColumn("share", (F.col("trips") / month_total).cast("double"))


def jfk_hourly_pickups_fhv(fhv_with_base: DataFrame, zone: int = 132) -> DataFrame:
    """Hourly FHV pickups at one zone by company category of the base."""
    return (fhv_with_base.filter(F.col("pickup_location_id") == zone)
            .groupBy("dba_category",
                     F.date_trunc("hour", "pickup_datetime").alias("pickup_hour"),
                     "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips")))
