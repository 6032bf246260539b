"""Exploration: whole-table profiles, previews, SQL over a CSV file and the
storage listing report."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

QUARTILES = [0.25, 0.5, 0.75]
PROFILE_SCHEMA = ("column_name string, data_type string, rows bigint, non_null bigint, "
                  "mean double, stddev double, min double, p25 double, p50 double, "
                  "p75 double, max double")


def profile(df: DataFrame, approx: bool = False, accuracy: int = 10000,
            max_collect: int = 100_000) -> DataFrame:
    """One row per column, in table order.

    One aggregation pass gives counts, mean, sample standard deviation, min
    and max of every column.  Quartiles interpolate linearly between the two
    neighbouring ranks of ``q * (n - 1)``; exact ones come from
    :func:`exact_ranks` (a few more passes, nothing held per distinct value),
    approximate ones from the mergeable sketch of ``percentile_approx`` (rank
    error about 1/accuracy of the rows) in the same first pass.
    """
    numeric = [isinstance(f.dataType, NumericType) for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if numeric[i]:
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"_mean{i}"), F.stddev_samp(d).alias(f"_sd{i}"),
                     F.min(d).alias(f"_min{i}"), F.max(d).alias(f"_max{i}")]
            if approx:
                aggs.append(F.percentile_approx(d, QUARTILES, accuracy).alias(f"_q{i}"))
    stats = df.agg(*aggs).first()
    spark = df.sparkSession
    if not approx:
        targets = {}
        for i, field in enumerate(df.schema.fields):
            n = stats[f"_nn{i}"]
            if numeric[i] and n:
                for q in QUARTILES:
                    p = q * (n - 1)
                    for k in {int(p // 1), int(-(-p // 1))}:
                        targets[(i, k)] = (field.name, stats[f"_min{i}"], stats[f"_max{i}"], n)
        found = exact_ranks(df, targets, accuracy, max_collect)
    rows = []
    for i, field in enumerate(df.schema.fields):
        n = stats[f"_nn{i}"]
        qs = [None, None, None]
        if numeric[i] and n:
            if approx:
                qs = [float(v) for v in stats[f"_q{i}"]]
            else:
                for j, q in enumerate(QUARTILES):
                    p = q * (n - 1)
                    lo, hi = found[(i, int(p // 1))], found[(i, int(-(-p // 1)))]
                    qs[j] = lo + (p - p // 1) * (hi - lo)
        num = (lambda name: stats[f"{name}{i}"]) if numeric[i] else (lambda name: None)
        rows.append((field.name, field.dataType.simpleString(), stats["_rows"], n,
                     num("_mean"), num("_sd"), num("_min"), *qs, num("_max")))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def exact_ranks(df: DataFrame, targets: dict, accuracy: int = 10000,
                max_collect: int = 100_000, max_passes: int = 64) -> dict:
    """Exact order statistics by distributed selection.

    ``targets`` maps an id ``(column index, rank)`` to ``(column, lo, hi, n)``:
    find the value of that 0-based rank among the column's non-NULL values,
    known to lie in ``[lo, hi]``.  Every pass is one aggregation over the
    table that, per open bracket, counts exactly the values below it, inside
    it and equal to either end, and either picks the target from the sorted
    values inside (once at most ``max_collect`` remain; only the picked value
    leaves the executors) or sketches them with
    ``percentile_approx`` on a grid of ranks.  A rank that falls on a tie at
    an end is answered at once; otherwise the next bracket is the grid
    interval around the target's relative rank, widened by the sketch's error
    bound, kept strictly inside the ends and verified by the next pass.
    Memory per bracket is one sketch or ``max_collect`` values, whatever the
    table size.
    """
    steps = 1000
    grid = [x / steps for x in range(steps + 1)]
    state = {t: {"col": v[0], "lo": float(v[1]), "hi": float(v[2]), "inside": int(v[3]),
                 "prev": None, "widen": 1} for t, v in targets.items()}
    found: dict = {}
    for _ in range(max_passes):
        open_ids = [t for t in state if t not in found]
        if not open_ids:
            break
        aggs, slot = [], {}
        for t in open_ids:
            st = state[t]
            key = (st["col"], st["lo"], st["hi"], st["inside"] <= max_collect)
            if key in slot:
                continue
            j = slot[key] = len(slot)
            v = F.col(f"`{st['col']}`").cast("double")
            inside = (v >= st["lo"]) & (v <= st["hi"])
            aggs += [F.count_if(v < st["lo"]).alias(f"b{j}"), F.count_if(inside).alias(f"n{j}"),
                     F.count_if(v == st["lo"]).alias(f"l{j}"), F.count_if(v == st["hi"]).alias(f"h{j}")]
            if st["inside"] <= max_collect:
                values = F.sort_array(F.collect_list(F.when(inside, v)))
                aggs.append(F.size(values).alias(f"c{j}"))
                for t2 in open_ids:
                    s2 = state[t2]
                    if (s2["col"], s2["lo"], s2["hi"], s2["inside"] <= max_collect) == key:
                        pos = F.lit(t2[1] + 1) - F.count_if(v < st["lo"])
                        aggs.append(F.when((pos >= 1) & (pos <= F.size(values)),
                                           F.element_at(values, pos.cast("int")))
                                    .alias(f"x{t2[0]}_{t2[1]}"))
            else:
                aggs.append(F.percentile_approx(F.when(inside, v), grid, accuracy).alias(f"g{j}"))
        res = df.agg(*aggs).first().asDict()
        for t in open_ids:
            st, k = state[t], t[1]
            j = slot[(st["col"], st["lo"], st["hi"], st["inside"] <= max_collect)]
            below, inside = res[f"b{j}"], res[f"n{j}"]
            if not (below <= k < below + inside):
                # the sketch missed its error bound: go back to the previous
                # verified bracket and narrow it with a wider margin
                st.update(st["prev"])
                st["widen"] *= 4
                continue
            if k < below + res[f"l{j}"]:
                found[t] = st["lo"]
                continue
            if k >= below + inside - res[f"h{j}"]:
                found[t] = st["hi"]
                continue
            if res.get(f"c{j}") == inside:
                found[t] = res[f"x{t[0]}_{t[1]}"]
                continue
            interior_lo = math.nextafter(st["lo"], math.inf)
            interior_hi = math.nextafter(st["hi"], -math.inf)
            st["prev"] = {"lo": st["lo"], "hi": st["hi"], "inside": inside}
            if inside <= max_collect or f"g{j}" not in res or st["widen"] > accuracy:
                st["lo"], st["hi"] = interior_lo, interior_hi
                st["inside"] = min(inside, max_collect)
                continue
            g = res[f"g{j}"]
            rel = (k - below) / max(inside - 1, 1)
            err = 2.0 * st["widen"] / accuracy
            lo_i = max(0, int((rel - err) * steps) - 1)
            hi_i = min(steps, int((rel + err) * steps) + 2)
            st["lo"] = max(float(g[lo_i]), interior_lo)
            st["hi"] = min(float(g[hi_i]), interior_hi)
            st["inside"] = inside
    missing = [t for t in state if t not in found]
    if missing:
        raise RuntimeError(f"exact rank selection did not converge for {missing}")
    return found


def preview(df: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows as stored, with no ordering."""
    return df.limit(rows)


def select_over_csv(spark: SparkSession, path: str, sql: str, view: str = "s3object",
                    out: str | None = None) -> DataFrame:
    """Run a projection, filter and limit in SQL over one headered CSV file.

    Columns take their names from the header and every value is text, so a
    comparison such as ``passenger_count > '0'`` compares strings.  With
    ``out`` the result is also written as JSON lines.
    """
    spark.read.option("header", True).csv(path).createOrReplaceTempView(view)
    result = spark.sql(sql)
    if out is not None:
        result.write.mode("overwrite").json(out)
    return result


# A sample request: some of a green feed file's airport trips (rate codes 2 and 3).
SAMPLE_SELECT = ("SELECT lpep_pickup_datetime, rate_code_id, total_amount FROM s3object "
                 "WHERE trim(rate_code_id) IN ('2', '3') LIMIT 50")


def pending_loads(listing: DataFrame) -> DataFrame:
    """Feed months whose raw files are new, or newer than the trips written from them.

    Raw files are named ``trip data/<feed>_tripdata_<month>*.csv``, written ones
    ``trips/cab_type=<feed>/source_month=<month>/*.parquet``; other objects are ignored.
    """
    feed, month = "(yellow|green|fhv)", r"([0-9]{4}-(?:0[1-9]|1[0-2]))"
    shapes = {"raw": rf"(?s)\Atrip data/{feed}_tripdata_{month}.*\.csv\z",
              "written": rf"(?s)\Atrips/cab_type={feed}/source_month={month}/.*\.parquet\z"}
    kind, names = F.lit(None).cast("string"), [F.lit(None).cast("string")] * 2
    for name, shape in shapes.items():
        hit = F.col("key").rlike(shape)
        kind = F.when(hit, name).otherwise(kind)
        names = [F.when(hit, F.regexp_extract("key", shape, i + 1)).otherwise(n) for i, n in enumerate(names)]
    found = listing.select(kind.alias("kind"), names[0].alias("feed"), names[1].alias("source_month"),
                           "size", "last_modified").filter(F.col("kind").isNotNull())
    is_raw = F.col("kind") == "raw"
    months = found.groupBy("feed", "source_month").agg(
        F.count_if(is_raw).alias("raw_files"),
        F.coalesce(F.sum(F.when(is_raw, F.col("size"))), F.lit(0)).alias("raw_bytes"),
        F.max(F.when(is_raw, F.col("last_modified"))).alias("newest_raw"),
        F.max(F.when(~is_raw, F.col("last_modified"))).alias("newest_written"),
        F.count_if(~is_raw).alias("_written"))
    reason = F.when(F.col("_written") == 0, "new").when(F.col("newest_raw") > F.col("newest_written"), "changed")
    return (months.withColumn("reason", reason).filter((F.col("raw_files") > 0) & F.col("reason").isNotNull())
            .select("feed", "source_month", "reason", "raw_files", "raw_bytes", "newest_raw", "newest_written"))


def storage_report(listing: DataFrame, match: str = "", size_mb: int = 0) -> DataFrame:
    """Count and bytes of objects whose key contains ``match`` (case-sensitive;
    empty matches all) and, when ``size_mb > 0``, whose size is at most that
    many MiB, beside the whole listing's count and bytes.  Exactly one row."""
    hit = F.col("key").contains(match) if match else F.lit(True)
    if size_mb > 0:
        hit = hit & (F.col("size") <= F.lit(size_mb * 1024 * 1024))
    return listing.agg(
        F.count_if(hit).alias("matched_files"),
        F.coalesce(F.sum(F.when(hit, F.col("size"))), F.lit(0)).cast("long").alias("matched_bytes"),
        F.count(F.lit(1)).alias("all_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("all_bytes"),
    ).select(F.lit(match).alias("match"), F.lit(size_mb).cast("long").alias("size_mb"),
             "matched_files", "matched_bytes", "all_files", "all_bytes")
