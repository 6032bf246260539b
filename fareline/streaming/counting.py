"""Live counting jobs over the trip event stream."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fareline import schemas
from fareline.operators import events
from fareline.session import accept_repeated_names

# Python workers receive this module's functions by value, so executors need
# no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH_US = events.WINDOW_SECONDS * 1_000_000
# The file source skips files much older than the newest one unless told otherwise.
ANY_AGE = "36500d"
# Arrivals are put in order within this time; records further behind are counted by a repair.
LATEST_SHARD = "1 hour"
# State is dealt by zone and pickup minute, so that no zone's events meet in one task.
SLOTS = 64
_AHEAD = "36500 days"
_NO_ZONE = -(1 << 31)  # in place of a NULL zone, which would turn a batch's zones into floats
_WAITING = {"shard_id": "string", "sequence_number": "long", "zone": "int", "minute_us": "long", "arrival_us": "long"}
_OPEN = {"open_zone": "int", "open_minute_us": "long", "window_open_us": "long", "trips": "long"}
_STATE = ", ".join(f"{name} array<{kind}>" for name, kind in (_WAITING | _OPEN).items())
_WINDOW = "pickup_location_id int, minute_us long, window_open_us long, trips long"


def read_stream_records(spark: SparkSession, source: str, glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream records landed as Parquet files, read with an explicit schema."""
    accept_repeated_names(spark)
    reader = spark.readStream.schema(schemas.STREAM_RECORD).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _advance(a: np.ndarray, carry: list | None, minute: int, out: list) -> list | None:
    """Fold one minute's sorted arrivals into its open window ``[open, count]``;
    closed windows go to ``out``; returns the window left open."""
    i = 0
    if carry is not None:
        j = int(np.searchsorted(a, carry[0] + WIDTH_US, "left"))
        carry[1] += j
        if j == len(a):
            return carry
        out.append((minute, carry[0], carry[1]))
        carry, i = None, j
    while i < len(a):
        j = int(np.searchsorted(a, a[i] + WIDTH_US, "left"))
        if j == len(a):
            return [int(a[i]), j - i]
        out.append((minute, int(a[i]), j - i))
        i = j
    return None


def _fold(waiting: pd.DataFrame, windows: dict, until_us: int) -> tuple[pd.DataFrame, list]:
    """Counts all arrivals before ``until_us`` in order of time; nothing earlier may follow.

    Updates ``windows``, the open one of each (zone, minute), and returns the arrivals that
    still wait and the windows that closed.
    """
    ready = waiting["arrival_us"] < until_us
    rows = waiting[ready].sort_values(["zone", "minute_us", "arrival_us"])
    closed: list = []
    for (zone, minute), arrivals in rows.groupby(["zone", "minute_us"], sort=False)["arrival_us"]:
        done: list = []
        left = _advance(arrivals.to_numpy(), windows.pop((zone, minute), None), minute, done)
        closed += [(zone, *w) for w in done]
        if left is not None:
            windows[zone, minute] = left
    for (zone, minute), (opened, trips) in list(windows.items()):
        if opened + WIDTH_US <= until_us:
            closed.append((zone, minute, opened, trips))
            del windows[zone, minute]
    return waiting[~ready], closed


def _read_state(values: tuple | list) -> tuple[pd.DataFrame, dict]:
    named = dict(zip(_WAITING | _OPEN, values))
    waiting = pd.DataFrame({name: list(named[name]) for name in _WAITING})
    windows = {(int(z), int(m)): [int(o), int(n)] for z, m, o, n in zip(*(named[name] for name in _OPEN))}
    return waiting, windows


def _stagger_step(key: tuple, pdfs: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    """Advance the stagger windows of one cab type and slot with this micro-batch's rows.

    Arrivals wait in state, each record once, until the watermark has passed them, and are
    then counted in the order of arrival.  A window is given out when the watermark passes
    its close.  Rows from before the watermark come too late for that order: they are given
    back as ``late``, so that their keys can be counted anew.
    """
    waiting, windows = _read_state(state.get if state.exists else [[]] * len(_WAITING | _OPEN))
    watermark_us = state.getCurrentWatermarkMs() * 1000
    out = []
    for batch in pdfs:
        late = batch["arrival_us"] < watermark_us
        out += [(zone, minute, None, 1, True) for zone, minute in
                batch.loc[late, ["zone", "minute_us"]].drop_duplicates().itertuples(index=False)]
        waiting = pd.concat([waiting, batch.loc[~late, list(_WAITING)]]) if len(waiting) else batch.loc[~late, list(_WAITING)]
    waiting, closed = _fold(waiting.drop_duplicates(["shard_id", "sequence_number"]), windows, watermark_us)
    out += [(*w, False) for w in closed]
    if len(waiting) or windows:
        state.update((*(waiting[name].tolist() for name in _WAITING),
                      [int(z) for z, _ in windows], [int(m) for _, m in windows],
                      [int(o) for o, _ in windows.values()], [int(n) for _, n in windows.values()]))
        first = int(min([o for o, _ in windows.values()] + waiting["arrival_us"].tolist()))
        state.setTimeoutTimestamp(max(first + WIDTH_US, watermark_us) // 1000 + 1)
    else:
        state.remove()
    found = pd.DataFrame(out, columns=["pickup_location_id", "minute_us", "window_open_us", "trips", "late"])
    found["window_open_us"] = found["window_open_us"].astype("Int64")
    yield found.assign(cab_type=key[0])


def stagger_stream(records: DataFrame, delay: str = LATEST_SHARD) -> DataFrame:
    """Streaming stagger counts: each window once, when arrival time has passed its close.

    Rows marked ``late`` name keys with an arrival more than ``delay`` behind the newest one.
    Redelivered records count once; payloads that are not JSON objects are left out.
    """
    typed = events.typed_events(records).filter("is_object").filter(F.col("tpep_pickup_datetime").isNotNull())
    # Spark drops late rows unseen.  A time far ahead is never late, and the watermark, that much
    # further back, is still ``delay`` behind the newest arrival.
    keyed = typed.withColumn("ahead", F.col("arrival_ts") + F.expr(f"interval {_AHEAD}")).withWatermark(
        "ahead", f"{_AHEAD} {delay}").select(
        "ahead",
        "cab_type", "shard_id", "sequence_number", F.coalesce("pickup_location_id", F.lit(_NO_ZONE)).alias("zone"),
        F.unix_micros(F.date_trunc("minute", "tpep_pickup_datetime")).alias("minute_us"),
        F.unix_micros("arrival_ts").alias("arrival_us"))
    return (keyed.withColumn("slot", F.pmod(F.xxhash64("zone", "minute_us"), F.lit(SLOTS))).groupBy("cab_type", "slot")
            .applyInPandasWithState(_stagger_step, f"{_WINDOW}, late boolean, cab_type string", _STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def _as_counts(df: DataFrame, *more: str) -> DataFrame:
    return df.select("cab_type", F.timestamp_micros("minute_us").alias("tpep_pickup_datetime"),
                     F.nullif("pickup_location_id", F.lit(_NO_ZONE)).alias("pickup_location_id"),
                     F.timestamp_micros("window_open_us").alias("window_open"), "trips", *more)


def quarantine_stream(records: DataFrame) -> DataFrame:
    """Records whose payload is not a JSON object, each once, with their stream position.

    State holds the positions of these records only, so none is ever too late.
    """
    return events.typed_events(records).filter(~F.col("is_object")).select(
        "shard_id", "sequence_number", "arrival_ts", "payload").dropDuplicates(["shard_id", "sequence_number"])


def _stagger_operator_id(spark: SparkSession, checkpoint: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    for r in meta:
        if "flatMapGroupsWithState" in r.operatorName or "applyInPandasWithState" in r.operatorName:
            return int(r.operatorId)
    return int(max(r.operatorId for r in meta))


def _finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows that stored states come to when no more input follows."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            _, closed = _fold(*_read_state(row[1:]), until_us=1 << 62)
            yield pd.DataFrame(closed, columns=["pickup_location_id", "minute_us", "window_open_us", "trips"]).assign(cab_type=row[0])


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in the job's state at its last committed batch."""
    op = _stagger_operator_id(spark, checkpoint)
    states = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    return _as_counts(states.select("key.cab_type", *(f"value.groupState.{name}" for name in _WAITING | _OPEN))
                      .mapInPandas(_finished, f"{_WINDOW}, cab_type string"))


def start_minute_count_stream(spark: SparkSession, source: str, out_root: str,
                              glob: str | None = None, max_files: int | None = None,
                              processing_time: str | None = None,
                              delay: str = LATEST_SHARD) -> list:
    """Start the counting job's two queries and return them.

    Layout under ``out_root``: ``counts`` (closed windows and late keys, exactly-once
    file sink), ``quarantine`` (records whose payload is not a JSON object) and
    ``_checkpoints``.  Without ``processing_time`` the queries process what
    has arrived and stop (available-now); with it (for example
    ``"20 seconds"``) they keep running.
    """
    records = read_stream_records(spark, source, glob, max_files)
    ck = f"{out_root}/_checkpoints"
    outputs = (("counts", _as_counts(stagger_stream(records, delay), "late")),
               ("quarantine", quarantine_stream(records)))
    queries = []
    for name, df in outputs:
        w = (df.writeStream.format("parquet").option("path", f"{out_root}/{name}")
             .option("checkpointLocation", f"{ck}/{name}").outputMode("append"))
        w = w.trigger(processingTime=processing_time) if processing_time \
            else w.trigger(availableNow=True)
        queries.append(w.start())
    return queries


def run_minute_count_stream(spark: SparkSession, source: str, out_root: str,
                            glob: str | None = None, max_files: int | None = None,
                            drain: bool = True, delay: str = LATEST_SHARD) -> DataFrame:
    """Run the counting job over all arrived input (available-now trigger).

    With ``drain`` the windows still open when the input ended are written to
    ``<out_root>/open`` and late keys are repaired; both are replaced by each drain.
    Returns the minute-count table.
    """
    for q in start_minute_count_stream(spark, source, out_root, glob, max_files, delay=delay):
        q.awaitTermination()
    if drain:
        open_windows(spark, f"{out_root}/_checkpoints/counts").write.mode("overwrite").parquet(f"{out_root}/open")
        repair_late_keys(spark, source, out_root, glob)
    return minute_count_table(spark, out_root)


def _same_key(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(Column.__and__, (left[name].eqNullSafe(right[name]) for name in names))


def repair_late_keys(spark: SparkSession, source: str, out_root: str, glob: str | None = None) -> None:
    """Counts the keys of late arrivals anew from the landed records, into ``<out_root>/repaired``.

    Run it from time to time beside a continuous job; the records must still be there.
    """
    late = spark.read.parquet(f"{out_root}/counts").filter("late").select(events.KEY).distinct()
    repaired = None
    if late.head(1):
        reader = spark.read.schema(schemas.STREAM_RECORD)
        landed = events.parse_trip_events((reader.option("pathGlobFilter", glob) if glob else reader).parquet(source))
        landed = landed.withColumn("tpep_pickup_datetime", F.date_trunc("minute", "tpep_pickup_datetime"))
        repaired = events.stagger_counts(landed.join(late, _same_key(landed, late, events.KEY), "left_semi"))
    else:
        repaired = closed_windows(spark, out_root).limit(0)
    repaired.write.mode("overwrite").parquet(f"{out_root}/repaired")


def closed_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Windows that the stream has given out so far."""
    return spark.read.parquet(f"{out_root}/counts").filter("not late").drop("late")


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def minute_count_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Closed windows and those drained while open, with late keys as last repaired.

    A drained window that has been closed since counts as closed.
    """
    counts = closed_windows(spark, out_root)
    opened, repaired = (_read_if_written(spark, f"{out_root}/{name}") for name in ("open", "repaired"))
    if opened is not None:
        counts = counts.unionByName(opened.join(counts, _same_key(opened, counts, [*events.KEY, "window_open"]), "left_anti"))
    if repaired is not None:
        keys = repaired.select(events.KEY).distinct()
        counts = counts.join(keys, _same_key(counts, keys, events.KEY), "left_anti").unionByName(repaired)
    return counts


def watermarked_minute_counts(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Minute counts emitted in append mode once a pickup-time watermark
    passes the minute; events arriving after that are dropped.

    One watermark (pickup time) drives both the removal of redelivered
    records and the window aggregation.
    """
    typed = events.typed_events(records).filter("is_object") \
        .filter(F.col("tpep_pickup_datetime").isNotNull())
    once = (typed.withWatermark("tpep_pickup_datetime", delay)
            .dropDuplicatesWithinWatermark(["shard_id", "sequence_number"]))
    return (once.groupBy("cab_type", F.window("tpep_pickup_datetime", "1 minute"),
                         "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("cab_type", F.col("window.start").alias("tpep_pickup_datetime"),
                    "pickup_location_id", "trips"))


def run_watermarked_counts(spark: SparkSession, source: str, out_root: str,
                           glob: str | None = None, delay: str = "10 minutes") -> DataFrame:
    records = read_stream_records(spark, source, glob)
    q = (watermarked_minute_counts(records, delay).writeStream.format("parquet")
         .option("path", f"{out_root}/counts")
         .option("checkpointLocation", f"{out_root}/_checkpoints/counts")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out_root}/counts")
