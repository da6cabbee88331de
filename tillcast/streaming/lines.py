"""Streaming versions of the line-level jobs: silver lines and daily revenue.

Both read invoice lines from a landing folder of Parquet files as an
append-only stream (any file order, any batch sizes, lines however late),
and keep a plain output table that is complete after every batch.
Both have to honour a rule no single batch can settle: a zero price is
replaced by the smallest positive price over **all** lines seen.  They
keep that minimum as a running value, and a batch that lowers it also
corrects the rows written before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning
from ..schema import BRONZE_SCHEMA, LINE_COLUMNS, SILVER_SCHEMA
from .state import read_table, read_totals, replace_partitions, stage_once, write_totals

_MONTH = "month_key"
#: A part of a month takes no more lines from later batches once it holds so many.
PART_LINES = 200_000
_LINES_DDL = ("invoice string, stock_code string, description string, quantity int, "
              f"invoice_date timestamp_ntz, price double, customer_id double, country string, {_MONTH} string")
_SILVER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA) + f", {_MONTH} string"
_FLOOR_DDL = "min_price double"


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).select(*LINE_COLUMNS)


def _batch_minimum(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("price") > 0).agg(F.min("price").alias("min_price"))


def _lower_floor(spark: SparkSession, path: str, lines: DataFrame, batch_id: int) -> tuple[float | None, float | None]:
    """Merge a batch into the running minimum price; returns it before and after the batch."""
    before = read_totals(spark, path, _FLOOR_DDL, before=batch_id).agg(F.min("min_price")).first()[0]
    known = spark.createDataFrame([(before,)], _FLOOR_DDL)
    write_totals(known.unionByName(_batch_minimum(lines)).agg(F.min("min_price").alias("min_price")), path, batch_id)
    return before, read_totals(spark, path, _FLOOR_DDL).first()[0]


# ------------------------------------------------------------------ silver lines

def _month_of(part: F.Column) -> F.Column:
    return F.substring_index(part, ".", 1)


def _part_name(month: F.Column, number: F.Column) -> F.Column:
    """Partition key of the silver tables: ``2010-01``, then ``2010-01.1`` and so on as a month fills up."""
    return F.when(number == 0, month).otherwise(F.concat(month, F.lit("."), number.cast("string")))


def _line_key(columns: list[str]) -> list[F.Column]:
    """Two hashes, 128 bits together, that tell lines apart; NULL is a value like any other."""
    values = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias("key_a"), F.xxhash64(F.lit(1), *values).alias("key_b")]


def _parts(lines: DataFrame) -> set[str]:
    """The parts that some lines are in: their number follows that of the lines divided by ``PART_LINES``."""
    return {row[_MONTH] for row in lines.select(_MONTH).distinct().collect()}


def _targets(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """For each month of a batch the parts its new lines go to: ``spread`` parts from number ``first`` on.

    A small batch fills up the month's last part (``opened``); a large one, and any after
    a full part, begins new parts.
    """
    number = F.when(F.contains(_MONTH, F.lit(".")), F.substring_index(_MONTH, ".", -1).cast("int")).otherwise(0)
    parts = stored.groupBy(_MONTH).count().withColumn("month", _month_of(F.col(_MONTH)))
    last = parts.groupBy("month").agg(F.max(F.struct(number.alias("n"), "count")).alias("last"))
    months = fresh.groupBy("month").agg(F.count("*").alias("lines")).join(last, "month", "left")
    fits = F.coalesce((F.col("last.count") < PART_LINES) & (F.col("lines") < PART_LINES), F.lit(False))
    return months.select(
        "month", F.when(fits, F.col("last.n")).alias("opened"),
        F.when(fits, F.col("last.n")).otherwise(F.coalesce(F.col("last.n") + 1, F.lit(0))).alias("first"),
        F.greatest(F.floor(F.col("lines") / PART_LINES), F.lit(1)).alias("spread"))


def _merged_parts(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The parts that a batch changes: its lines that are not stored yet, and what an opened part holds.

    Full parts only send the keys of their lines.  Equal lines meet in one part, so one
    shuffle finds repeats and also gathers each part in one task.
    """
    fresh = fresh.withColumn("month", F.coalesce(F.date_format("invoice_date", "yyyy-MM"), F.lit("none")))
    targets = _targets(fresh, stored)
    months = targets.collect()  # one row per calendar month of the batch
    targets = F.broadcast(fresh.sparkSession.createDataFrame(months, targets.schema))
    stored = stored.withColumn("month", _month_of(F.col(_MONTH))).filter(F.col("month").isin([m.month for m in months]))
    goes_to = _part_name(F.col("month"), F.col("first") + F.pmod("key_a", "spread"))
    kept = F.coalesce(F.col(_MONTH) == _part_name(F.col("month"), F.col("opened")), F.lit(False))

    def dealt(lines: DataFrame, whole: F.Column) -> DataFrame:
        """Lines with their part; those not needed ``whole`` shrink to their key."""
        return lines.select("*", *_line_key(LINE_COLUMNS)).join(targets, "month").select(
            goes_to.alias(_MONTH), (~whole).alias("closed"), *[F.when(whole, F.col(c)).alias(c) for c in LINE_COLUMNS],
            *[F.when(~whole, F.col(k)).alias(k) for k in ("key_a", "key_b")])

    gathered = dealt(fresh, F.lit(True)).unionByName(dealt(stored, kept)).repartition(_MONTH)
    key_a, key_b = _line_key(LINE_COLUMNS)
    keyed = gathered.select(
        _MONTH, "closed", F.coalesce("key_a", key_a).alias("key_a"), F.coalesce("key_b", key_b).alias("key_b"),
        F.when(~F.col("closed"), F.struct(*LINE_COLUMNS)).alias("line"))
    merged = keyed.groupBy(_MONTH, "key_a", "key_b").agg(
        F.any_value("line", F.lit(True)).alias("line"), F.bool_or("closed").alias("closed"))
    return merged.filter(~F.col("closed")).select("line.*", _MONTH)


def _priced(lines: DataFrame, changed: set[str], floor: float | None) -> DataFrame:
    """Silver rows of some parts: zero prices become ``floor``, unless that line exists at this price already."""
    others = [c for c in LINE_COLUMNS if c != "price"]
    zero = F.coalesce(F.col("price") == 0, F.lit(False))
    rows, price = lines.filter(F.col(_MONTH).isin(changed)), F.lit(floor).cast("double")
    twins = lines.filter(F.col("price").eqNullSafe(price)).select(*_line_key(others))
    free = rows.filter(zero).select("*", *_line_key(others)).join(twins, ["key_a", "key_b"], "left_anti")
    every = rows.filter(~zero).unionByName(
        free.select(*rows.columns).withColumn("price", price).hint("rebalance", _MONTH))
    return every.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA], _MONTH)


def silver_batch_writer(state_dir: str):
    """``foreachBatch`` function that merges a batch into the silver table.

    ``silver`` is the table to read.  Beside it, ``lines`` holds each distinct
    line before the zero-price imputation.  Both are partitioned by invoice month,
    and months with many lines into parts.  A batch writes its new lines and at most
    one part more per month, so neither the work of a batch nor the number of files
    grows with the number of batches.  Other parts of ``silver`` are written again only
    where a zero price changes: when the batch lowers the minimum price, or brings
    a line that an imputed one now repeats.

    The merged parts are staged before they replace anything.  A batch that
    is replayed after a failure finds them there, even if the failure
    interrupted the replacement.
    """
    lines_path, silver_path = f"{state_dir}/lines", f"{state_dir}/silver"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def merged() -> DataFrame:
            fresh = cleaning.fill_unknown_customers(cleaning.apply_value_rules(batch, drop_missing=True))
            return _merged_parts(fresh.select(*LINE_COLUMNS), read_table(spark, lines_path, _LINES_DDL))

        staged = stage_once(spark, merged, f"{state_dir}/staged", _LINES_DDL, batch_id)
        replace_partitions(staged, lines_path, _MONTH)
        # The staged parts hold every new line, so their minimum is the batch's or one already known.
        before, floor = _lower_floor(spark, f"{state_dir}/floor", staged, batch_id)
        lines = read_table(spark, lines_path, _LINES_DDL)
        free = lines.filter(F.col("price") == 0)
        if floor == before:
            others = [c for c in LINE_COLUMNS if c != "price"]
            at_floor = staged.filter(F.col("price").eqNullSafe(F.lit(floor).cast("double")))
            free = free.select(_MONTH, *_line_key(others)).join(
                at_floor.select(*_line_key(others)), ["key_a", "key_b"], "left_semi")
        replace_partitions(_priced(lines, _parts(staged) | _parts(free), floor), silver_path, _MONTH)

    return merge


def read_stream_silver(spark: SparkSession, state_dir: str) -> DataFrame:
    """The silver all-lines table as of the last finished batch."""
    return read_table(spark, f"{state_dir}/silver", _SILVER_DDL).drop(_MONTH)


def start_silver_stream(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    writer = (read_line_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(silver_batch_writer(state_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------------ daily revenue

_TOTALS_DDL = "event_date date, paid_revenue double, paid_lines long, zero_quantity double, zero_lines long"
_DAILY_DDL = "event_date date, target double"


def daily_batch_writer(state_dir: str):
    """``foreachBatch`` function that adds a batch's lines to per-day running totals.

    Lines are cleaned with the scoring-profile value rules.  Per day the
    state keeps the revenue of priced lines and the units of zero-price
    lines; the day's target is ``paid + minimum * zero units``, so a smaller
    minimum arriving later corrects every day it affects.  Each batch merges
    its per-day sums into the previous batch's totals (one row per day, so
    the work per batch does not grow with the number of batches) and writes
    them into its own slot, then writes the finished days to ``daily``.
    """
    totals_path, floor_path = f"{state_dir}/days", f"{state_dir}/floor"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepared = cleaning.apply_value_rules(batch, drop_missing=False)
        q, p = F.col("quantity").cast("double"), F.col("price")
        dated = prepared.filter(F.col("invoice_date").isNotNull() & F.col("quantity").isNotNull()
                                & p.isNotNull())
        per_day = dated.groupBy(F.to_date("invoice_date").alias("event_date")).agg(
            F.sum(F.when(p != 0, q * p)).alias("paid_revenue"),
            F.count_if(p != 0).cast("long").alias("paid_lines"),
            F.sum(F.when(p == 0, q)).alias("zero_quantity"),
            F.count_if(p == 0).cast("long").alias("zero_lines"))
        previous = read_totals(spark, totals_path, _TOTALS_DDL, before=batch_id)
        merged = previous.unionByName(per_day).groupBy("event_date").agg(
            F.sum("paid_revenue").alias("paid_revenue"), F.sum("paid_lines").alias("paid_lines"),
            F.sum("zero_quantity").alias("zero_quantity"), F.sum("zero_lines").alias("zero_lines"))
        write_totals(merged, totals_path, batch_id)
        _, floor = _lower_floor(spark, floor_path, prepared, batch_id)
        days = _daily_targets(read_totals(spark, totals_path, _TOTALS_DDL), floor)
        write_totals(days, f"{state_dir}/daily", batch_id)

    return add


def _daily_targets(days: DataFrame, floor: float | None) -> DataFrame:
    """Revenue per day from running totals; zero-price lines count at the minimum price, if there is one."""
    target = F.coalesce("paid_revenue", F.lit(0.0))
    keep = F.col("paid_lines") > 0
    if floor is not None:
        target += F.when(F.col("zero_lines") > 0, F.lit(floor) * F.col("zero_quantity")).otherwise(0.0)
        keep |= F.col("zero_lines") > 0
    return days.filter(keep).select("event_date", target.alias("target"))


def read_stream_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily gross revenue as of the last finished batch."""
    return read_totals(spark, f"{state_dir}/daily", _DAILY_DDL).orderBy("event_date")


def start_daily_stream(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    writer = (read_line_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(daily_batch_writer(state_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
