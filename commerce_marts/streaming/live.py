"""Streams whose stored results take in late and early arrivals.

Each micro-batch stores only what it adds, in a folder of its own named by
batch id, so a batch replayed after a stop replaces its earlier output, and
no batch rewrites what others stored.  Readers combine the parts, which gives
the same result however the streams were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.functions.dates import utc_day
from commerce_marts.operators.sequence import sequence_within
from commerce_marts.plans.staging import clean_order_items
from commerce_marts.schemas import ORDER_LINE_FEED, ORDER_UPDATES, RAW_ORDERS
from commerce_marts.session import durable
from commerce_marts.sources.raw import table_path
from commerce_marts.sources.store import MartStore, new_version, publish_table
from commerce_marts.streaming.feeds import order_days, read_stream, use_rocksdb, write_batch

DAY_PARTS = "day date, published_revenue decimal(24,2), late_lines bigint, correction decimal(24,2)"
CHANGE_PARTS = "order_id bigint, change struct<updated_at:timestamp,update_id:bigint,op:string,customer_id:bigint,status:string>"
STATUS_PARTS = "order_id bigint, updated_at timestamp, latest struct<update_id:bigint,pending:boolean>"
PENDING_LIMIT = "72 hours"
LINE_PARTS = "order_id bigint, lines bigint, order_total decimal(24,2)"


def new_lines(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Cleaned order lines as they arrive, each once, with the time of arrival."""
    feed = read_stream(spark, source, ORDER_LINE_FEED, max_files)
    return clean_order_items(feed, "received_at").dropDuplicates(["order_item_id"])


def corrected_daily_revenue(spark: SparkSession, lines_source: str, orders: DataFrame, sink: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Revenue per order day as published when the day ended, and what later lines changed.

    A day is published at midnight UTC.  A line that arrives from then on is
    late and corrects its day, even one that had no line before.
    """
    use_rocksdb(spark)
    days = durable(order_days(orders).where(F.col("day").isNotNull()))
    late = utc_day(F.col("received_at")) > F.col("day")
    lines = new_lines(spark, lines_source, max_files).join(days, "order_id").select("day", "line_total", late.alias("late"))

    def revenue(counted: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(counted, F.col("line_total"))), F.lit(0)).cast("decimal(24,2)")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(sink)(batch.groupBy("day").agg(
            revenue(~F.col("late")).alias("published_revenue"), F.count_if("late").alias("late_lines"),
            revenue(F.col("late")).alias("correction")), batch_id)

    query = (lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    parts = spark.read.schema(DAY_PARTS).parquet(f"{sink}/batch=*")
    published, correction = F.sum("published_revenue"), F.sum("correction")
    return parts.groupBy("day").agg(
        published.cast("decimal(24,2)").alias("published_revenue"), F.sum("late_lines").alias("late_lines"),
        correction.cast("decimal(24,2)").alias("correction"), (published + correction).cast("decimal(24,2)").alias("revenue"))


def live_order_totals(spark: SparkSession, changes_source: str, lines_source: str, sink: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Each changed order that isn't deleted, with its latest change and the lines that arrived for it.

    Two streams run side by side, and neither waits for the other: changes
    leave the latest one of each order in a batch, lines their number and sum.
    """
    use_rocksdb(spark)
    latest = F.max(F.struct("updated_at", "update_id", "op", "customer_id", "status")).alias("change")

    def store_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch(f"{sink}/changes")(batch.groupBy("order_id").agg(latest), batch_id)

    def store_lines(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast("decimal(24,2)").alias("order_total"))
        write_batch(f"{sink}/lines")(counted, batch_id)

    running = [stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint}/{name}")
               .trigger(availableNow=True).start()
               for name, stream, store in (("changes", read_stream(spark, changes_source, ORDER_UPDATES, max_files), store_changes),
                                           ("lines", new_lines(spark, lines_source, max_files), store_lines))]
    for query in running:
        query.awaitTermination()
    changes = (spark.read.schema(CHANGE_PARTS).parquet(f"{sink}/changes/batch=*")
               .groupBy("order_id").agg(F.max("change").alias("change")).where("change.op <> 'delete'"))
    lines = (spark.read.schema(LINE_PARTS).parquet(f"{sink}/lines/batch=*")
             .groupBy("order_id").agg(F.sum("lines").alias("lines"), F.sum("order_total").alias("order_total")))
    return changes.join(lines, "order_id", "left").select(
        "order_id", "change.customer_id", "change.status", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("order_total").cast("decimal(20,2)").alias("order_total"))


def pending_spans(changes: DataFrame) -> DataFrame:
    """(order_id, pending_since, ended_at) for every time an order was pending; ended_at is NULL while it is.

    ``changes`` has one row per order and time: order_id, updated_at and pending.
    """
    ended = (~F.col("pending")).cast("int")
    counted = sequence_within(changes, ["order_id"], [F.col("updated_at").asc()], running={"ends": ended})
    # The change that ends a span is counted to it, not to the next one.
    return (counted.groupBy("order_id", (F.col("ends") - ended).alias("span"))
            .agg(F.min(F.when(F.col("pending"), F.col("updated_at"))).alias("pending_since"),
                 F.max(F.when(~F.col("pending"), F.col("updated_at"))).alias("ended_at"))
            .where(F.col("pending_since").isNotNull()).drop("span"))


def overdue_orders(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Orders that stayed pending for more than three days, from order changes read as a stream.

    An order without further changes is overdue once the feed as a whole has
    moved on by three days.  Changes that arrive late count at their own time, so
    they also take back what was reported before.
    """
    pending = (F.col("op") != "delete") & F.col("status").eqNullSafe("pending")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(sink)(batch.groupBy("order_id", "updated_at").agg(
            F.max(F.struct("update_id", pending.alias("pending"))).alias("latest")), batch_id)

    query = (read_stream(spark, source, ORDER_UPDATES, max_files).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    parts = spark.read.schema(STATUS_PARTS).parquet(f"{sink}/batch=*")
    changes = parts.groupBy("order_id", "updated_at").agg(F.max("latest").alias("latest"))
    now = parts.agg(F.max("updated_at").alias("now"))
    overdue_at = F.col("pending_since") + F.expr(f"INTERVAL {PENDING_LIMIT}")
    return (pending_spans(changes.select("order_id", "updated_at", "latest.pending")).crossJoin(F.broadcast(now))
            .where(F.coalesce("ended_at", "now") > overdue_at)
            .select("order_id", "pending_since", overdue_at.alias("overdue_at"), "ended_at"))


# Query functions over a folder of raw exports.  Each call streams into a fresh folder under the mart store.

def stream_late_line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What did each day earn when it was published, and what did late lines add?"""
    store = MartStore(spark)
    base = f"{store.root}/streams/late_line_corrections/{new_version()}"
    orders = spark.read.schema(RAW_ORDERS).parquet(table_path(folder, "raw_orders"))
    return publish_table(store, corrected_daily_revenue(
        spark, table_path(folder, "order_line_feed"), orders, f"{base}/sink", f"{base}/checkpoint"), "corrected_daily_revenue")


def stream_live_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What does each order in the change feed stand at, by the lines that have arrived?"""
    store = MartStore(spark)
    base = f"{store.root}/streams/live_order_totals/{new_version()}"
    return publish_table(store, live_order_totals(
        spark, table_path(folder, "order_updates"), table_path(folder, "order_line_feed"), f"{base}/sink", f"{base}/checkpoint"),
        "live_order_totals")


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Which orders stayed pending for more than three days, and when did each wait end?"""
    store = MartStore(spark)
    base = f"{store.root}/streams/overdue_orders/{new_version()}"
    return publish_table(store, overdue_orders(
        spark, table_path(folder, "order_updates"), f"{base}/sink", f"{base}/checkpoint"), "overdue_orders")


# Reference SQL (DuckDB).

OVERDUE_ORDERS_SQL = """
with changes as (
    select order_id, updated_at, arg_max(op <> 'delete' and coalesce(status, '') = 'pending', update_id) as pending
    from order_updates group by all
),
turns as (
    select * from (select *, lag(pending) over (partition by order_id order by updated_at) as before from changes)
    where pending is distinct from before
),
spans as (select *, lead(updated_at) over (partition by order_id order by updated_at) as ended_at from turns)
select order_id, updated_at as pending_since, updated_at + interval 72 hour as overdue_at, ended_at
from spans
where pending and coalesce(ended_at, (select max(updated_at) from order_updates)) > updated_at + interval 72 hour
"""
