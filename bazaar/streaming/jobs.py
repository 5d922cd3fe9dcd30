"""Structured Streaming jobs over arriving extract files.

Sources are folders that receive Parquet files of raw rows; each job reads
them with ``readStream`` and runs until the data available at start is
consumed (``trigger(availableNow=True)``), so it can be scheduled as a
recurring job or run continuously with a processing-time trigger. Progress
is kept in a checkpoint folder, so a stopped job resumes where it left off.

Two state styles are used:

* built-in state: ``dropDuplicates`` keeps the seen rows in Spark's state
  store and the cleaned rows are appended to a Parquet sink, which Spark
  commits exactly once per batch;
* keyed tables with ``foreachBatch``: each batch inserts only keys not yet
  stored (a left anti join) and rewrites only the result partitions it
  touched. Both writes are idempotent, so a batch replayed after a failure
  changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import parse_timestamp
from bazaar.operators import cleaning, customers, text, warehouse
from bazaar.operators.models import load_model, percent_columns, sentiment_scores
from bazaar.sources.store import merge_new_keys, path_exists

ROW = "_row"


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder``, oldest first."""
    return (spark.readStream.format("parquet").schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def insert_new_rows(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append to the table at ``path`` the distinct rows of ``batch`` it does
    not hold yet (rows compared on every column, nulls equal).

    A batch that is replayed after a stop may find all its rows stored while the
    results were never brought up to date. So results are always recomputed for
    every key of a batch, new or not."""
    distinct = batch.dropDuplicates()
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        cond = None
        for c in distinct.columns:
            e = distinct[c].eqNullSafe(stored[c])
            cond = e if cond is None else cond & e
        distinct = distinct.join(stored, cond, "left_anti")
    distinct.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions of ``path`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


# -- cleaning with built-in state -------------------------------------------

def stream_clean_orders(spark: SparkSession, source: str, sink: str, checkpoint: str, schema) -> DataFrame:
    """Clean arriving order rows by the order recipe and append them to a
    durable table. Exact copies are dropped across batches by Spark's
    deduplication state."""
    stream = read_stream(spark, source, schema).drop(ROW)
    recipe = cleaning.RECIPES["shop_orders"]
    cleaned = cleaning.cast_columns(cleaning.drop_missing(stream.dropDuplicates(), recipe.required), recipe)
    _run(cleaned.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


# -- keyed first-arrival tables ------------------------------------------------

def stream_review_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, schema) -> DataFrame:
    """Store each review id once, from its first arriving row: within a batch
    the lowest row position wins, and ids already stored are skipped."""
    def batch_fn(batch: DataFrame, _batch_id: int) -> None:
        first = text.keyed_reviews(batch.withColumn("_position", F.struct(F.col(ROW).alias("row"))).drop(ROW))
        merge_new_keys(spark, sink, first, "review_id")

    _run(read_stream(spark, source, schema).writeStream.foreachBatch(batch_fn), checkpoint)
    return spark.read.parquet(sink)


def stream_sentiment_scoring(spark: SparkSession, source: str, state: str, sink: str, checkpoint: str, schema,
                             model_path: str) -> DataFrame:
    """Score each arriving review once with the saved sentiment model.

    First rows per review id go to a keyed state table; then every stored id
    that passes the dataset rules and has no score yet is scored and merged
    into the score table. A replayed batch finds its ids stored and scored."""
    model = load_model(model_path)

    def batch_fn(batch: DataFrame, _batch_id: int) -> None:
        first = text.keyed_reviews(batch.withColumn("_position", F.struct(F.col(ROW).alias("row"))).drop(ROW))
        stored = merge_new_keys(spark, state, first, "review_id")
        todo = stored
        if path_exists(spark, sink):
            todo = stored.join(spark.read.parquet(sink).select("review_id"), "review_id", "left_anti")
        norm = text.normalize_text(text.sentiment_dataset(todo))
        merge_new_keys(spark, sink, percent_columns(sentiment_scores(model, norm)), "review_id")

    _run(read_stream(spark, source, schema).writeStream.foreachBatch(batch_fn), checkpoint)
    return spark.read.parquet(sink)


# -- aggregates kept up to date --------------------------------------------------

def _clean_orders_batch(batch: DataFrame) -> DataFrame:
    recipe = cleaning.RECIPES["shop_orders"]
    return cleaning.cast_columns(cleaning.drop_missing(batch.drop(ROW).dropDuplicates(), recipe.required), recipe)


def stream_daily_revenue(spark: SparkSession, orders_source: str, payments_source: str, work: str,
                         checkpoint: str, order_schema, payment_schema) -> DataFrame:
    """Daily revenue over streamed orders and payments, either arriving
    first. Each batch stores its new distinct rows, finds the purchase days
    it touches and recomputes only those days from the stored rows."""
    orders_state, pays_state, result = f"{work}/orders", f"{work}/payments", f"{work}/daily_revenue"

    def recompute(order_ids: DataFrame) -> None:
        if not path_exists(spark, orders_state):
            return
        orders = spark.read.parquet(orders_state)
        days = orders.join(order_ids, "order_id", "left_semi").select(
            F.to_date("order_purchase_timestamp").alias("order_date")).where(F.col("order_date").isNotNull()).distinct()
        if days.isEmpty():
            return
        # The order dimension's distinct rows, as the batch report counts them.
        day_orders = warehouse.dim_order(orders).withColumnRenamed("order_purchase_date", "order_date")
        day_orders = day_orders.join(days, "order_date", "left_semi").select("order_id", "order_date")
        if not path_exists(spark, pays_state):
            return
        pays = spark.read.parquet(pays_state).groupBy("order_id").agg(
            F.sum(F.col("payment_value").cast("decimal(10,2)")).alias("v"))
        daily = day_orders.join(pays, "order_id", "inner").groupBy("order_date").agg(
            F.sum("v").cast("decimal(20,2)").alias("daily_revenue"))
        overwrite_partitions(daily.withColumn("day", F.col("order_date").cast("string")), result, "day")

    def order_batch(batch: DataFrame, _batch_id: int) -> None:
        cleaned = _clean_orders_batch(batch)
        insert_new_rows(spark, orders_state, cleaned)
        recompute(cleaned.select("order_id").distinct())

    def payment_batch(batch: DataFrame, _batch_id: int) -> None:
        insert_new_rows(spark, pays_state, batch.drop(ROW))
        recompute(batch.select("order_id").distinct())

    _run(read_stream(spark, orders_source, order_schema).writeStream.foreachBatch(order_batch), f"{checkpoint}/orders")
    _run(read_stream(spark, payments_source, payment_schema).writeStream.foreachBatch(payment_batch),
         f"{checkpoint}/payments")
    if not path_exists(spark, result):
        return spark.createDataFrame([], "order_date date, daily_revenue decimal(20,2)")
    return spark.read.parquet(result).select("order_date", "daily_revenue")


def stream_hourly_orders(spark: SparkSession, source: str, work: str, checkpoint: str, schema) -> DataFrame:
    """Distinct orders per one-hour purchase window, late rows included: new
    (window, order) pairs are stored and the touched days recounted."""
    pairs_state, result = f"{work}/pairs", f"{work}/hourly"

    def batch_fn(batch: DataFrame, _batch_id: int) -> None:
        ts = parse_timestamp("order_purchase_timestamp")
        pairs = batch.drop(ROW).dropDuplicates().select(
            F.date_trunc("hour", ts).cast("timestamp_ntz").alias("window_start"), "order_id"
        ).where(F.col("window_start").isNotNull())
        insert_new_rows(spark, pairs_state, pairs)
        days = pairs.select(F.to_date("window_start").alias("day")).distinct()
        if days.isEmpty():
            return
        stored = spark.read.parquet(pairs_state).withColumn("day", F.to_date("window_start"))
        counts = stored.join(days, "day", "left_semi").groupBy("day", "window_start").agg(
            F.count_distinct("order_id").cast("bigint").alias("n_orders"))
        overwrite_partitions(counts.withColumn("day", F.col("day").cast("string")), result, "day")

    _run(read_stream(spark, source, schema).writeStream.foreachBatch(batch_fn), checkpoint)
    if not path_exists(spark, result):
        return spark.createDataFrame([], "window_start timestamp_ntz, n_orders bigint")
    return spark.read.parquet(result).select("window_start", "n_orders")


def stream_repeat_label(spark: SparkSession, source: str, customers_df: DataFrame, work: str, checkpoint: str,
                        schema) -> DataFrame:
    """Each person's first order and 90-day label, revised when earlier or
    later orders arrive. New cleaned orders are stored; the people they
    touch are recomputed from the stored orders and appended to a change
    log with the batch id; the current table is the latest row per person."""
    orders_state, log = f"{work}/orders", f"{work}/label_log"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        cleaned = _clean_orders_batch(batch)
        with_person = customers.orders_with_person(cleaned, customers_df)
        insert_new_rows(spark, orders_state, with_person)
        people = with_person.select(customers.PERSON).distinct()
        if people.isEmpty():
            return
        stored = spark.read.parquet(orders_state).join(people, customers.PERSON, "left_semi")
        first = customers.first_order(stored)
        label = customers.repeat_purchase_label(first, stored)
        out = first.join(label, customers.PERSON, "inner").select(
            customers.PERSON, "t0_order_date", "t0_order_id", "y_repeat_90d")
        out.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    _run(read_stream(spark, source, schema).writeStream.foreachBatch(batch_fn), checkpoint)
    if not path_exists(spark, log):
        return spark.createDataFrame([], "customer_unique_id string, t0_order_date timestamp_ntz, "
                                         "t0_order_id string, y_repeat_90d int")
    latest = spark.read.parquet(log)
    w = latest.groupBy(customers.PERSON).agg(F.max_by(F.struct("t0_order_date", "t0_order_id", "y_repeat_90d"),
                                                      "batch_id").alias("r"))
    return w.select(customers.PERSON, "r.t0_order_date", "r.t0_order_id", F.col("r.y_repeat_90d").cast("int").alias("y_repeat_90d"))
