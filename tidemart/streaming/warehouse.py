"""The live warehouse: all seven jobs from one launch.

* The change topic feeds one query. Each micro-batch is decoded once and
  persisted; its dimension changes are appended to the dimension entry log
  first, then orders, order detail and goods are widened against the
  entries committed so far (as of each change's log position), so a batch
  always sees its own dimension changes.
* Access log, cart and review topics feed one query each; cart and review
  batches read the latest committed dimension entries and replay them as of
  each event's time.
* Topics are read and the wide rows published through any connector the
  caller names. By default both are Parquet folders, one per batch, so a batch
  written again replaces its first attempt.
* A high-water mark of committed batches moves last; a restarted run skips
  what it has reached. Source offsets live in each query's checkpoint.
* :meth:`Warehouse.upkeep` compacts the stored tables between batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..operators import cdc, dimensions, iprange
from ..operators.envelope_codec import decode_messages
from ..operators.events import parse_access_log, parse_cart_events, parse_comment_events
from ..plans.carts import CART_DIMS, widen_carts
from ..plans.clicks import widen_clicks
from ..plans.goods import GOODS_DIMS, goods_changes, widen_goods
from ..plans.inputs import position_versions
from ..plans.order_detail import ORDER_DETAIL_DIMS, complete_lines, order_detail_rows, widen_order_lines
from ..plans.orders import typed_order_goods, typed_orders
from ..plans.reviews import REVIEW_FIELDS
from ..functions.times import normalize_epoch_time
from ..operators.lookups import found_or, lookup_at_time
from ..schemas import CART_COLUMNS, CLICK_COLUMNS, COMMENT_COLUMNS, DIMENSIONS, GOODS_WIDE_COLUMNS, \
    ORDER_COLUMNS, ORDER_DETAIL_COLUMNS
from ..session import checkpointed, scratch_dir
from ..sources.connectors import Connector, as_messages, landed_topics
from ..sources.tables import TOPIC_PAYLOAD, read_table, require_table
from . import storage
from .compaction import needed_entries, oldest_lookup

DIMS = tuple(DIMENSIONS)
# The wide streams: the topic of each, and the query that writes it.
WIDE_TOPICS = {"orders_typed": ("dwd_order", "changes"), "order_detail_wide": ("dwd_order_detail", "changes"),
               "goods_wide": ("dwd_goods", "changes"), "click_log_wide": ("dwd_click_log", "clicks"),
               "cart_wide": ("dwd_cart", "carts"), "comments_wide": ("dwd_comments", "reviews")}
OUTPUTS = ["dimension_sync", "order_detail_store", *WIDE_TOPICS]
LARGE_BATCH = 10_000  # messages from which a batch is worth a shuffle to keep every core busy


def stored_lines(detail: DataFrame) -> DataFrame:
    """Widened order lines as the keyed table holds them: with the mark that :func:`complete_lines` sets."""
    return detail.select(*ORDER_DETAIL_COLUMNS, "pos", "found", F.lit(False).alias("repaired"))


def spread(batch: DataFrame) -> DataFrame:
    """A large batch, dealt out evenly to at least as many tasks as there are cores.

    It may have arrived in a few topic partitions, or in a file that many tasks
    share but only one can read. Small batches stay as they are, so that their outputs have few files.
    """
    if batch.limit(LARGE_BATCH).count() < LARGE_BATCH:
        return batch
    return batch.repartition(max(batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions()))


def rejected_payload(parsed: DataFrame, payload: str) -> DataFrame:
    """Parsed messages that keep their text only where it was rejected, so that a batch takes less room."""
    return parsed.withColumn(payload, F.when(F.col("reason").isNotNull(), F.col(payload)))


class Warehouse:
    """Locations and shared state of one warehouse deployment.

    ``sources`` and ``sink`` are the connectors of the topics to read and of the
    wide topics to publish; without them, topics are landed below ``base`` and
    published below ``out``. A query without stored offsets starts at ``start``.
    With ``upkeep_every``, the stored tables are compacted after so many change batches.
    """

    def __init__(self, spark: SparkSession, base: str, out: str, checkpoint: str, sources: Connector | None = None,
                 sink: Connector | None = None, start: str = "earliest", upkeep_every: int | None = None):
        self.upkeep_every = upkeep_every
        self.spark, self.base, self.out, self.checkpoint = spark, base, out.rstrip("/"), checkpoint.rstrip("/")
        self.sources, self.start_at = sources or landed_topics(base), start
        self.sink = sink or Connector("parquet", {"path": f"{self.out}/{{topic}}/batch_id={{batch}}"})
        self.marks = {name: storage.Mark(spark, f"{self.out}/_commits/{name}") for name in ("changes", "clicks", "carts", "reviews")}
        self.dims = {dim: storage.KeyedLog(spark, f"{self.out}/dim_entries/{dim}") for dim in DIMS}
        self.lines = storage.KeyedTable(spark, f"{self.out}/order_detail_store", "ogId")
        # Fail at start when the range table is missing; prepare it once per launch.
        self.ranges = checkpointed(iprange.prepare_ranges(require_table(spark, base, "ip_ranges")))

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def publish(self, name: str, rows: DataFrame, columns: list[str], batch_id: int) -> None:
        """Send wide rows to their topic, one JSON object each."""
        self.sink.write(storage.to_topic(rows, columns), WIDE_TOPICS[name][0], batch_id)

    # -- dimension state -------------------------------------------------
    def bootstrap(self) -> None:
        """Load the source snapshots as the lowest-position entries (batch -1), once."""
        for dim, log in self.dims.items():
            if not log.folders(upto=None)[0]:
                log.append(dimensions.source_entries(read_table(self.spark, self.base, dim), dim), -1)

    def entries(self, dim: str, upto: int | None = None) -> DataFrame:
        """Entries of one dimension up to a change batch, a change repeated in two batches counted once.

        Without ``upto`` only committed batches count: until then a restart may
        write a batch's files anew under a reader.
        """
        upto = self.marks["changes"].read()[0] if upto is None else upto
        return self.dims[dim].read(upto).dropDuplicates(["dimension", "dimKey", "pos"])

    @contextmanager
    def reading(self) -> Iterator[None]:
        """Keeps the files of the stored tables while their rows are in use, whatever upkeep does meanwhile."""
        with ExitStack() as logs:
            for log in (*self.dims.values(), self.lines):
                logs.enter_context(log.reading())
            yield

    def upkeep(self, retention_hours: float = 24) -> None:
        """Keep the stored tables small: one row per order line, and the dimension entries still needed.

        Those are the latest entry of every key and all that a lookup as of the
        last ``retention_hours`` needs. Run it whenever batches have piled up.
        """
        batch, newest = self.marks["changes"].read()
        keep_from = oldest_lookup(newest, retention_hours)
        for log in self.dims.values():
            log.compact(lambda history: needed_entries(history, keep_from), upto=batch)
        if batch >= 0:
            self.lines.merge(upto=batch)

    def repair(self) -> None:
        """Complete stored order lines whose product, shop, category or region has become known since they arrived.

        The new rows are published with the table's next version, so this waits for a change batch after the last one.
        """
        batch, _ = self.marks["changes"].read()
        with self.reading():
            versions = {dim: dimensions.position_versions(self.entries(dim, batch)) for dim in ORDER_DETAIL_DIMS}
            self.lines.merge(batch, lambda stored: complete_lines(stored, versions))

    # -- change topic ----------------------------------------------------
    def change_batch(self, batch: DataFrame, batch_id: int) -> None:
        done, newest = self.marks["changes"].read()
        if batch_id <= done:
            return
        with self.reading():
            newest = self.write_changes(batch, batch_id, newest)
        self.marks["changes"].move(batch_id, newest)
        if self.upkeep_every and (batch_id + 1) % self.upkeep_every == 0:
            self.upkeep()

    def write_changes(self, batch: DataFrame, batch_id: int, newest: int | None) -> int | None:
        """Write all outputs of one change batch; returns the greatest execute time so far."""
        seen = Observation()
        decoded = decode_messages(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counted = decoded.observe(seen, F.max(F.when(F.col("reason").isNull(), F.col("executeTime"))).alias("newest"))
            storage.write_batch(counted.where(F.col("reason").isNotNull())
                                .select("msgPartition", "msgOffset", "msgTime", "value", "reason"),
                                self.path("change_rejects"), batch_id)
            changes = cdc.with_position(decoded.where(F.col("reason").isNull()))
            # 1. Commit this batch's dimension changes before any fact is enriched.
            for dim in DIMS:
                self.dims[dim].append(dimensions.change_entries(changes, dim), batch_id)
            entries = {dim: self.entries(dim, batch_id) for dim in set(ORDER_DETAIL_DIMS) | set(GOODS_DIMS)}
            # 2. Orders.
            orders = typed_orders(changes).persist(StorageLevel.MEMORY_AND_DISK)
            self.publish("orders_typed", orders.where(F.col("reason").isNull()), [c for c, _ in ORDER_COLUMNS], batch_id)
            # 3. Order detail: one computation feeds the topic and the keyed table.
            lines = typed_order_goods(changes)
            accepted = lines.where(F.col("reason").isNull()).drop("reason")
            ordered = entries | {"goods": dimensions.of_keys(entries["goods"], accepted, "goodsId")}
            detail = widen_order_lines(accepted, {d: dimensions.position_versions(ordered[d]) for d in ORDER_DETAIL_DIMS}
                                       ).persist(StorageLevel.MEMORY_AND_DISK)
            self.publish("order_detail_wide", detail, ORDER_DETAIL_COLUMNS, batch_id)
            self.lines.append(stored_lines(detail), batch_id)
            # 4. Goods.
            goods = goods_changes(changes)
            wide = widen_goods(goods.where(F.col("reason").isNull()), {d: dimensions.position_versions(entries[d]) for d in GOODS_DIMS})
            self.publish("goods_wide", wide, GOODS_WIDE_COLUMNS, batch_id)
            rejects = (orders.where(F.col("reason").isNotNull()).select(F.lit("orders").alias("tableName"), "msgPartition", "msgOffset", "reason")
                       .unionByName(lines.where(F.col("reason").isNotNull()).select(F.lit("order_goods").alias("tableName"), "msgPartition", "msgOffset", "reason"))
                       .unionByName(goods.where(F.col("reason").isNotNull()).select(F.lit("goods").alias("tableName"), "msgPartition", "msgOffset", "reason")))
            storage.write_batch(rejects, self.path("row_rejects"), batch_id)
            detail.unpersist()
            orders.unpersist()
            return max((time for time in (newest, seen.get["newest"]) if time is not None), default=None)
        finally:
            decoded.unpersist()

    # -- text topics -----------------------------------------------------
    def versions_for(self, events: DataFrame, dims) -> dict[str, DataFrame]:
        """Dimensions by event time; of the products, by far the largest, only those that the events name."""
        entries = {dim: self.entries(dim) for dim in dims}
        entries["goods"] = dimensions.of_keys(entries["goods"], events, "goodsId")
        return {dim: dimensions.time_versions(history) for dim, history in entries.items()}

    def click_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.marks["clicks"].reaches(batch_id):
            return
        rows = rejected_payload(widen_clicks(parse_access_log(spread(batch)), self.ranges), "line")
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.publish("click_log_wide", rows.where(F.col("reason").isNull()), CLICK_COLUMNS, batch_id)
        storage.write_batch(rows.where(F.col("reason").isNotNull()).select(
            F.lit("access_log").alias("topic"), "msgPartition", "msgOffset", F.col("line").alias("payload"), "reason"),
            self.path("event_rejects/access_log"), batch_id)
        self.marks["clicks"].move(batch_id)
        rows.unpersist()

    def cart_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.marks["carts"].reaches(batch_id):
            return
        events = rejected_payload(parse_cart_events(spread(batch)), "json").persist(StorageLevel.MEMORY_AND_DISK)
        accepted = events.where(F.col("reason").isNull())
        with self.reading():
            wide = widen_carts(accepted, self.versions_for(accepted, CART_DIMS), self.ranges)
            self.publish("cart_wide", wide, CART_COLUMNS, batch_id)
        storage.write_batch(events.where(F.col("reason").isNotNull()).select(
            F.lit("cart_messages").alias("topic"), "msgPartition", "msgOffset", F.col("json").alias("payload"), "reason"),
            self.path("event_rejects/cart_messages"), batch_id)
        self.marks["carts"].move(batch_id)
        events.unpersist()

    def review_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.marks["reviews"].reaches(batch_id):
            return
        events = rejected_payload(parse_comment_events(spread(batch)), "json").persist(StorageLevel.MEMORY_AND_DISK)
        accepted = events.where(F.col("reason").isNull())
        with self.reading():
            f = lookup_at_time(accepted, self.versions_for(accepted, ["goods"])["goods"], F.col("goodsId"), F.col("timestamp"),
                               "g", ["goodsName", "shopId"])
            wide = f.select(*[c for c in REVIEW_FIELDS if c not in ("goodsId", "timestamp")],
                            normalize_epoch_time(F.col("timestamp")).alias("createTime"), "goodsId",
                            found_or("g", "goodsName", "").alias("goodsName"),
                            found_or("g", "shopId", 0).cast("bigint").alias("shopId"))
            self.publish("comments_wide", wide, COMMENT_COLUMNS, batch_id)
        storage.write_batch(events.where(F.col("reason").isNotNull()).select(
            F.lit("review_messages").alias("topic"), "msgPartition", "msgOffset", F.col("json").alias("payload"), "reason"),
            self.path("event_rejects/review_messages"), batch_id)
        self.marks["reviews"].move(batch_id)
        events.unpersist()

    # -- launching ---------------------------------------------------------
    def start(self, name: str, topic: str, handler, trigger: dict):
        messages = as_messages(self.sources.stream(self.spark, topic, self.start_at), TOPIC_PAYLOAD[topic])
        writer = (messages.writeStream.queryName(f"{name}-{id(self)}").foreachBatch(handler)
                  .option("checkpointLocation", f"{self.checkpoint}/{name}"))
        return writer.trigger(**trigger).start()

    def run_changes(self) -> None:
        """Work through the landed changes only (dimension sync, orders, order detail, goods)."""
        self.bootstrap()
        self.start("changes", "change_messages", self.change_batch, {"availableNow": True}).awaitTermination()

    def start_events(self, trigger: dict) -> list:
        return [self.start("clicks", "access_log", self.click_batch, trigger),
                self.start("carts", "cart_messages", self.cart_batch, trigger),
                self.start("reviews", "review_messages", self.review_batch, trigger)]

    def run(self) -> None:
        """Work through everything landed so far, then return.

        The change topic is drained first, so event jobs see every committed dimension change.
        """
        self.run_changes()
        for query in self.start_events({"availableNow": True}):
            query.awaitTermination()

    def start_live(self, interval: str = "5 seconds") -> list:
        """Start all four queries side by side; they take up new messages every ``interval`` until stopped."""
        self.bootstrap()
        trigger = {"processingTime": interval}
        return [self.start("changes", "change_messages", self.change_batch, trigger), *self.start_events(trigger)]

    # -- results -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The messages of one wide topic, of committed batches only where the sink keeps batches apart."""
        topic, query = WIDE_TOPICS[name]
        rows = self.sink.read(self.spark, topic)
        if "batch_id" in rows.columns:
            rows = rows.where(F.col("batch_id") <= self.marks[query].read()[0])
        return rows.select("value")

    def dimension_sync(self) -> DataFrame:
        out = None
        for dim in DIMS:
            part = dimensions.current(self.entries(dim).withColumn("attrs", F.to_json("attrs"))).select(
                "dimension", "dimKey", "name", "parentKey")
            out = part if out is None else out.unionByName(part)
        return out

    def order_detail_store(self) -> DataFrame:
        return self.lines.latest(self.marks["changes"].read()[0]).select(*ORDER_DETAIL_COLUMNS)

    def stored_tables(self) -> DataFrame:
        """Per stored table, the rows that a reader finds and the rows that its files hold."""
        upto = self.marks["changes"].read()[0]
        tables = {dim: (dimensions.current(self.entries(dim)), log.read(upto)) for dim, log in self.dims.items()}
        tables["order_detail"] = self.order_detail_store(), self.lines.read(upto)
        counts = [rows.groupBy().agg(F.lit(name).alias("tableName"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"))
                  for name, pair in tables.items() for kind, rows in zip(("read", "stored"), pair)]
        return reduce(DataFrame.unionByName, counts).groupBy("tableName").agg(
            F.max(F.when(F.col("kind") == "read", F.col("rows"))).alias("readRows"),
            F.max(F.when(F.col("kind") == "stored", F.col("rows"))).alias("storedRows"))

    def output(self, name: str) -> DataFrame:
        if name == "dimension_sync":
            return self.dimension_sync()
        if name == "order_detail_store":
            return self.order_detail_store()
        return self.table(name)

    def row_counts(self) -> DataFrame:
        """One row per output with its row count (evaluated lazily by Spark)."""
        parts = [self.output(name).groupBy().count().select(F.lit(name).alias("output"),
                                                            F.col("count").alias("rows")) for name in OUTPUTS]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def run_with_retry(action, attempts: int = 2, pause: float = 1.0):
    """Run ``action``; after a failure pause and restart once from the same checkpoints."""
    for attempt in range(attempts):
        try:
            return action()
        except Exception:
            if attempt + 1 == attempts:
                raise
            time.sleep(pause)


class LiveWarehouse:
    """A warehouse that keeps running. ``queries`` are the handles of its streaming queries.

    When a query fails, all are stopped and started again once, after a pause,
    from their checkpoints. :meth:`watch` does this while it waits.
    """

    def __init__(self, house: Warehouse, interval: str = "5 seconds", restarts: int = 1, pause: float = 1.0):
        self.house, self.interval, self.restarts, self.pause = house, interval, restarts, pause
        self.queries = house.start_live(interval)

    def watch(self, seconds: float | None = None) -> None:
        """Supervise the queries for ``seconds``, or until they are stopped; raises when restarts are used up."""
        end = None if seconds is None else time.monotonic() + seconds
        while end is None or time.monotonic() < end:
            failure = next((error for query in self.queries if (error := query.exception())), None)
            if failure is not None:
                self.stop()
                if self.restarts == 0:
                    raise failure
                self.restarts -= 1
                time.sleep(self.pause)
                self.queries = self.house.start_live(self.interval)
            elif not any(query.isActive for query in self.queries):
                return
            time.sleep(0.2)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def launch_warehouse(spark: SparkSession, base: str, out: str, checkpoint: str,
                     interval: str = "5 seconds", sources: Connector | None = None,
                     sink: Connector | None = None, start: str = "latest", upkeep_every: int = 100) -> LiveWarehouse:
    """Start every warehouse job as a live stream, from the connector ``sources`` to the connector ``sink``."""
    return LiveWarehouse(Warehouse(spark, base, out, checkpoint, sources, sink, start, upkeep_every), interval)


def warehouse_run(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run every warehouse job once over the landed topics and report each output's row count."""
    out = out or scratch_dir(spark, "warehouse-out")
    checkpoint = checkpoint or scratch_dir(spark, "warehouse-ckpt")
    house = Warehouse(spark, base, out, checkpoint)
    run_with_retry(house.run)
    return house.row_counts()


def publish_wide_topics(spark: SparkSession, base: str, sources: Connector | None = None, sink: Connector | None = None,
                        start: str = "earliest") -> DataFrame:
    """Run every job from the connector ``sources`` to the connector ``sink``; returns what the wide topics then hold.

    One row per message: its ``topic`` and ``value``, a JSON object without the row's null fields.
    """
    house = Warehouse(spark, base, scratch_dir(spark, "publish-out"), scratch_dir(spark, "publish-ckpt"), sources, sink, start)
    run_with_retry(house.run)
    parts = [house.table(name).select(F.lit(topic).alias("topic"), "value") for name, (topic, _) in WIDE_TOPICS.items()]
    return reduce(DataFrame.unionByName, parts)


def order_detail_repair(spark: SparkSession, base: str) -> DataFrame:
    """Store every order line as it was widened, complete the table, and return it with the mark ``repaired``."""
    table = storage.KeyedTable(spark, f"{scratch_dir(spark, 'order-detail-repair')}/table", "ogId")
    table.append(stored_lines(order_detail_rows(spark, base)), 0)
    versions = position_versions(spark, base, ORDER_DETAIL_DIMS)
    table.merge(change=lambda stored: complete_lines(stored, versions))
    return table.latest().select(*ORDER_DETAIL_COLUMNS, "repaired")


def order_detail_fanout(spark: SparkSession, base: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Per ogId: rows published to the order-detail topic and whether the keyed table holds it.

    Both sinks are fed from one persisted computation per batch, so every
    published line has a stored row and the stored row is the last published
    one in position order.
    """
    out = out or scratch_dir(spark, "fanout-out")
    checkpoint = checkpoint or scratch_dir(spark, "fanout-ckpt")
    house = Warehouse(spark, base, out, checkpoint)
    run_with_retry(lambda: house.run_changes())
    published = (house.table("order_detail_wide")
                 .select(F.get_json_object("value", "$.ogId").cast("bigint").alias("ogId"))
                 .groupBy("ogId").agg(F.count(F.lit(1)).alias("published")))
    stored = house.order_detail_store().select("ogId", F.lit(1).alias("stored"))
    return published.join(stored, "ogId", "full").select(
        "ogId", F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
        F.coalesce("stored", F.lit(0)).cast("int").alias("stored"))
