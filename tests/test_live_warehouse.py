"""The warehouse as a live stream, and compaction of its keyed log."""

from pyspark.sql import functions as F

from tidemart.plans.order_detail import order_detail_store
from tidemart.streaming.warehouse import LARGE_BATCH, LiveWarehouse, Warehouse

TABLES = ("goods", "shops", "goods_cats", "shop_cats", "org", "ip_ranges",
          "change_messages", "access_log", "cart_messages", "review_messages")


class StopsOnce(Warehouse):
    """Fails in the first click batch, between its two output writes."""

    failed = False

    def path(self, name):
        if name == "event_rejects/access_log" and not self.failed:
            self.failed = True
            raise RuntimeError("stopped on purpose")
        return super().path(name)


def wait_for(live, done, seconds=90):
    for _ in range(seconds):
        live.watch(1)
        if done():
            return
    raise AssertionError("the warehouse did not get there in time")


def test_live_run_restarts_once_and_takes_up_new_messages(spark, data_dir, tmp_path):
    base = str(tmp_path / "in")
    for name in TABLES:
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(300).write.parquet(f"{base}/{name}.parquet")
    house = StopsOnce(spark, base, str(tmp_path / "out"), str(tmp_path / "state"))
    live = LiveWarehouse(house, "1 second")
    done = lambda name, batch: lambda: house.marks[name].reaches(batch)
    try:
        for name in ("changes", "clicks", "carts", "reviews"):
            wait_for(live, done(name, 0))
        assert house.failed and live.restarts == 0
        before = house.table("click_log_wide").count()
        line = '- 198.51.100.9 - [01/Mar/2026:12:00:00 +0800] "GET /made-up HTTP/2.0" 200 - "-" "-"'  # made up for the test
        more = spark.read.parquet(f"{base}/access_log.parquet").limit(4).collect()
        spark.createDataFrame([(r.msgPartition, r.msgOffset + 10 ** 6, r.msgTime, line) for r in more],
                              "msgPartition int, msgOffset bigint, msgTime timestamp, line string").write.mode(
            "append").parquet(f"{base}/access_log.parquet")
        wait_for(live, done("clicks", 1))
        assert house.table("click_log_wide").count() == before + 4
    finally:
        live.stop()
    stored = sorted(map(str, house.order_detail_store().collect()))
    synced = sorted(map(str, house.dimension_sync().collect()))
    house.upkeep()
    assert stored and sorted(map(str, house.order_detail_store().collect())) == stored
    assert sorted(map(str, house.dimension_sync().collect())) == synced


def test_a_large_batch_from_one_file_keeps_every_core_busy(spark, data_dir, tmp_path):
    line = '- 198.51.100.9 - [01/Mar/2026:12:00:00 +0800] "GET /made-up HTTP/2.0" 200 - "-" "-"'  # made up for the test
    house = Warehouse(spark, data_dir, str(tmp_path / "out"), str(tmp_path / "state"))
    for batch_id, size in enumerate((LARGE_BATCH, 100)):
        house.click_batch(spark.range(0, size, 1, 1).select(
            F.lit(0).alias("msgPartition"), F.col("id").alias("msgOffset"), F.current_timestamp().alias("msgTime"), F.lit(line).alias("line")), batch_id)
    files = [len(list((tmp_path / "out" / "dwd_click_log" / f"batch_id={n}").glob("*.parquet"))) for n in range(2)]
    assert files == [spark.sparkContext.defaultParallelism, 1]
    assert house.table("click_log_wide").count() == LARGE_BATCH + 100
