import datetime as dt

from pyspark.sql import functions as F

from tidemart.operators.envelope_codec import decode_messages, encode_envelopes, envelope_class

ENVELOPES = [
    ("mysql-bin.000001", 443, 1772323743205, "shopdb", "goods", "update", {"goodsId": "7", "goodsName": ""}, 0),
    ("mysql-bin.000002", 2 ** 40, 1, "shopdb", "order_goods", "delete", {"ogId": "1", "note": "名字 👍"}, 3),
    ("", 0, 0, "", "", "", {}, 0),
]
SCHEMA = ("logfileName string, logfileOffset bigint, executeTime bigint, schemaName string, tableName string, "
          "eventType string, columns map<string,string>, rowIndex int")


def landed(spark, values):
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(0, i, now, v) for i, v in enumerate(values)],
                                 "msgPartition int, msgOffset bigint, msgTime timestamp, value binary")


def test_encode_decode_round_trip(spark):
    encoded = encode_envelopes(spark.createDataFrame(ENVELOPES, SCHEMA)).collect()
    decoded = decode_messages(landed(spark, [bytes(r.value) for r in encoded])).orderBy("msgOffset").collect()
    assert all(r.reason is None for r in decoded)
    got = [(r.logfileName, r.logfileOffset, r.executeTime, r.schemaName, r.tableName, r.eventType,
            dict(r.columns), r.rowIndex) for r in decoded]
    assert got == ENVELOPES


def test_truncated_messages_are_rejected_but_field_boundaries_parse(spark):
    cls = envelope_class()
    msg = cls(logfileName="mysql-bin.000009", logfileOffset=77, tableName="orders")
    full = msg.SerializeToString()
    boundary = cls(logfileName="mysql-bin.000009").SerializeToString()
    # Deliberately corrupted bytes, made up for this test.
    cut_inside = full[:-3]
    bad_utf8 = b"\x1a\x02\xff\xfe"
    rows = decode_messages(landed(spark, [full, boundary, cut_inside, bad_utf8, b""])).orderBy("msgOffset").collect()
    assert [r.reason is None for r in rows] == [True, True, False, False, True]
    assert rows[1].logfileName == "mysql-bin.000009" and rows[1].logfileOffset == 0
    assert rows[2].value is not None and rows[2].reason
    assert rows[4].tableName == "" and rows[4].rowIndex == 0
    total = decode_messages(landed(spark, [full, cut_inside])).where(F.col("reason").isNull()).count()
    assert total == 1
