import re

from tidemart.operators.events import ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN, parse_access_log, parse_cart_events, parse_comment_events

# Log lines below are invented for the test.
GOOD = ('member-7 192.0.2.44 - [17/Feb/2026:08:05:09 -0300] "PUT /basket/items?line=3 HTTP/2" 202 81 '
        '"https://shop.example.net/basket" "TestAgent/3.1 (unit)"')
DASHES = '- 198.51.100.7 - [01/Mar/2026:12:00:00 +0800] "POST /goods/100001.html HTTP/2.0" 200 - "-" "-"'
ESCAPED = ('u1 10.0.0.1 - [01/Mar/2026:00:00:00 +0800] "GET / HTTP/1.1" 200 5 "-" '
           '"agent \\"quoted\\" ' + "x" * 20000 + '"')
BAD = ["", "GET / HTTP/1.1", GOOD.replace(" 192.", "  192."), GOOD[:-20],
       'u 1.2.3.4 - [01/Mar/2026:00:00:00 +0800] GET / HTTP/1.1 200 5 "-" "-"',
       GOOD + "\n", GOOD + "\r\n", ESCAPED + "\n", GOOD.replace(" 202 ", " 2020 "), GOOD.replace("] ", "]"), GOOD + '"',
       GOOD.replace("HTTP/2", "HTTP 2"), GOOD.replace('81 "', '81  "'), GOOD.replace('" "', '""'), GOOD.replace("- [", "[")]


def frame(spark, payloads, column):
    import datetime as dt
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(0, i, now, p) for i, p in enumerate(payloads)],
                                 f"msgPartition int, msgOffset bigint, msgTime timestamp, {column} string")


def test_access_log_fields_and_rejects(spark):
    rows = parse_access_log(frame(spark, [GOOD, DASHES, ESCAPED] + BAD, "line")).orderBy("msgOffset").collect()
    good, dashes, escaped = rows[:3]
    assert good.reason is None and good.uid == "member-7" and good.ip == "192.0.2.44"
    assert good.requestStatus == "202" and good.requestTime == "17/Feb/2026:08:05:09 -0300"
    assert good.referer == "https://shop.example.net/basket" and good.requestBodyBytes == "81"
    assert dashes.uid is None and dashes.referer is None and dashes.userAgent is None
    assert dashes.requestBodyBytes == "0"
    assert escaped.reason is None and escaped.userAgent.startswith('agent \\"quoted\\"')
    assert all(r.reason for r in rows[3:])
    assert len(rows) == 3 + len(BAD)


def test_access_log_fields_equal_one_pattern(spark):
    odd = [GOOD, DASHES, ESCAPED, *BAD, GOOD.replace("PUT", 'P"T'), GOOD.replace("member-7", 'a"b"'), GOOD.replace("- [", "a[ [["),
           GOOD.replace("-0300", "\t \n"), GOOD.replace("HTTP/2", "HTTP\t2"), GOOD.replace("(unit)", "\n[x] y"), GOOD.replace("81", "-")]
    pattern = re.compile(ACCESS_LOG_PATTERN.replace(r"\z", r"\Z"), re.ASCII)
    for row in parse_access_log(frame(spark, odd, "line")).collect():
        match = pattern.match(row.line)
        want = [g for i, g in enumerate(match.groups()) if i != 2] if match else None
        got = [row[name] for name in ACCESS_LOG_FIELDS if name != "ident"] if row.reason is None else None
        assert (got and [g or "-" for g in got]) == (want and ["0" if i == 7 and w == "-" else w for i, w in enumerate(want)]), row.line


def test_cart_events(spark):
    payloads = [
        '{"userId":"u-5","ip":"192.0.2.8","goodsId":"7731","guid":"basket-2","count":4,"addTime":1771200000123}',
        '{"addTime":"1771200000123","count":"2","goodsId":88,"ip":null}',
        '{"addTime":1771200000123}',
        '{"addTime":1771200000123,"count":"many"}',
        '{"addTime":"soon","count":1}', '{"count":1}', '', 'null', '[{"addTime":1}]', '{"addTime":1,',
        '{"addTime":1771200000123,"count":1.5}', "{'addTime':1771200000123}", '{"addTime":5}{"addTime":6}',
        '{"addTime":5} junk}', '{"addTime":5},{"addTime":6}', '{"addTime":99999999999999999}', '\t{"addTime":5}\r\n',
        '{"addTime":5}],[{"addTime":6}', '{"addTime":5}]', '{"addTime":5}]}{"field":[{"a":1}', '{"addTime":5},"field":{"addTime":6}',
        '{"addTime":5,"more":[{"a":"}]"}]}', '{"addTime":"5\\n"}', '{"addTime":5,"count":"1\\n"}',
    ]
    rows = parse_cart_events(frame(spark, payloads, "json")).orderBy("msgOffset").collect()
    assert [r.reason is None for r in rows] == [True, True, True] + [False] * 13 + [True] + [False] * 4 + [True, False, False]
    assert rows[0]["count"] == 4 and rows[0].addTime == 1771200000123 and rows[0].goodsId == "7731"
    assert rows[1]["count"] == 2 and rows[1].goodsId == "88" and rows[1].ip is None
    assert rows[2]["count"] is None


def test_comment_events(spark):
    payloads = [
        '{"userId":"1","userName":"Ｌｕｃｋｙ","orderGoodsId":"9","starScore":6,"comments":"  好 👍  ",'
        '"assetsViedoJSON":"","goodsId":"100","timestamp":1772382157076}',
        '{"starScore":"0","timestamp":"1772382157076"}',
        '{"starScore":null,"timestamp":1772382157076}',
        '{"starScore":"five","timestamp":1772382157076}', '{}', '', '{"starScore":3,"timestamp":null}',
    ]
    rows = parse_comment_events(frame(spark, payloads, "json")).orderBy("msgOffset").collect()
    assert [r.reason is None for r in rows] == [True, True, True, False, False, False, False]
    assert rows[0].starScore == 6 and rows[0].comments == "  好 👍  " and rows[0].userName == "Ｌｕｃｋｙ"
    assert rows[1].starScore == 0 and rows[2].starScore is None
