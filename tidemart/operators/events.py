"""Parsing of the landed text topics into typed rows, with a reject reason.

Every parser returns one row per input row: accepted rows have a null
``reason``; rejected rows keep their payload and say why. Everything runs as
JVM expressions (regular expressions and ``from_json``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.times import EPOCH_RANGE

# user host ident [time] "method url protocol" status bytes "referer" "agent";
# user comes before host, a backslash escapes the next character in quoted fields.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^" ]+)" (\d{3}) (\d+|-) '
    r'"((?:[^"\\]++|\\.)*+)" "((?:[^"\\]++|\\.)*+)"\z'
)
ACCESS_LOG_FIELDS = ["uid", "ip", "ident", "requestTime", "requestMethod", "requestUrl",
                     "requestProtocol", "requestStatus", "requestBodyBytes", "referer", "userAgent"]

CART_FIELDS = ["addTime", "count", "goodsId", "guid", "ip", "userId"]
COMMENT_FIELDS = ["userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
                  "goodsId", "timestamp"]
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
EPOCH_TEXT = r"^-?[0-9]+\z"
TOPIC_COLUMNS = ["msgPartition", "msgOffset"]


def dash_to_null(col: Column) -> Column:
    return F.when(col != "-", col)


def _log_fields(line: Column, quoted: Column) -> Column:
    """The fields of an access-log line as an array; null where the line has another shape.

    ``quoted`` is the line cut at its quotes. With six quotes and no backslash
    they can only be those around the request, the referer and the agent, so
    the short texts between them are matched and cut at their spaces. Only
    other lines are matched as a whole.
    """
    piece = [F.get(quoted, F.lit(i)) for i in range(7)]
    fits = (piece[0].rlike(r"^\S+ \S+ \S+ \[[^\]]+\] \z") & piece[1].rlike(r"^\S+ \S+ [^ ]+\z")
            & piece[2].rlike(r"^ \d{3} (\d+|-) \z") & (piece[4] == " ") & (piece[6] == ""))
    client, request, status = F.split(piece[0], " ", 4), F.split(piece[1], " "), F.split(piece[2], " ")
    bracketed = F.get(client, F.lit(3))
    cut = F.array(*[F.get(client, F.lit(i)) for i in range(3)], F.substring(bracketed, F.lit(2), F.length(bracketed) - 3),
                  *[F.get(request, F.lit(i)) for i in range(3)], F.get(status, F.lit(1)), F.get(status, F.lit(2)),
                  piece[3], piece[5])
    matched = F.array(*[F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1) for i in range(len(ACCESS_LOG_FIELDS))])
    plain = ~line.contains("\\") & (F.size(quoted) == 7)
    return F.when(plain, F.when(fits, cut)).when(line.rlike(ACCESS_LOG_PATTERN), matched)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Split access-log ``line`` into ten fields; other shapes are rejected."""
    line = F.col("line")
    quoted = lines.select(*TOPIC_COLUMNS, "msgTime", "line", F.split(line, '"', -1).alias("_quoted"))
    # As a generated row the fields are found once, however often they are used.
    found = quoted.select(*TOPIC_COLUMNS, "msgTime", "line",
                          F.explode(F.array(_log_fields(line, F.col("_quoted")))).alias("_fields"))
    part = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(ACCESS_LOG_FIELDS)}
    changed = {"uid": dash_to_null(part["uid"]), "referer": dash_to_null(part["referer"]), "userAgent": dash_to_null(part["userAgent"]),
               "requestBodyBytes": F.when(part["requestBodyBytes"] == "-", F.lit("0")).otherwise(part["requestBodyBytes"])}
    reason = (F.when(line.isNull() | (line == ""), F.lit("empty line"))
              .when(F.col("_fields").isNull(), F.lit("line does not match the log format")))
    return found.select(*TOPIC_COLUMNS, "msgTime", "line",
                        *[changed.get(name, part[name]).alias(name) for name in ACCESS_LOG_FIELDS if name != "ident"],
                        reason.alias("reason"))


def _json_object(payload: Column, fields) -> Column:
    """The fields of a text that is one JSON object; null for any other text.

    Read as the only element of an array, so that content behind the object
    shows, unless that closes the array. Texts that could are also read as the
    value of a field, where they can't.
    """
    schema = "array<struct<" + ", ".join(f"`{name}`: string" for name in fields) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), schema, {"allowSingleQuotes": "false"})
    field = F.from_json(F.concat(F.lit('{"field":'), payload, F.lit("}")), "field string, _corrupt_record string",
                        {"allowSingleQuotes": "false"})
    whole = ~payload.contains("]") | field.getField("_corrupt_record").isNull()
    return F.when((F.size(parsed) == 1) & whole, F.get(parsed, F.lit(0)))


def _with_object(messages: DataFrame, fields) -> DataFrame:
    """Add ``_object``, the fields of the JSON text. As a generated row they are read once, however often they are used."""
    return messages.select(*TOPIC_COLUMNS, "msgTime", "json", F.explode(F.array(_json_object(F.col("json"), fields))).alias("_object"))


def _epoch_millis(text: Column) -> Column:
    """An integer text as epoch milliseconds; null outside the years 1 to 9999."""
    millis = F.when(text.rlike(EPOCH_TEXT), text.try_cast("bigint"))
    return F.when(millis.between(*EPOCH_RANGE), millis)


def _object_problem(payload: Column, parsed: Column) -> Column:
    trimmed = F.btrim(payload, F.lit(" \t\r\n"))
    return (F.when(payload.isNull() | (trimmed == ""), F.lit("empty payload"))
            .when(~(trimmed.startswith("{") & trimmed.endswith("}")), F.lit("not a JSON object"))
            .when(parsed.isNull(), F.lit("malformed JSON")))


def parse_cart_events(messages: DataFrame) -> DataFrame:
    """Structure cart JSON (``json``) into goodsId, userId, count, guid, addTime, ip."""
    parsed = F.col("_object")
    count_text = parsed.getField("count")
    add_text = parsed.getField("addTime")
    count = F.when(count_text.rlike(INTEGER_TEXT), count_text.try_cast("int"))
    add_time = _epoch_millis(add_text)
    reason = F.coalesce(
        _object_problem(F.col("json"), parsed),
        F.when(add_text.isNull(), F.lit("missing addTime")),
        F.when(add_time.isNull(), F.lit("bad addTime")),
        F.when(count_text.isNotNull() & count.isNull(), F.lit("bad count")))
    return _with_object(messages, CART_FIELDS).select(
        *TOPIC_COLUMNS, "msgTime", "json",
        parsed.getField("goodsId").alias("goodsId"), parsed.getField("userId").alias("userId"),
        count.alias("count"), parsed.getField("guid").alias("guid"), add_time.alias("addTime"),
        parsed.getField("ip").alias("ip"), reason.alias("reason"))


def parse_comment_events(messages: DataFrame) -> DataFrame:
    """Structure review JSON (``json``) into the eight review fields."""
    parsed = F.col("_object")
    star_text = parsed.getField("starScore")
    ts_text = parsed.getField("timestamp")
    star = F.when(star_text.rlike(INTEGER_TEXT), star_text.try_cast("int"))
    ts = _epoch_millis(ts_text)
    reason = F.coalesce(
        _object_problem(F.col("json"), parsed),
        F.when(ts_text.isNull(), F.lit("missing timestamp")),
        F.when(ts.isNull(), F.lit("bad timestamp")),
        F.when(star_text.isNotNull() & star.isNull(), F.lit("bad starScore")))
    def text(name: str) -> Column:
        return parsed.getField(name).alias(name)

    return _with_object(messages, COMMENT_FIELDS).select(
        *TOPIC_COLUMNS, "msgTime", "json",
        text("userId"), text("userName"), text("orderGoodsId"), star.alias("starScore"),
        text("comments"), text("assetsViedoJSON"), text("goodsId"), ts.alias("timestamp"),
        reason.alias("reason"))
