"""Declared schemas of inputs and outputs. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T


# Change envelope: one changed row of one source table, as carried on the change topic.
ENVELOPE = T.StructType([
    T.StructField("logfileName", T.StringType()), T.StructField("logfileOffset", T.LongType()),
    T.StructField("executeTime", T.LongType()), T.StructField("schemaName", T.StringType()),
    T.StructField("tableName", T.StringType()), T.StructField("eventType", T.StringType()),
    T.StructField("columns", T.MapType(T.StringType(), T.StringType())),
    T.StructField("rowIndex", T.IntegerType()),
])

# Typed order row (orders table), in output order. Integer, double and text columns.
ORDER_COLUMNS = [
    ("orderId", "bigint"), ("orderNo", "string"), ("userId", "bigint"), ("orderStatus", "int"),
    ("goodsMoney", "double"), ("deliverType", "int"), ("deliverMoney", "double"),
    ("totalMoney", "double"), ("realTotalMoney", "double"), ("payType", "int"), ("isPay", "int"),
    ("areaId", "int"), ("areaIdPath", "string"), ("userName", "string"), ("userAddress", "string"),
    ("userPhone", "string"), ("orderScore", "int"), ("isInvoice", "int"),
    ("invoiceClient", "string"), ("orderRemarks", "string"), ("orderSrc", "int"),
    ("needPay", "double"), ("payRand", "int"), ("orderType", "int"), ("isRefund", "int"),
    ("isAppraise", "int"), ("cancelReason", "int"), ("rejectReason", "int"),
    ("rejectOtherReason", "string"), ("isClosed", "int"), ("goodsSearchKeys", "string"),
    ("orderunique", "string"), ("receiveTime", "string"), ("deliveryTime", "string"),
    ("tradeNo", "string"), ("dataFlag", "int"), ("createTime", "string"),
    ("settlementId", "int"), ("commissionFee", "double"), ("scoreMoney", "double"),
    ("useScore", "int"), ("orderCode", "string"), ("extraJson", "string"),
    ("orderCodeTargetId", "int"), ("noticeDeliver", "int"), ("invoiceJson", "string"),
    ("lockCashMoney", "double"), ("payTime", "string"), ("isBatch", "int"),
    ("totalPayFee", "int"), ("isFromCart", "string"),
]

# Order line fields picked from order_goods changes.
ORDER_GOODS_COLUMNS = [
    ("ogId", "bigint"), ("orderId", "bigint"), ("goodsId", "bigint"), ("goodsNum", "bigint"),
    ("goodsPrice", "double"),
]

# Goods change columns carried as text into the goods wide row (goodsId is typed).
GOODS_TEXT_COLUMNS = [
    "goodsSn", "productNo", "goodsName", "goodsImg", "shopId", "goodsType", "marketPrice",
    "shopPrice", "warnStock", "goodsStock", "goodsUnit", "goodsTips", "isSale", "isBest",
    "isHot", "isNew", "isRecom", "goodsCatIdPath", "brandId", "goodsDesc", "goodsStatus",
    "saleNum", "saleTime", "visitNum", "appraiseNum", "isSpec", "gallery", "goodsSeoKeywords",
    "illegalRemarks", "dataFlag", "createTime", "isFreeShipping", "goodsSerachKeywords",
    "modifyTime",
]

ORDER_DETAIL_COLUMNS = [
    "ogId", "orderId", "goodsId", "goodsNum", "goodsPrice", "goodsName", "shopId",
    "goodsThirdCatId", "goodsThirdCatName", "goodsSecondCatId", "goodsSecondCatName",
    "goodsFirstCatId", "goodsFirstCatName", "areaId", "shopName", "shopCompany", "cityId",
    "cityName", "regionId", "regionName",
]

GOODS_WIDE_COLUMNS = [
    "goodsId", "goodsSn", "productNo", "goodsName", "goodsImg", "shopId", "shopName",
    "goodsType", "marketPrice", "shopPrice", "warnStock", "goodsStock", "goodsUnit",
    "goodsTips", "isSale", "isBest", "isHot", "isNew", "isRecom", "goodsCatIdPath",
    "goodsThirdCatId", "goodsThirdCatName", "goodsSecondCatId", "goodsSecondCatName",
    "goodsFirstCatId", "goodsFirstCatName", "shopCatId1", "shopCatName1", "shopCatId2",
    "shopCatName2", "brandId", "goodsDesc", "goodsStatus", "saleNum", "saleTime", "visitNum",
    "appraiseNum", "isSpec", "gallery", "goodsSeoKeywords", "illegalRemarks", "dataFlag",
    "createTime", "isFreeShipping", "goodsSerachKeywords", "modifyTime", "cityId", "cityName",
    "regionId", "regionName",
]

CLICK_COLUMNS = [
    "uid", "ip", "requestTime", "requestMethod", "requestUrl", "requestProtocol",
    "requestStatus", "requestBodyBytes", "referer", "userAgent", "refererDomain", "province",
    "city", "requestDataTime",
]

CART_COLUMNS = [
    "goodsId", "userId", "count", "guid", "addTime", "ip", "goodsPrice", "goodsName",
    "goodsCat3", "goodsCat2", "goodsCat1", "shopId", "shopName", "shopProvinceId",
    "shopProvinceName", "shopCityId", "shopCityName", "clientProvince", "clientCity",
]

COMMENT_COLUMNS = [
    "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
    "createTime", "goodsId", "goodsName", "shopId",
]

# The five dimensions: source table, key column, name column, parent column,
# and the typed projection each keeps (key first).
DIMENSIONS = {
    "goods": {"key": "goodsId", "name": "goodsName", "parent": "shopId",
              "typed": [("goodsId", "bigint"), ("goodsName", "string"), ("shopId", "bigint"),
                        ("goodsCatId", "int"), ("shopPrice", "double")]},
    "shops": {"key": "shopId", "name": "shopName", "parent": "areaId",
              "typed": [("shopId", "int"), ("areaId", "int"), ("shopName", "string"),
                        ("shopCompany", "string")]},
    "goods_cats": {"key": "catId", "name": "catName", "parent": "parentId",
                   "typed": [("catId", "string"), ("parentId", "string"), ("catName", "string"),
                             ("cat_level", "string")]},
    "shop_cats": {"key": "catId", "name": "catName", "parent": "parentId",
                  "typed": [("catId", "string"), ("parentId", "string"), ("catName", "string"),
                            ("catSort", "string")]},
    "org": {"key": "orgId", "name": "orgName", "parent": "parentId",
            "typed": [("orgId", "int"), ("parentId", "int"), ("orgName", "string"),
                      ("orgLevel", "int")]},
}

# Dimensions whose key must parse as an integer for a change to apply.
INTEGER_KEYED = {"goods", "shops", "org"}
