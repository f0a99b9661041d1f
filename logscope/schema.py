"""The bid-log record layout.

A raw bid-log line is 85 comma-separated fields with no quoting and no
header.  The typed table keeps the same 85 fields by name.  The layout is
defined once here; the parser, the quality checks and the reports all read
it from this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of a bid-log line, in field order (position 0 first).
AD_LOG_FIELD_NAMES: tuple[str, ...] = (
    "sessionid", "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid",
    "sdkversion", "adplatformkey", "putinmodeltype", "requestmode", "adprice",
    "adppprice", "requestdate", "ip", "appid", "appname",
    "uuid", "device", "client", "osversion", "density",
    "pw", "ph", "longitude", "lat", "provincename",
    "cityname", "ispid", "ispname", "networkmannerid", "networkmannername",
    "iseffective", "isbilling", "adspacetype", "adspacetypename", "devicetype",
    "processnode", "apptype", "district", "paymode", "isbid",
    "bidprice", "winprice", "iswin", "cur", "rate",
    "cnywinprice", "imei", "mac", "idfa", "openudid",
    "androidid", "rtbprovince", "rtbcity", "rtbdistrict", "rtbstreet",
    "storeurl", "realip", "isqualityapp", "bidfloor", "aw",
    "ah", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
    "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
    "androididsha1", "uuidunknow", "userid", "iptype", "initbidprice",
    "adpayment", "agentrate", "lomarkrate", "adxrate", "title",
    "keywords", "tagid", "callbackdate", "channelid", "mediatype",
)

# Positions of the 32-bit integer fields.
INT_POSITIONS: frozenset[int] = frozenset(
    (1, 2, 3, 4, 7, 8, 17, 20, 21, 26, 28, 30, 31, 32, 34, 35, 36, 38, 39, 42, 57, 59, 60, 73, 84)
)
# Positions of the double fields.
DOUBLE_POSITIONS: frozenset[int] = frozenset((9, 10, 40, 41, 44, 45, 58, 74, 75, 76, 77, 78))

# Older copies of the layout call field 22 by these names.
LONGITUDE_ALIASES: tuple[str, ...] = ("long", "long1")

# The strict loader keeps pw and ph as text and does not validate them.
STRICT_UNCHECKED: frozenset[str] = frozenset(("pw", "ph"))

AD_LOG_WIDTH = len(AD_LOG_FIELD_NAMES)


def field_type(pos: int) -> str:
    """'int', 'double' or 'string' for the field at ``pos``."""
    if pos in INT_POSITIONS:
        return "int"
    if pos in DOUBLE_POSITIONS:
        return "double"
    return "string"


def numeric_fields() -> list[tuple[int, str, str]]:
    """(position, name, 'int' | 'double') for every numeric field, in field order."""
    return [
        (pos, name, field_type(pos))
        for pos, name in enumerate(AD_LOG_FIELD_NAMES)
        if field_type(pos) != "string"
    ]


def ad_log_schema() -> T.StructType:
    """The typed bid-log schema: text as string, ints as int, doubles as double."""
    spark_types = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}
    return T.StructType(
        [T.StructField(name, spark_types[field_type(pos)], True) for pos, name in enumerate(AD_LOG_FIELD_NAMES)]
    )


assert AD_LOG_WIDTH == 85
