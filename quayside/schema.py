"""The vessel static report record: field order, target widths and schemas."""

from pyspark.sql import types as T

# The 27 fields of a static report line, in file order.
STATIC_FIELDS = [
    "mmsi", "imo", "callSign", "shipName", "shipType", "shipLength",
    "shipBreadth", "fixingDevice", "eta", "draft", "destination",
    "deviceType", "countryCode", "receiveTime", "sourceId", "toBow",
    "toStern", "toPort", "toStarboard", "messageType", "baseStationId",
    "mixShipType", "dwt", "gt", "originalType", "shipTypeLabel",
    "shipTypeEnLabel",
]

# Target column widths that differ from the default of 32 (the key is 64).
_WIDE_OR_NARROW = {
    "callSign": 16, "shipName": 64, "destination": 128, "deviceType": 8,
    "originalType": 8, "shipTypeLabel": 64, "shipTypeEnLabel": 64,
}
DEFAULT_WIDTH = 32
FIELD_WIDTHS = {f: _WIDE_OR_NARROW.get(f, DEFAULT_WIDTH) for f in STATIC_FIELDS}
KEY_WIDTH = 64

# Target table: the row key first, then the 27 report fields, all strings.
TARGET_COLUMNS = ["id"] + STATIC_FIELDS

FIELD_SEPARATOR = "~"
MARKER = "y "
LOCAL_TIME_ZONE = "Asia/Shanghai"
RECEIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Highest piece count a line may have: 28, or 29 when the 29th is empty.
MAX_PIECES = 29

TARGET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TARGET_COLUMNS]
)

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("file_time", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])
