"""Column names and schemas of the fleet's raw feeds and typed pings."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven wire fields of one position report, in file order, as the feeds
# name them, and the column names used for them throughout this package.
WIRE_FIELDS = ("date", "time", "busID", "busLine", "latitude", "longitude", "speed")
RAW_COLUMNS = ("ping_date", "ping_time", "bus_id", "bus_line", "latitude", "longitude", "speed")
WIRE_TO_RAW = dict(zip(WIRE_FIELDS, RAW_COLUMNS))

# Typed ping: one timestamp, identifiers kept as text, coordinates and speed as doubles.
PING_COLUMNS = ("event_time", "bus_id", "bus_line", "latitude", "longitude", "speed")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

PING_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("bus_id", T.StringType(), True),
        T.StructField("bus_line", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("speed", T.DoubleType(), True),
    ]
)

LANDED_SCHEMA = T.StructType(PING_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])

# Daily log files as a table: the file a line came from and the line itself.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Message-bus records with the names used for them here; a Kafka source maps
# key, value, topic, partition, offset, timestamp, timestampType onto these.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("arrival_time", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)

AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType(), True),
        T.StructField("area_name", T.StringType(), True),
        T.StructField("min_lon", T.DoubleType(), True),
        T.StructField("max_lon", T.DoubleType(), True),
        T.StructField("min_lat", T.DoubleType(), True),
        T.StructField("max_lat", T.DoubleType(), True),
    ]
)

# Keys of a JSON message body: the seven wire fields plus the send time.
MESSAGE_KEYS = WIRE_FIELDS + ("ts",)
