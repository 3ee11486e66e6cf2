"""Message-bus records: decoding JSON bodies into pings, and publishing pings as messages.

A body is a JSON object with seven string fields (``date``, ``time``,
``busID``, ``busLine``, ``latitude``, ``longitude``, ``speed``) and ``ts``, the
send time in epoch seconds.  Three decoders serve different consumers:

* ``decode_messages`` (lenient) keeps every record; fields of a bad body are null;
* ``decode_strict`` keeps complete messages with usable measures, typed;
* ``decode_coerce`` keeps complete messages and turns unusable measures into 0
  and JSON null text into the word ``null``, the behaviour of older consumers.

``message_rejects`` lists what strict decoding drops, with the first reason.
All decoding is built-in ``from_json``: bodies are parsed as text fields, so
quoted numbers survive and no field can fail the whole record.  Every
function works on batch tables and on streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.parsing import blank_to_null, parse_decimal, parse_event_time
from fleetlens.schema import MESSAGE_KEYS

CORRUPT_FIELD = "_corrupt_body"
BODY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in MESSAGE_KEYS]
    + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
MEASURES = ("latitude", "longitude", "speed")
FIELD_TO_COLUMN = {
    "date": "date",
    "time": "time",
    "busID": "bus_id",
    "busLine": "bus_line",
    "latitude": "latitude",
    "longitude": "longitude",
    "speed": "speed",
}

REASON_MALFORMED = "malformed"
REASON_MISSING_KEY = "missing_key"
REASON_BAD_MEASURE = "bad_measure"


def body_text(value: str = "msg_value") -> Column:
    """The message value as UTF-8 text."""
    return F.col(value).cast("string")


def _with_body(messages: DataFrame, with_keys: bool) -> DataFrame:
    text = body_text()
    cols = [F.col("*"), text.alias("_body"), F.from_json(text, BODY_SCHEMA, JSON_OPTIONS).alias("_m")]
    if with_keys:
        cols.append(F.json_object_keys(text).alias("_keys"))
    return messages.select(*cols)


def _malformed() -> Column:
    """Whether the body is anything but one complete JSON object, white space around it aside."""
    body = F.col("_body")
    trimmed = F.trim(body, F.lit(" \t\r\n"))
    # The parser stops after the first object, and takes bare NaN and infinities, which JSON doesn't have.
    # Nothing can follow the object if the body's first closing brace is its last character.
    plain = trimmed.startswith("{") & (F.instr(trimmed, "}") == F.length(trimmed)) & ~trimmed.rlike("NaN|INF|Inf")
    # Else, only if nothing follows is the body both a list's one item and a field's value.
    items = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    fields = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return (
        F.col("_m").isNull()
        | F.col(f"_m.{CORRUPT_FIELD}").isNotNull()
        | ~trimmed.endswith("}")
        | F.when(plain, False).otherwise(~items.eqNullSafe(1) | fields.isNull())
    )


def _missing_key() -> Column:
    required = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    return F.size(F.array_except(required, F.coalesce(F.col("_keys"), F.array().cast("array<string>")))) > 0


def _finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < float("inf"))  # NaN counts as larger


def _bad_measure() -> Column:
    usable = None
    for m in MEASURES:
        ok = _finite(parse_decimal(F.col(f"_m.{m}")))
        usable = ok if usable is None else (usable & ok)
    return ~usable


def _ts() -> Column:
    return F.col("_m.ts").try_cast("bigint")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Lenient decode: one row per record with the wire fields as text.

    A field is null when its key is missing or holds JSON null; every field is
    null when the body is not a complete JSON object.
    """
    parsed = _with_body(messages, with_keys=False)
    ok = ~_malformed()
    fields = [F.when(ok, F.col(f"_m.{k}")).alias(c) for k, c in FIELD_TO_COLUMN.items()]
    return parsed.select(
        "msg_offset",
        *fields,
        F.when(ok, _ts()).alias("sent_at"),
        "arrival_time",
    )


def typed_messages(decoded: DataFrame) -> DataFrame:
    """Type leniently decoded messages like landed CSV pings (bad text becomes null)."""
    return decoded.select(
        "msg_offset",
        parse_event_time(F.col("date"), F.col("time")).alias("event_time"),
        blank_to_null("bus_id").alias("bus_id"),
        blank_to_null("bus_line").alias("bus_line"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("speed").alias("speed"),
        "sent_at",
        "arrival_time",
    )


def _classified(messages: DataFrame) -> DataFrame:
    parsed = _with_body(messages, with_keys=True)
    reason = (
        F.when(_malformed(), F.lit(REASON_MALFORMED))
        .when(_missing_key(), F.lit(REASON_MISSING_KEY))
        .when(_bad_measure(), F.lit(REASON_BAD_MEASURE))
    )
    return parsed.withColumn("_reason", reason)


STRICT_COLUMNS = (
    "msg_offset",
    "bus_id",
    "bus_line",
    "latitude",
    "longitude",
    "speed",
    "sent_at",
    "event_time",
    "arrival_time",
)


def _strict_columns() -> list[Column]:
    return [
        F.col("msg_offset"),
        F.col("_m.busID").alias("bus_id"),
        F.col("_m.busLine").alias("bus_line"),
        parse_decimal(F.col("_m.latitude")).alias("latitude"),
        parse_decimal(F.col("_m.longitude")).alias("longitude"),
        parse_decimal(F.col("_m.speed")).alias("speed"),
        _ts().alias("sent_at"),
        parse_event_time(F.col("_m.date"), F.col("_m.time")).alias("event_time"),
        F.col("arrival_time"),
    ]


def _strict_select(df: DataFrame) -> DataFrame:
    return df.select(*_strict_columns())


def decode_strict(messages: DataFrame) -> DataFrame:
    """Keep complete messages (all eight keys) whose measures read as finite doubles.

    Identifiers are copied exactly (JSON null stays null); no speed limit is
    applied; an unparsable GPS date-time gives a null ``event_time``.
    """
    return _strict_select(_classified(messages).where(F.col("_reason").isNull()))


def _coerced_measure(name: str) -> Column:
    value = parse_decimal(F.col(f"_m.{name}"))
    return F.when(_finite(value), value).otherwise(F.lit(0.0)).alias(name)


def decode_coerce(messages: DataFrame) -> DataFrame:
    """Keep complete messages; unusable measures become 0.0, JSON null text becomes ``null``."""
    kept = _with_body(messages, with_keys=True).where(~_malformed() & ~_missing_key())
    return kept.select(
        "msg_offset",
        F.coalesce(F.col("_m.busID"), F.lit("null")).alias("bus_id"),
        F.coalesce(F.col("_m.busLine"), F.lit("null")).alias("bus_line"),
        _coerced_measure("latitude"),
        _coerced_measure("longitude"),
        _coerced_measure("speed"),
        F.coalesce(_ts(), F.lit(0).cast("bigint")).alias("sent_at"),
        parse_event_time(F.col("_m.date"), F.col("_m.time")).alias("event_time"),
        "arrival_time",
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Records that strict decoding drops, each with the first rule it breaks."""
    return (
        _classified(messages)
        .where(F.col("_reason").isNotNull())
        .select("msg_offset", "arrival_time", F.col("_reason").alias("reason"), F.col("_body").alias("raw_value"))
    )


def classify_messages(messages: DataFrame, *kept: Column) -> DataFrame:
    """Classify each record once: strict columns, ``reason`` (null when valid), ``raw_value`` and what else is ``kept``.

    Lets one pass feed both a table of valid records and a quarantine table.
    """
    return _classified(messages).select(
        *_strict_columns(), F.col("_reason").alias("reason"), F.col("_body").alias("raw_value"), *kept
    )


def encode_messages(pings: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Typed pings as message bodies: seven string fields plus integer ``ts``, no key.

    Numbers are written as Spark's shortest round-trip text, and null values
    as JSON null, so decoding and typing a body gives the row back exactly.
    """
    if sent_at is None:
        sent_at = F.unix_seconds(F.col("event_time"))
    body = F.struct(
        F.date_format("event_time", "MM-dd-yyyy").alias("date"),
        F.date_format("event_time", "HH:mm:ss").alias("time"),
        F.col("bus_id").alias("busID"),
        F.col("bus_line").alias("busLine"),
        F.col("latitude").cast("string").alias("latitude"),
        F.col("longitude").cast("string").alias("longitude"),
        F.col("speed").cast("string").alias("speed"),
        sent_at.cast("bigint").alias("ts"),
    )
    return pings.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"),
        sent_at.cast("bigint").alias("sent_at"),
    )


def write_message_files(messages: DataFrame, path: str) -> None:
    """Publish encoded messages as a folder of message files (key, value, send time)."""
    messages.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


__all__ = [
    "decode_coerce",
    "decode_messages",
    "decode_strict",
    "encode_messages",
    "classify_messages",
    "message_rejects",
    "publish_to_kafka",
    "typed_messages",
    "write_message_files",
]
