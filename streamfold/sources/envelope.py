"""Raw broker envelopes: topic selection, start positions, record decoding.

A raw log has Kafka's envelope columns: ``topic``, ``kafka_partition``,
``kafka_offset``, ``record_time``, ``record_key`` and ``value`` (text), plus
``msg_id``.  The same columns come from ``spark.read(Stream).format("kafka")``
after casting key and value to strings (see ``kafka_envelope``), so every job
runs unchanged on a stored log or on a live topic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.functions.scalars import time_from_text

# Record schemas of the JSON topics: (field, Spark type) in declaration order.
PURCHASE_FIELDS = (("userId", "bigint"), ("productId", "bigint"), ("amount", "double"))
PRODUCT_FIELDS = (("id", "bigint"), ("name", "string"), ("price", "int"))


def kafka_envelope(kafka_df: DataFrame) -> DataFrame:
    """Map a DataFrame of Spark's Kafka source to the raw-log columns.

    ``msg_id`` is derived from (topic, partition, offset), which identifies a
    record exactly as the stored log's id does.
    """
    return kafka_df.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_start_options(mode: str, topic: str, committed: Mapping[int, int] | None = None) -> dict[str, str]:
    """Options for ``format("kafka")`` starting at earliest, latest or committed offsets."""
    import json

    if mode in ("earliest", "latest"):
        return {"startingOffsets": mode}
    if mode == "committed":
        return {"startingOffsets": json.dumps({topic: {str(p): int(o) for p, o in (committed or {}).items()}})}
    raise ValueError("mode must be earliest, latest or committed")


# White space as JSON has it around one object.
_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"
# Casts also take "12.5d", "NaN" and "Infinity" for numbers; messages may not.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NUMERIC = ("byte", "tinyint", "short", "smallint", "int", "integer", "long", "bigint", "float", "double")


def topics(raw: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of the listed topics (one read of the log, filtered by Spark)."""
    return raw.where(F.col("topic").isin(list(names)))


def from_position(
    raw: DataFrame, mode: str = "earliest", committed: Mapping[int, int] | None = None
) -> DataFrame:
    """Records a reader starting at a position would read from a stored log.

    ``earliest`` reads every record; ``latest`` none of those already
    stored; ``committed`` maps partition to the next offset to read, and
    partitions not listed start at their earliest record.  A record stored
    twice (same partition and offset) is read once.
    """
    if mode == "earliest":
        rows = raw
    elif mode == "latest":
        rows = raw.where(F.lit(False))
    elif mode == "committed":
        positions = dict(committed or {})
        if positions:
            pos = F.create_map(*[x for p, o in positions.items() for x in (F.lit(int(p)), F.lit(int(o)))])
            rows = raw.where(F.col("kafka_offset") >= F.coalesce(pos[F.col("kafka_partition")], F.lit(0)))
        else:
            rows = raw
    else:
        raise ValueError("mode must be earliest, latest or committed")
    return rows.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def decode_records(df: DataFrame, fields: Sequence[tuple[str, str]], value: str = "value") -> DataFrame:
    """Decode JSON text by a record schema, never failing on bad input.

    Adds ``_status`` and one column per field.  A value must be one JSON
    object with at most white space around it; field names match exactly (another case does not match); extra
    fields are ignored; a number sent as numeric text converts.  A missing
    field, JSON null or text that does not convert gives null.

    Time fields: ``timestamp`` takes the text forms of
    ``functions.scalars.time_from_text``; ``timestamp_ms`` / ``timestamp_s``
    also take a bare epoch number in that unit.

    ``_status``: ``null_value`` (a tombstone), ``not_object``,
    ``missing_field``, ``bad_field`` (present but not convertible) or
    ``ok``, the first that applies.  Fields are first read as raw JSON text
    and then cast with ``try_cast``, which is what lets ``"12.5"`` convert
    while ``"abc"`` becomes null instead of an error.
    """
    names = [n for n, _ in fields]
    raw_fields = ", ".join(f"`{n}`: string" for n in names)
    # A reader of single objects stops after the first one.  What may follow an
    # element of a list may not follow a field of an object, so text after the
    # object is an error in one of the two.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), f"array<struct<{raw_fields}>>", strict)
    field = F.from_json(F.concat(F.lit('{"_":'), F.col(value), F.lit("}")), "_ string", strict)["_"]
    parsed = F.struct(F.json_object_keys(F.col(value)).alias("_names"), listed.alias("_rows"), field.isNotNull().alias("_alone"))
    # Parse each value once: the parse feeds a generator, and Catalyst does
    # not copy a generator's input into the filters and projections above
    # it (it would, for a plain projection, once per field a filter uses).
    d = df.select("*", F.inline(F.array(parsed)))
    one_object = F.col("_alone") & (F.size("_rows") == 1) & F.col(value).rlike(_OBJECT)
    d = d.withColumn("_keys", F.when(one_object, F.col("_names"))).withColumn("_raw", F.get("_rows", F.lit(0)))
    present = {n: F.array_contains(F.col("_keys"), n) for n in names}
    typed = {}
    for n, t in fields:
        text = F.col(f"_raw.`{n}`")
        if t == "string":
            typed[n] = text
        elif t == "timestamp":
            typed[n] = time_from_text(text)
        elif t in ("timestamp_ms", "timestamp_s"):
            typed[n] = time_from_text(text, epoch_unit=t.split("_")[1])
        else:
            typed[n] = F.when(text.rlike(_NUMBER), text.try_cast(t)) if t in _NUMERIC else text.try_cast(t)
    missing = F.lit(False)
    bad = F.lit(False)
    for n in names:
        missing = missing | ~present[n]
        bad = bad | (F.col(f"_raw.`{n}`").isNotNull() & typed[n].isNull())
    status = (
        F.when(F.col(value).isNull(), "null_value")
        .when(F.col("_keys").isNull(), "not_object")
        .when(missing, "missing_field")
        .when(bad, "bad_field")
        .otherwise("ok")
    )
    is_object = F.col("_keys").isNotNull()
    return d.select(
        *df.columns,
        status.alias("_status"),
        *[F.when(is_object, typed[n]).alias(n) for n in names],
    )


def with_json_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Messages that are one JSON object, with ``fields``: each top-level field's name
    and the JSON type of its value, without a schema known before.

    Types are ``string``, ``number``, ``boolean``, ``object``, ``array`` and ``null``.
    A name that an object repeats counts once, with its last value.
    """
    # Otherwise a message with a repeated name would not be read at all.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As in decode_records, text after the object is an error in one of the two.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"_":'), F.col(value), F.lit("}")))
    found = F.when(field.isNotNull(), F.try_variant_get(listed, "$[0]", "map<string,variant>"))
    spark_type = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    kinds = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    names = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    typed = F.transform(
        F.map_entries("_found"),
        lambda e: F.struct(e["key"].alias("name"), F.coalesce(F.try_element_at(names, spark_type(e["value"])), F.lit("number")).alias("type")),
    )
    # A generator's input is parsed once, as in decode_records.
    parsed = df.select("*", F.inline(F.array(F.struct(found.alias("_found"))))).where("_found is not null")
    return parsed.select(*df.columns, typed.alias("fields"))


def decoded(status: Column) -> Column:
    """Messages that decode to a record (possibly with null fields)."""
    return status.isin("ok", "missing_field", "bad_field")


def declare_table(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    *,
    not_null: Sequence[str] = (),
    value: str = "value",
    on_error: str = "quarantine",
) -> tuple[DataFrame, DataFrame]:
    """A JSON topic as a declared table: typed fields and NOT NULL columns.

    Returns (rows, rejects).  A message is rejected when it does not decode
    to a complete record (``not_object``, ``missing_field``, ``bad_field``)
    or a NOT NULL field is null (``null_<field>``); null values (tombstones)
    are neither.  ``on_error="fail"`` instead stops the job at the first
    rejected message, with its reason in the error.
    """
    dec = decode_records(df, fields, value).where(F.col("_status") != "null_value")
    reason = F.when(F.col("_status") != "ok", F.col("_status"))
    for c in not_null:
        reason = F.coalesce(reason, F.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    checked = dec.withColumn("_reason", reason)
    if on_error == "fail":
        failing = F.when(
            F.col("_reason").isNotNull(), F.raise_error(F.concat(F.lit("rejected message: "), F.col("_reason")))
        )
        rows = checked.withColumn("_check", failing).where(F.col("_check").isNull())
        return rows.drop("_status", "_reason", "_check"), checked.where(F.lit(False))
    if on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return (
        checked.where(F.col("_reason").isNull()).drop("_status", "_reason"),
        checked.where(F.col("_reason").isNotNull()).drop("_status").withColumnRenamed("_reason", "reason"),
    )
