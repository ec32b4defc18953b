"""JSON envelopes as the stream producer sends them, and their decoders.

* A **record envelope** is one JSON object per batch: keys ``"0"`` to
  ``"n-1"`` in row order, each mapping to one record object.
* A **line envelope** is one JSON array of text lines per batch.

Encoding groups rows by batch id, so a group never holds more than one batch
(its size is the producer's batch size).  Decoding parses with a declared
schema (no inference per batch) and explodes the map, so envelopes of
different sizes never produce all-NULL rows; lines that are not well-formed
envelopes are returned separately for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three fields a mail record carries: subject, body and label text.
MAIL_FIELDS = ("feature0", "feature1", "feature2")
MAIL_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in MAIL_FIELDS])
MAIL_ENVELOPE = T.MapType(T.StringType(), MAIL_RECORD)
LINE_ENVELOPE = T.ArrayType(T.StringType())

# Spark's JSON reader turns a bare non-numeric number token (NaN, Infinity) read
# into a string field into its quoted form; such a token marks a missing cell.
BARE_NON_NUMBERS = ('"NaN"', '"Infinity"', '"-Infinity"')

# Sent texts that look like that, with quotes of their own, carry this character while a line is parsed.
GUARD = "\x01"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _by_key(entries: Column) -> Column:
    """Sort ``struct(k, v)`` entries by ``k`` alone (values may be maps, which have no order)."""
    return F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))


def missing_as_null(c: Column) -> Column:
    """NULL for a missing cell sent as a bare NaN token; other text unchanged."""
    text = F.regexp_replace(c, f'"{GUARD}(NaN|-?Infinity)"', '"$1"')
    return F.when(c.isin(*BARE_NON_NUMBERS), F.lit(None).cast("string")).otherwise(text)


def pack_records(batched: DataFrame, batch_col: str, position_col: str, record: Column,
                 count_name: str = "n_records") -> DataFrame:
    """One record envelope per batch: ``{"<position>": record, ...}`` in position order.

    ``record`` is a struct or map column; NULL fields are written as JSON null.
    """
    entries = _by_key(F.collect_list(F.struct(F.col(position_col).alias("k"), record.alias("v"))))
    packed = batched.groupBy(batch_col).agg(entries.alias("_e"))
    as_map = F.map_from_arrays(F.transform("_e", lambda e: e["k"].cast("string")),
                               F.transform("_e", lambda e: e["v"]))
    return packed.select(F.col(batch_col), F.size("_e").cast("int").alias(count_name),
                         F.to_json(as_map, _KEEP_NULLS).alias("value"))


def pack_lines(batched: DataFrame, batch_col: str, position_col: str, line: Column,
               count_name: str = "n_lines") -> DataFrame:
    """One line envelope per batch: a JSON array of ``line`` values in position order."""
    entries = _by_key(F.collect_list(F.struct(F.col(position_col).alias("k"), line.alias("v"))))
    packed = batched.groupBy(batch_col).agg(entries.alias("_e"))
    return packed.select(F.col(batch_col), F.size("_e").cast("int").alias(count_name),
                         F.to_json(F.transform("_e", lambda e: e["v"])).alias("value"))


def image_vector_record(pixels: str = "pixels", label: str = "label") -> Column:
    """``{"feature0": p0, ..., "featureN": pN, "label": y}`` as a map column."""
    names = F.transform(F.sequence(F.lit(0), F.size(F.col(pixels)) - 1),
                        lambda i: F.concat(F.lit("feature"), i.cast("string")))
    features = F.map_from_arrays(names, F.col(pixels).cast("array<long>"))
    return F.map_concat(features, F.create_map(F.lit("label"), F.col(label).cast("long")))


def parse_record_envelopes(lines: DataFrame, keep: list[str], value_col: str = "value",
                           schema: T.MapType = MAIL_ENVELOPE) -> DataFrame:
    """Parse each line as a record envelope; adds ``_env`` (NULL when malformed)."""
    guarded = F.regexp_replace(F.col(value_col), r'"\\"(NaN|-?Infinity)\\""', r'"\\"\\u0001$1\\""')
    return lines.select(*keep, value_col, F.from_json(guarded, schema).alias("_env"))


def explode_mail_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per envelope entry: ``keep + [position, subject, body, label_text]``."""
    rows = parsed.where(F.col("_env").isNotNull()).select(*keep, F.explode("_env").alias("_k", "_r"))
    return rows.select(
        *keep,
        F.col("_k").cast("int").alias("position"),
        missing_as_null(F.col("_r.feature0")).alias("subject"),
        missing_as_null(F.col("_r.feature1")).alias("body"),
        missing_as_null(F.col("_r.feature2")).alias("label_text"))


def decode_mail_envelopes(lines: DataFrame, keep: list[str], value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Decode record-envelope lines into mail records and the malformed lines.

    Returns ``(records, malformed)``: records have ``keep + [position,
    subject, body, label_text]``; malformed has ``keep + [value]`` for every
    line whose value is not a JSON object of records.  ``{}`` decodes to no
    records and is not malformed.
    """
    parsed = parse_record_envelopes(lines, keep, value_col)
    malformed = parsed.where(F.col("_env").isNull()).select(*keep, value_col)
    return explode_mail_records(parsed, keep), malformed


def parse_line_envelopes(lines: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """Parse each line as a line envelope; adds ``_lines`` (NULL when not an array of strings)."""
    arr = F.from_json(F.col(value_col), LINE_ENVELOPE)
    kind = F.schema_of_variant(F.try_parse_json(F.col(value_col)))
    ok = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    return lines.select(*keep, value_col, F.when(ok, arr).alias("_lines"))


def decode_line_envelopes(lines: DataFrame, keep: list[str], value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Decode line envelopes into ``keep + [position, line]`` rows and the malformed lines."""
    parsed = parse_line_envelopes(lines, keep, value_col)
    malformed = parsed.where(F.col("_lines").isNull()).select(*keep, value_col)
    rows = parsed.where(F.col("_lines").isNotNull()).select(*keep, F.posexplode("_lines").alias("position", "line"))
    return rows.withColumn("position", F.col("position").cast("int")), malformed


# The two fields a sentiment record carries: polarity and text.
POST_RECORD = T.StructType([T.StructField("feature0", T.StringType()), T.StructField("feature1", T.StringType())])
POST_ENVELOPE = T.MapType(T.StringType(), POST_RECORD)


def decode_post_envelopes(lines: DataFrame, keep: list[str], value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Decode record envelopes of sentiment posts into ``keep + [position, sentiment, text]`` rows.

    ``sentiment`` is read back as an integer (NULL when missing or not a
    whole number); lines that are not JSON objects of records are returned
    as the second frame.
    """
    parsed = parse_record_envelopes(lines, keep, value_col, POST_ENVELOPE)
    malformed = parsed.where(F.col("_env").isNull()).select(*keep, value_col)
    rows = parsed.where(F.col("_env").isNotNull()).select(*keep, F.explode("_env").alias("_k", "_r"))
    sentiment = missing_as_null(F.col("_r.feature0"))
    return rows.select(*keep, F.col("_k").cast("int").alias("position"),
                       F.when(sentiment.rlike(r"^-?[0-9]+$"), sentiment.cast("int")).alias("sentiment"),
                       missing_as_null(F.col("_r.feature1")).alias("text")), malformed
