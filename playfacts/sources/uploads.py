"""Uploaded CSV exports of game events, stored one text line per row.

Each line of ``event_upload_lines`` (``upload_id, file_name, line_no, line``)
is parsed on the JVM with built-in expressions -- no Python per line:

1. one leading byte-order mark and one trailing carriage return are dropped;
   lines blank after trimming and header lines are skipped;
2. fields are split as CSV: commas separate them, a field in double quotes may
   hold commas and ``""`` inside it is a quote.  ``regexp_extract_all`` runs
   over the line with a comma prepended, so every field match starts with its
   separator and an empty field is never lost;
3. a good line has exactly 16 fields; each is trimmed of spaces (empty means
   NULL) and must parse as its column's type: ``YYYY-MM-DD HH:MM:SS[.ffffff]``
   or ``YYYY-MM-DDTHH:MM:SSZ`` for the time, ``YYYY-MM-DD`` for the date, an
   optional minus and digits within ``bigint`` for integers, at most two
   fraction digits within ``decimal(12,2)`` for the price.  Times and dates
   must be real calendar values; they are built from their fields, so the
   session time zone never shifts them.

Lines that fail are quarantined with the first reason found.  Re-uploaded
files are kept: each upload is its own batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playfacts.sources.events import EVENT_SCHEMA, GAME_COLUMNS, spread_scan

# The header line of every export, in column order.
HEADER = (
    "timestamp_utc,date_utc,event_name,player_id,balance_before,tournament_id,room_id,"
    "entry_fee,coins_spent,players_capacity,play_duration,score,position,reward,"
    "coins_claimed,price_usd"
)
N_FIELDS = 16

# One CSV field with its leading separator: a fully quoted field, or anything
# up to the next comma.  Possessive, so that long fields need no deep recursion.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'

_TS_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_TS_ZULU = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INT = r"^-?[0-9]+$"
_PRICE = r"^-?[0-9]+(\.[0-9]{1,2})?$"

UPLOAD_KEYS = ["upload_id", "line_no", "file_name"]
PARSED_COLUMNS = UPLOAD_KEYS + GAME_COLUMNS
QUARANTINE_COLUMNS = ["upload_id", "line_no", "file_name", "reason", "line"]

_TYPES = {f.name: f.dataType for f in EVENT_SCHEMA.fields}


def _unquote(token: Column) -> Column:
    body = F.regexp_replace(token, "^,", "")  # drop the separator
    quoted = body.rlike(r'(?s)^".*"$') & (F.length(body) >= 2)
    inner = F.regexp_replace(body, r'^"|"$', "")
    return F.trim(F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(body))


def split_fields(line: Column) -> Column:
    """The CSV fields of ``line``, unquoted and trimmed of spaces."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 0)
    return F.transform(tokens, _unquote)


def _timestamp(s: Column) -> tuple[Column, Column]:
    plain, zulu = s.rlike(_TS_PLAIN), s.rlike(_TS_ZULU)
    norm = F.when(zulu, F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8))).otherwise(s)
    value = F.try_make_timestamp_ntz(
        F.substring(norm, 1, 4).cast("int"),
        F.substring(norm, 6, 2).cast("int"),
        F.substring(norm, 9, 2).cast("int"),
        F.substring(norm, 12, 2).cast("int"),
        F.substring(norm, 15, 2).cast("int"),
        F.substring(norm, 18, 9).cast("decimal(16,6)"),
    )
    seconds_ok = F.substring(norm, 18, 2).cast("int") < 60
    ok = (plain | zulu) & seconds_ok & value.isNotNull()
    return ok, F.when(ok, value)


def _date(s: Column) -> tuple[Column, Column]:
    value = F.try_to_date(s, "yyyy-MM-dd")
    ok = s.rlike(_DATE) & value.isNotNull()
    return ok, F.when(ok, value)


def _integer(s: Column) -> tuple[Column, Column]:
    value = s.try_cast("bigint")
    ok = s.rlike(_INT) & value.isNotNull()
    return ok, F.when(ok, value)


def _price(s: Column) -> tuple[Column, Column]:
    value = s.try_cast("decimal(12,2)")
    ok = s.rlike(_PRICE) & value.isNotNull()
    return ok, F.when(ok, value)


def _parser(name: str):
    if name == "timestamp_utc":
        return _timestamp
    if name == "date_utc":
        return _date
    if name == "price_usd":
        return _price
    if name == "event_name":
        return lambda s: (F.lit(True), s)
    return _integer


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its typed fields and ``reason`` (NULL when good).

    The work is staged in three projections -- raw fields, then per-column
    value and validity, then the reason -- so each expression is evaluated once
    per line.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r\\z", "")
    staged = lines.select(*UPLOAD_KEYS, "line", clean.alias("_clean")).where(
        (F.trim(F.col("_clean")) != "") & (F.col("_clean") != F.lit(HEADER))
    )
    fields = staged.select(
        *UPLOAD_KEYS, "line", split_fields(F.col("_clean")).alias("_f")
    ).select(
        *UPLOAD_KEYS,
        "line",
        F.size("_f").alias("_n"),
        # get() yields NULL past the end of a short line
        *[F.when(F.get("_f", i) != "", F.get("_f", i)).alias(f"_s_{name}")
          for i, name in enumerate(GAME_COLUMNS)],
    )
    checked = []
    for name in GAME_COLUMNS:
        ok, value = _parser(name)(F.col(f"_s_{name}"))
        checked.append((F.col(f"_s_{name}").isNull() | ok).alias(f"_ok_{name}"))
        checked.append(value.cast(_TYPES[name]).alias(name))
    typed = fields.select(*UPLOAD_KEYS, "line", "_n", *checked)
    reason = F.when(F.col("_n") != N_FIELDS, F.lit("field_count"))
    for name in GAME_COLUMNS:
        reason = reason.when(~F.col(f"_ok_{name}"), F.lit(f"bad_{name}"))
    return typed.select(*UPLOAD_KEYS, "line", reason.alias("reason"), *GAME_COLUMNS)


def spread(lines: DataFrame) -> DataFrame:
    """Spread a few large upload files over every core before parsing."""
    return spread_scan(lines)


def ingest_upload_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed event rows of good lines, quarantined bad lines with a reason)."""
    return split_parsed(parse_upload_lines(lines))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`parse_upload_lines` into good rows and quarantine."""
    good = parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad

PARSED_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.LongType()),
     T.StructField("file_name", T.StringType())]
    + [T.StructField(c, _TYPES[c]) for c in GAME_COLUMNS]
)
