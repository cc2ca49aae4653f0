"""Ingest jobs: turn raw topic frames and stored event tables into typed rows.

Each parser returns an :class:`Ingested` pair: the accepted rows and the
rejected ones (with enough of the source position and raw value to replay or
inspect them). Nothing is dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import parse_click_time, parse_spend_time

_LONG_RE = r"^-?[0-9]+\z"
_DIGITS_RE = r"^[0-9]+\z"
INT_MAX = 2147483647


@dataclass
class Ingested:
    valid: DataFrame
    rejects: DataFrame


def _strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +$", "")


def _strict_long(text: Column) -> Column:
    """A decimal integer with optional minus sign that fits a long, else null."""
    return F.when(text.rlike(_LONG_RE), text.try_cast("long"))


def _strict_quantity(text: Column) -> Column:
    """ASCII digits only, no sign or spaces, at most 2147483647, else null."""
    n = F.when(text.rlike(_DIGITS_RE), text.try_cast("long"))
    return F.when(n <= INT_MAX, n.cast("int"))


def flag_rows(df: DataFrame, ok: Column) -> DataFrame:
    """All columns of ``df`` plus a boolean ``__ok``, re-emitted by a
    one-element generator.

    Catalyst pushes filters below the projection that defines their columns
    and inlines the defining expressions; for parsed messages that re-runs the
    parse once per reference, down in the scan. Columns that come out of a
    generator are opaque to that rewrite, so each message is parsed once and
    later filters (the ``__ok`` split, a window's not-null check) stay above."""
    row = F.struct(*[F.col(c) for c in df.columns], F.coalesce(ok, F.lit(False)).alias("__ok"))
    return df.select(F.inline(F.array(row)))


def _split(df: DataFrame, ok: Column, valid_cols: list, reject_cols: list) -> Ingested:
    flagged = flag_rows(df, ok)
    return Ingested(flagged.filter("__ok").select(*valid_cols),
                    flagged.filter(~F.col("__ok")).select(*reject_cols))


# ---------------------------------------------------------------- clicks

def parse_clicks(feed: DataFrame, keep_arrival: bool = False) -> Ingested:
    """Click messages: a JSON object whose "timestamp" is a click stamp string
    and whose "page" is a non-null string; other keys are ignored, repeated or
    not. Text after the object makes the message invalid. Event time
    comes from the payload; the page is kept exactly as sent. With
    ``keep_arrival`` the record timestamp is kept as ``arrival``."""
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    arrival = F.col("timestamp") if keep_arrival else F.lit(None).cast("timestamp")
    # Parse once, then read each field once, then interpret the stamp: each
    # step is its own projection so no expression is evaluated twice.
    parsed = feed.select("partition", "offset", "value", arrival.alias("arrival"),
                         F.expr("try_parse_json(concat('[', value, ']'))").alias("__v"),
                         # Only one whole value parses both as a list's and as an object's content.
                         F.expr("""try_parse_json(concat('{"v":', value, '}'))""").isNotNull().alias("__whole"))
    fields = parsed.select(
        "partition", "offset", "value", "arrival", "__whole",
        F.expr("variant_get(__v, '$[0].timestamp', 'string')").alias("__ts"),
        F.expr("schema_of_variant(variant_get(__v, '$[0].timestamp'))").alias("__ts_kind"),
        F.expr("variant_get(__v, '$[0].page', 'string')").alias("__page"),
        F.expr("schema_of_variant(variant_get(__v, '$[0].page'))").alias("__page_kind"))
    texts = fields.select(
        "partition", "offset", "value", "arrival",
        F.when(F.col("__whole") & (F.col("__ts_kind") == "STRING"), F.col("__ts")).alias("__stamp"),
        F.when(F.col("__page_kind") == "STRING", F.col("__page")).alias("page"))
    typed = texts.select("partition", "offset", "value", "arrival",
                         parse_click_time(F.col("__stamp")).alias("timestamp"), "page")
    ok = F.col("timestamp").isNotNull() & F.col("page").isNotNull()
    cols = ["partition", "offset", "timestamp", "page"] + (["arrival"] if keep_arrival else [])
    return _split(typed, ok, cols, ["partition", "offset", "value"])


# ---------------------------------------------------------------- spend

def parse_transactions(feed: DataFrame) -> Ingested:
    """CSV ``account_id, amount, yyyy-MM-dd HH:mm:ss``: exactly three fields,
    surrounding spaces removed. The key is not read; the account comes from
    the value."""
    split = feed.select("partition", "offset", "value", F.split(F.col("value"), ",", -1).alias("__parts"))
    fields = split.select(
        "partition", "offset", "value", F.size("__parts").alias("__n"),
        *[_strip_spaces(F.get(F.col("__parts"), i)).alias(f"__f{i}") for i in range(3)])
    typed = fields.select(
        "partition", "offset", "value", "__n",
        _strict_long(F.col("__f0")).alias("account_id"),
        _strict_long(F.col("__f1")).alias("amount"),
        parse_spend_time(F.col("__f2")).alias("transaction_time"))
    ok = (F.col("value").isNotNull() & (F.col("__n") == 3) & F.col("account_id").isNotNull()
          & F.col("amount").isNotNull() & F.col("transaction_time").isNotNull())
    return _split(typed, ok, ["partition", "offset", "account_id", "amount", "transaction_time"],
                  ["partition", "offset", "value"])


# ---------------------------------------------------------------- cart

CART_TOPICS = {"add-to-cart": "add", "restock-item": "restock",
               "checkout-item": "checkout", "clear-cart": "clear"}
CART_ORDER = ["timestamp", "partition", "topic", "offset"]


def parse_cart_commands(feed: DataFrame) -> Ingested:
    """Add (``user,item,quantity``), restock (``item,quantity``), checkout and
    clear (the whole value is the user) messages as one typed command log.
    Later fields are ignored; there is no quoting or trimming."""
    kind = F.coalesce(*[F.when(F.col("topic") == t, F.lit(k)) for t, k in CART_TOPICS.items()])
    split = feed.select("topic", "partition", "offset", "timestamp", "value", kind.alias("kind"),
                        F.split(F.col("value"), ",", -1).alias("__parts"))
    k = F.col("kind")
    parts = F.col("__parts")
    fields = split.select(
        "topic", "partition", "offset", "timestamp", "kind", "value", F.size(parts).alias("__n"),
        F.when(k == "add", F.get(parts, 0)).when(k.isin("checkout", "clear"), F.col("value")).alias("user_id"),
        F.when(k == "add", F.get(parts, 1)).when(k == "restock", F.get(parts, 0)).alias("item_id"),
        F.when(k == "add", F.get(parts, 2)).when(k == "restock", F.get(parts, 1)).alias("__qty"))
    typed = fields.select("topic", "partition", "offset", "timestamp", "kind", "value", "__n", "user_id",
                          "item_id", _strict_quantity(F.col("__qty")).alias("quantity"))
    nonempty = lambda c: F.col(c).isNotNull() & (F.length(F.col(c)) > 0)
    ok = (F.col("value").isNotNull() & F.col("kind").isNotNull() & (
        ((k == "add") & (F.col("__n") >= 3) & nonempty("user_id") & nonempty("item_id")
         & F.col("quantity").isNotNull())
        | ((k == "restock") & (F.col("__n") >= 2) & nonempty("item_id") & F.col("quantity").isNotNull())
        | (k.isin("checkout", "clear") & nonempty("user_id"))))
    return _split(typed, ok,
                  ["topic", "partition", "offset", "timestamp", "kind", "user_id", "item_id", "quantity"],
                  ["topic", "partition", "offset", "value"])


# ---------------------------------------------------------------- names

def parse_names(feed: DataFrame) -> Ingested:
    """Each non-null payload is one visitor name, kept exactly as sent."""
    ok = F.col("value").isNotNull()
    return _split(feed, ok, ["partition", "offset", "timestamp", F.col("value").alias("who")],
                  ["topic", "partition", "offset", "value"])


# ---------------------------------------------------------------- taxi



def _finite(c: str) -> Column:
    x = F.col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """Rows equal in ``seq`` are replayed copies; keep one."""
    return df.dropDuplicates(["seq"])


def clean_ride_events(rides: DataFrame) -> Ingested:
    """One row per distinct seq. Rows with a NaN or infinite coordinate, and
    ENDs without a real end time, are quarantined; a START's end time becomes
    null whether it came as null or as the epoch."""
    rides = distinct_by_seq(rides)
    coords_ok = _finite("start_lon") & _finite("start_lat") & _finite("end_lon") & _finite("end_lat")
    end_ok = F.col("is_start") | (F.col("end_time").isNotNull() & (F.unix_micros(F.col("end_time")) != 0))
    ok = coords_ok & end_ok & F.col("is_start").isNotNull()
    flagged = flag_rows(rides, ok)
    cols = rides.columns
    valid = (flagged.filter("__ok")
             .withColumn("end_time", F.when(~F.col("is_start"), F.col("end_time")))
             .select(*cols))
    return Ingested(valid, flagged.filter(~F.col("__ok")).select(*cols))


def normalise_payment_type(c: Column) -> Column:
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    upper = F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(F.length(trimmed) > 0, upper)


def clean_fares(fares: DataFrame) -> Ingested:
    """One row per distinct seq; negative, NaN or infinite money is quarantined;
    payment type is trimmed and upper-cased, empty becoming null."""
    fares = distinct_by_seq(fares)
    money_ok = F.lit(True)
    for c in ("tip", "tolls", "total_fare"):
        money_ok = money_ok & _finite(c) & (F.col(c) >= 0)
    flagged = flag_rows(fares, money_ok)
    valid = (flagged.filter("__ok")
             .withColumn("payment_type", normalise_payment_type(F.col("payment_type")))
             .select(*fares.columns))
    return Ingested(valid, flagged.filter(~F.col("__ok")).select(*fares.columns))
