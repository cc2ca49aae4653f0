"""Stock reservations, baskets and receipts from an ordered cart command log.

Commands carry their order as (timestamp, partition, topic, offset).

* Stock per item starts at 0; a restock adds; an add is granted in full when
  stock covers it, else refused with no change. Because each decision depends
  on earlier refusals this is not a running sum: it is a fold per item. Rows
  are hash-partitioned by item, sorted within partitions, and folded by a
  Python iterator that keeps one item's stock at a time, so memory stays
  constant however long an item's history is.
* Baskets per user are epochs between resets (checkouts, and clears when
  they are active): an INSTOCK add sets the item's quantity (overwrite).
  Epoch numbers come from blocked prefix counts, so a busy user is spread
  over many tasks.
* A clear gives the emptied basket back to stock. Which adds a basket holds and
  which command ends it follow from the commands alone, so each clear gets a
  row in the history of every item that its basket may hold. The fold keeps
  what those baskets were granted and gives it back at that row, which settles
  all decisions in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.folds import fold_stock, fold_stock_with_clears
from eventide.operators.scan import micros_block, prefix_aggregate
from eventide.session import checkpoint_root

ORDER = ["timestamp", "partition", "topic", "offset"]
USER_BLOCK_SECONDS = 3600
STOCK_BLOCK_SECONDS = 3600
# Commands of one item that a single task decides.
HOT_ROWS = 5_000_000
# Marks the rows that stand for a whole block; they come before its commands.
BEFORE_BLOCK = -1

LEDGER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("stock_after", T.LongType()),
])


def _by_item(stock_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each item's rows in one partition and in command order."""
    n = partitions or int(stock_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Route on a computed key: when the inputs of a union already arrive hash-
    # partitioned by item, a plain repartition by item can be dropped as
    # redundant while the union still spreads one item over two tasks.
    return stock_rows.repartition(n, F.xxhash64(F.col("item_id"))).sortWithinPartitions("item_id", *ORDER)


def _stock_rows(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("kind").isin("add", "restock")).select(
        "topic", "partition", "offset", "timestamp", "user_id", "item_id",
        F.col("quantity").cast("long").alias("amount"), (F.col("kind") == "add").alias("is_request"))


def inventory_ledger(commands: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decide every add of the typed command log against its item's stock.

    An item with more than ``HOT_ROWS`` commands is decided in blocks of time, most of
    them apart from each other."""
    rows = _stock_rows(commands)
    checkpoint_root(rows.sparkSession)
    hot = rows.groupBy("item_id").count().filter(F.col("count") > HOT_ROWS).select("item_id").checkpoint()
    if hot.isEmpty():
        return _by_item(rows, partitions).mapInPandas(fold_stock, LEDGER_SCHEMA)
    others = _by_item(rows.join(hot, "item_id", "left_anti"), partitions).mapInPandas(fold_stock, LEDGER_SCHEMA)
    return others.unionByName(ledger_in_blocks(rows.join(hot, "item_id", "left_semi"), partitions))


def ledger_in_blocks(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """The ledger of items whose commands spread over tasks by blocks of time.

    Were every request granted, stock would never be higher than it is. So a block in
    which even that balance stays at 0 or above has no refusal: its stock follows from
    running sums. The fold per item meets such a block as two rows, one that asks for
    nothing and so reports the stock before the block, and one with its total. It
    meets all commands of the other blocks."""
    block = micros_block(F.col("timestamp"), STOCK_BLOCK_SECONDS).alias("block")
    change = F.when(F.col("is_request"), -F.col("amount")).otherwise(F.col("amount"))
    in_order = Window.partitionBy("item_id", "block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.select("*", block, change.alias("change"))
            .select("*", F.sum("change").over(in_order).alias("balance")).checkpoint())
    blocks = rows.groupBy("item_id", "block").agg(F.sum("change").alias("total"), F.min("balance").alias("low"))
    earlier = F.sum("total").over(Window.partitionBy("item_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("item_id", "block", "total", (F.coalesce(earlier, F.lit(0)) + F.col("low") < 0).alias("short")).checkpoint()

    columns = ["topic", "partition", "offset", "timestamp", "user_id", "item_id", "amount", "is_request"]
    summary = blocks.filter("NOT short").select(
        F.lit("").alias("topic"), F.lit(BEFORE_BLOCK).alias("partition"), F.col("block"), F.lit(None).cast("string").alias("user_id"),
        "item_id", F.timestamp_micros(F.col("block") * F.lit(STOCK_BLOCK_SECONDS * 1_000_000)).alias("timestamp"),
        F.inline(F.array(F.struct(F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("amount"), F.lit(True).alias("is_request")),
                         F.struct(F.lit(1).cast("long").alias("offset"), F.col("total").alias("amount"), F.lit(False).alias("is_request")))))
    short = rows.join(blocks.filter("short").select("item_id", "block"), ["item_id", "block"], "left_semi")
    folded = (_by_item(short.select(columns).unionByName(summary.select(columns)), partitions)
              .mapInPandas(fold_stock, LEDGER_SCHEMA).checkpoint())
    started = folded.filter(F.col("partition") == BEFORE_BLOCK).select(
        "item_id", micros_block(F.col("timestamp"), STOCK_BLOCK_SECONDS).alias("block"), F.col("stock_after").alias("start"))
    granted = rows.filter("is_request").join(started, ["item_id", "block"]).select(
        "topic", "partition", "offset", "timestamp", "user_id", "item_id", F.col("amount").cast("int").alias("quantity"),
        F.lit("INSTOCK").alias("status"), (F.col("start") + F.col("balance")).alias("stock_after"))
    return granted.unionByName(folded.filter(F.col("partition") != BEFORE_BLOCK))


def stock_needed(commands: DataFrame) -> DataFrame:
    """Per item that anyone asked for, the opening stock with which no request would have
    been refused, and when all of it would first have been used."""
    rows = _stock_rows(commands)
    change = F.when(F.col("is_request"), -F.col("amount")).otherwise(F.col("amount"))
    balances = prefix_aggregate(rows, ["item_id"], ORDER, micros_block(F.col("timestamp"), STOCK_BLOCK_SECONDS), change,
                                "sum", "balance", inclusive=True)
    lowest = F.min(F.struct("balance", *ORDER))
    return (balances.groupBy("item_id").agg(lowest.alias("low"), F.max("is_request").alias("asked")).filter("asked")
            .select("item_id", F.greatest(-F.col("low.balance"), F.lit(0)).alias("opening_stock"),
                    F.when(F.col("low.balance") < 0, F.col("low.timestamp")).alias("lowest_at")))


def inventory_stock(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per item: restocked, requests, refused, granted quantity and final stock."""
    restocks = commands.filter(F.col("kind") == "restock").select(
        "item_id", F.col("quantity").cast("long").alias("restocked"), F.lit(0).alias("requests"),
        F.lit(0).alias("refused"), F.lit(0).cast("long").alias("granted_qty"))
    decided = ledger.select(
        "item_id", F.lit(0).cast("long").alias("restocked"), F.lit(1).alias("requests"),
        (F.col("status") == "OUTOFSTOCK").cast("int").alias("refused"),
        F.when(F.col("status") == "INSTOCK", F.col("quantity")).otherwise(0).cast("long").alias("granted_qty"))
    totals = restocks.unionByName(decided).groupBy("item_id").agg(
        F.sum("restocked").cast("long").alias("restocked"), F.sum("requests").cast("long").alias("requests"),
        F.sum("refused").cast("long").alias("refused"), F.sum("granted_qty").cast("long").alias("granted_qty"))
    return totals.withColumn("stock", F.col("restocked") - F.col("granted_qty"))


def _user_events(commands: DataFrame, ledger: DataFrame, clears_active: bool) -> DataFrame:
    """Grants and resets per user with the basket epoch each belongs to."""
    grants = ledger.filter(F.col("status") == "INSTOCK").select(
        "topic", "partition", "offset", "timestamp", "user_id", "item_id", "quantity",
        F.lit("grant").alias("kind"))
    reset_kinds = ["checkout", "clear"] if clears_active else ["checkout"]
    resets = commands.filter(F.col("kind").isin(*reset_kinds)).select(
        "topic", "partition", "offset", "timestamp", "user_id", F.lit(None).cast("string").alias("item_id"),
        F.lit(None).cast("int").alias("quantity"), "kind")
    events = grants.unionByName(resets)
    is_reset = (F.col("kind") != "grant").cast("long")
    scanned = prefix_aggregate(events, ["user_id"], ORDER, micros_block(F.col("timestamp"), USER_BLOCK_SECONDS),
                               is_reset, "sum", "epoch")
    # Every caller reads the events twice (resets and basket lines); writing
    # them once keeps the stock fold from running once per branch.
    checkpoint_root(events.sparkSession)
    return scanned.checkpoint(eager=True)


def _basket_lines(events: DataFrame) -> DataFrame:
    """(user_id, epoch, item_id, quantity): the last grant per item in each epoch."""
    grants = events.filter(F.col("kind") == "grant")
    order_key = F.struct(*[F.col(c) for c in ORDER])
    return grants.groupBy("user_id", "epoch", "item_id").agg(F.max_by("quantity", order_key).alias("quantity"))


def _details(lines: DataFrame) -> DataFrame:
    """Receipt text per (user_id, epoch): 'item: quantity' lines sorted by item."""
    line = F.struct(F.col("item_id").alias("item"),
                    F.concat(F.col("item_id"), F.lit(": "), F.col("quantity").cast("string")).alias("text"))
    return lines.groupBy("user_id", "epoch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda x: x["text"]), "\n").alias("details"))


def receipts(commands: DataFrame, ledger: DataFrame, clears_active: bool = False) -> DataFrame:
    """One receipt per checkout: its position, user and basket text."""
    events = _user_events(commands, ledger, clears_active)
    details = _details(_basket_lines(events))
    checkouts = events.filter(F.col("kind") == "checkout").select("partition", "offset", "user_id", "epoch")
    return (checkouts.join(details, ["user_id", "epoch"], "left")
            .select("partition", "offset", "user_id", F.coalesce("details", F.lit("")).alias("details")))


def open_baskets(commands: DataFrame, ledger: DataFrame, clears_active: bool = False) -> DataFrame:
    """Basket lines in each user's last, still open epoch."""
    events = _user_events(commands, ledger, clears_active)
    final = events.groupBy("user_id").agg(
        F.sum((F.col("kind") != "grant").cast("long")).alias("epoch"))
    return (_basket_lines(events).join(final, ["user_id", "epoch"], "left_semi")
            .select("user_id", "item_id", "quantity"))


def checkout_lines(commands: DataFrame, ledger: DataFrame) -> DataFrame:
    """Basket lines (user_id, epoch, item_id, quantity) at each checkout."""
    events = _user_events(commands, ledger, clears_active=False)
    checkouts = events.filter(F.col("kind") == "checkout").select("user_id", "epoch")
    return _basket_lines(events).join(checkouts, ["user_id", "epoch"], "left_semi")


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of items in the same basket with their lift: how much more often
    they are bought together than independent purchases would be."""
    checkpoint_root(lines.sparkSession)
    bought = lines.filter(F.col("quantity") > 0).select("user_id", "epoch", "item_id").checkpoint()
    baskets = bought.select("user_id", "epoch").distinct().count()
    left = bought.withColumnRenamed("item_id", "item_a")
    right = bought.withColumnRenamed("item_id", "item_b")
    pairs = (left.join(right, ["user_id", "epoch"]).filter(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    alone = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(alone.select(F.col("item_id").alias("item_a"), F.col("n").alias("with_a")), "item_a")
            .join(alone.select(F.col("item_id").alias("item_b"), F.col("n").alias("with_b")), "item_b")
            .select("item_a", "item_b", "together", "with_a", "with_b",
                    (F.col("together").cast("double") * F.lit(baskets)
                     / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift")))


def settle_clears(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger and clear returns, with returned stock feeding later decisions.

    A return row is a clear's position, its user, and an item and quantity that
    go back to stock."""
    checkpoint_root(commands.sparkSession)
    is_reset = F.col("kind").isin("checkout", "clear")
    events = prefix_aggregate(commands.filter(F.col("kind") != "restock"), ["user_id"], ORDER,
                              micros_block(F.col("timestamp"), USER_BLOCK_SECONDS), is_reset.cast("long"), "sum",
                              "basket").checkpoint()
    adds = events.filter(F.col("kind") == "add")
    clears = events.filter(F.col("kind") == "clear").select("user_id", "basket", *ORDER)
    held = adds.select("user_id", "basket", "item_id").distinct().join(clears, ["user_id", "basket"])
    ended = clears.select("user_id", "basket", F.lit(True).alias("cleared"))

    place = ["topic", "partition", "offset", "timestamp"]
    amount = F.col("quantity").cast("long").alias("amount")
    asked = adds.join(ended, ["user_id", "basket"], "left").select(
        *place, "user_id", "item_id", amount, "kind", F.when(F.col("cleared"), F.col("basket")).otherwise(-1).alias("basket"))
    restocked = commands.filter(F.col("kind") == "restock").select(
        *place, F.lit(None).cast("string").alias("user_id"), "item_id", amount, "kind", F.lit(-1).cast("long").alias("basket"))
    given_back = held.select(*place, "user_id", "item_id", F.lit(0).cast("long").alias("amount"),
                             F.lit("clear").alias("kind"), "basket")
    decided = (_by_item(asked.unionByName(restocked).unionByName(given_back))
               .mapInPandas(fold_stock_with_clears, LEDGER_SCHEMA).checkpoint())
    returned = F.col("status") == "RETURNED"
    return decided.filter(~returned), decided.filter(returned).drop("status", "stock_after")
