"""The shopping cart as a stream in which cleared baskets return to stock.

Items are decided by item and baskets kept by user, so a clear is known in another
task than the stock that it gives back. Its items therefore go to a feedback topic,
which the same query reads beside the commands. Returned stock arrives one
micro-batch later or more; the job has caught up once both topics are used up.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import compact_state, prepare_streaming, work_dir
from eventide.sources import ingest, publish
from eventide.sources.tables import load
from eventide.sources.topics import FileTopics
from eventide.streaming.processors import GroupProcessor, in_groups
from eventide.streaming.replay import StagedReplay

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["timestamp", "partition", "topic", "offset"]
# ``kind``: add, restock, return, checkout, clear or receipt. ``run`` numbers the run that read the command.
EVENT = ("kind string, timestamp timestamp, topic string, partition int, offset long, user_id string, item_id string, "
         "quantity int, run int, status string, step long, stock_after long, details string")
COLUMNS = [field.split()[0] for field in EVENT.split(", ")]
COMMAND = ", ".join(EVENT.split(", ")[:9])
FEEDBACK = "returned-items"
RECEIPTS = "receipts"
REJECTS = "rejected-commands"
CHANGES = "stock-changes"
DONE = {"restock": "RESTOCK", "return": "RETURN"}


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=COLUMNS)
    return out.astype({c: "Int64" for c in ("quantity", "run", "step", "stock_after")})


class StockByItem(GroupProcessor):
    """Per item: restocks and returns add stock, adds are granted in full or refused.

    Returns of one user come in the order of the clears. The last one is remembered, so
    that a message delivered again changes nothing."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        kept, out = self.load(), []  # per item: stock, step and each user's last return
        for r in pd.concat(list(rows)).sort_values(ORDER).itertuples(index=False):
            if r.item_id is None:  # checkouts and clears pass through to the baskets
                out.append((r.kind, r.timestamp, r.topic, r.partition, r.offset, r.user_id, None, None, r.run, *[None] * 4))
                continue
            stock, step, returned = kept.get(r.item_id, (0, 0, {}))
            quantity, status = int(r.quantity), DONE.get(r.kind)
            if r.kind == "return":
                place = (r.timestamp.value, int(r.partition), int(r.offset))
                if r.user_id in returned and place <= returned[r.user_id]:
                    continue
                returned[r.user_id] = place
            if r.kind == "add":
                status = "INSTOCK" if stock >= quantity else "OUTOFSTOCK"
                quantity = -quantity
            stock, step = stock + (quantity if status != "OUTOFSTOCK" else 0), step + 1
            kept[r.item_id] = (stock, step, returned)
            out.append((r.kind, r.timestamp, r.topic, r.partition, r.offset, r.user_id, r.item_id, abs(quantity), r.run,
                        status, step, stock, None))
        self.save(kept)
        yield _frame(out)


class BasketByUser(GroupProcessor):
    """Per user: a granted add sets the item's quantity, a checkout makes a receipt of the
    basket, and a clear sends every item in it back. Changes to stock pass through."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(ORDER)
        passed = batch[batch["item_id"].notna()]
        if len(passed):
            yield passed[COLUMNS]
        kept, out = self.load(), []  # per user: the basket's items with their quantities
        for r in batch[~batch["kind"].isin(list(DONE))].itertuples(index=False):
            place = (r.timestamp, r.topic, r.partition, r.offset, r.user_id)
            if r.kind == "add" and r.status == "INSTOCK":
                kept.setdefault(r.user_id, {})[r.item_id] = int(r.quantity)
            elif r.kind == "checkout":
                details = "\n".join(f"{item}: {q}" for item, q in sorted(kept.pop(r.user_id, {}).items()))
                out.append(("receipt", *place, None, None, r.run, None, None, None, details))
            elif r.kind == "clear":
                out += [("returned", *place, item, q, r.run, *[None] * 4) for item, q in sorted(kept.pop(r.user_id, {}).items())]
        self.save(kept)
        if out:
            yield _frame(out)


def cart_stream(commands: DataFrame, returned: DataFrame) -> DataFrame:
    """Changes to stock, receipts and items to return, from typed commands and the
    returns read back."""
    events = commands.unionByName(returned)
    # Commands without an item go by user; no item has a key like theirs.
    route = F.coalesce(F.concat(F.lit("item:"), "item_id"), F.concat(F.lit("user:"), "user_id"))
    decided = in_groups(events.withColumn("route", route), "route").transformWithStateInPandas(
        statefulProcessor=StockByItem(), outputStructType=EVENT, outputMode="Append", timeMode="None")
    # Restocks have no user; they pass through spread over tasks.
    owner = F.when(F.col("kind").isin("restock", "return"), F.concat(F.lit("item:"), "item_id")).otherwise(
        F.concat(F.lit("user:"), "user_id"))
    return in_groups(decided.withColumn("owner", owner), "owner").transformWithStateInPandas(
        statefulProcessor=BasketByUser(), outputStructType=EVENT, outputMode="Append", timeMode="None")


def start_cart(topics: FileTopics, feed: DataFrame, checkpoint: str, run: int = 1):
    """Start the job over a feed of cart messages. It writes stock changes, receipts,
    rejected commands and the feedback topic to ``topics``."""
    parsed = ingest.parse_cart_commands(feed)
    commands = parsed.valid.select("kind", *ORDER, "user_id", "item_id", "quantity", F.lit(run).alias("run"))
    rejects = parsed.rejects.select(F.lit("reject").alias("kind"), "topic", "partition", "offset", F.col("value").alias("details"))
    events = cart_stream(commands, topics.stream(FEEDBACK, COMMAND)).unionByName(rejects, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        name = f"{batch_id:09d}"
        back = batch.where("kind = 'returned'")
        if not back.isEmpty():  # an empty append would keep the job awake
            topics.append(back.withColumn("kind", F.lit("return")).select(COLUMNS[:9]), FEEDBACK, name)
        topics.append(publish.keyed_text(batch.where("kind = 'receipt'"), "user_id", "details", RECEIPTS), RECEIPTS, name)
        topics.append(batch.where("kind = 'reject'").select("topic", "partition", "offset", F.col("details").alias("value")),
                      REJECTS, name)
        topics.append(batch.where("status IS NOT NULL"), CHANGES, name)
        batch.unpersist()

    return (events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("append").start())


def cart_stream_with_clears(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    """Every change to an item's stock, from a run over the first commands and a second
    run that resumes it. Each run ends when the feedback topic is used up too."""
    from eventide.streaming.jobs import run_live

    prepare_streaming(spark)
    base = work_dir(spark, "cart-with-clears")
    replay = StagedReplay(load(spark, folder, "cart_feed"), F.unix_micros("timestamp"), os.path.join(base, "commands"), chunks)
    topics = FileTopics(spark, os.path.join(base, "topics"))
    for run, upto in enumerate((max(1, chunks // 2), chunks), 1):
        with compact_state(spark):
            query = start_cart(topics, replay.read(), os.path.join(base, "checkpoint"), run)
        run_live([replay], query, upto)
    return topics.table(CHANGES).select("topic", "partition", "offset", "item_id", "user_id", "quantity", "status", "run",
                                        "step", "stock_after")
