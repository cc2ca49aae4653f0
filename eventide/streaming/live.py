"""The click, greeter and cart jobs side by side, from input topics to output topics."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import compact_state, prepare_streaming, work_dir
from eventide.sources import ingest, publish
from eventide.sources.tables import load
from eventide.sources.topics import FileTopics, KafkaTopics
from eventide.streaming import jobs
from eventide.streaming.replay import StagedReplay

OUTPUT, GREETINGS, RECEIPTS = "output", "greetings", "receipts"


def start_job(topics: FileTopics | KafkaTopics, messages: DataFrame, rejects: DataFrame, topic: str, checkpoint: str):
    """Start a job that publishes ``messages`` (key and value) to ``topic``, and the
    rejected input to ``<topic>-rejects``."""
    rejected = f"{topic}-rejects"
    both = messages.select(F.lit(topic).alias("topic"), "key", "value").unionByName(
        rejects.select(F.lit(rejected).alias("topic"), F.lit(None).cast("binary").alias("key"), "value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name in (topic, rejected):
            topics.append(batch.filter(F.col("topic") == name).select("key", "value"), name, f"{batch_id:09d}")
        batch.unpersist()

    return both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append").start()


def start_jobs(topics: FileTopics | KafkaTopics, clicks: Sequence[DataFrame], names: DataFrame, commands: DataFrame,
               checkpoints: str) -> list:
    """Start the three jobs over live feeds; ``clicks`` has one for each partition of
    the topic. Each job has its own checkpoint, so each can be restarted alone."""
    counts = publish.unkeyed_messages(jobs.click_count_stream(clicks), OUTPUT)
    greetings = publish.keyed_text(jobs.greeter_stream(names), "who", "greeting", GREETINGS)
    receipts = publish.keyed_text(jobs.shopping_cart_stream(commands), "user_id", "details", RECEIPTS)
    bad_clicks = reduce(DataFrame.unionByName, [ingest.parse_clicks(feed).rejects for feed in clicks])
    return [start_job(topics, messages, rejects, topic, os.path.join(checkpoints, topic)) for messages, rejects, topic in (
        (counts, bad_clicks, OUTPUT), (greetings, ingest.parse_names(names).rejects, GREETINGS),
        (receipts, ingest.parse_cart_commands(commands).rejects, RECEIPTS))]


def live_topic_jobs(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    """All messages that the three jobs publish while their input topics fill up.

    Click windows still open when the messages are used up are published last."""
    prepare_streaming(spark)
    base = work_dir(spark, "live-jobs")
    replays = [StagedReplay(load(spark, folder, table), order, os.path.join(base, table), chunks, by_partition)
               for table, order, by_partition in (("click_feed", F.col("offset"), True),
                                                  ("name_feed", F.unix_micros("timestamp"), False),
                                                  ("cart_feed", F.unix_micros("timestamp"), False))]
    clicks, names, commands = replays
    topics = FileTopics(spark, os.path.join(base, "topics"))
    with compact_state(spark):
        queries = start_jobs(topics, jobs.partition_feeds(clicks), names.read(), commands.read(), os.path.join(base, "checkpoints"))
    for _ in range(chunks):
        for replay in replays:
            replay.stage()
    counted = jobs.use_up(queries[:1])
    jobs.use_up(queries[1:])
    last = jobs.open_click_windows(ingest.parse_clicks(clicks.staged()).valid, counted)
    topics.append(publish.unkeyed_messages(last, OUTPUT).select("key", "value"), OUTPUT, "end-of-input")
    return reduce(DataFrame.unionByName, [topics.table(t).select(F.lit(t).alias("topic"), "key", "value")
                                          for t in (GREETINGS, RECEIPTS, OUTPUT)])
