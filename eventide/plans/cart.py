"""Shopping-cart jobs: command ingest, the stock ledger, baskets, receipts,
and the same with basket clearing returning stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import commerce
from eventide.plans import inputs
from eventide.session import checkpoint_root
from eventide.sources import ingest, publish
from eventide.sources.tables import load

LEDGER_COLS = ["partition", "offset", "user_id", "item_id", "quantity", "status", "stock_after"]


def cart_command_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.cart_commands(spark, folder)


def cart_command_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_cart_commands(load(spark, folder, "cart_feed")).rejects


def _commands(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return inputs.cart_commands(spark, folder).checkpoint(eager=True)


def inventory_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.inventory_ledger(inputs.cart_commands(spark, folder)).select(*LEDGER_COLS)


def inventory_stock(spark: SparkSession, folder: str) -> DataFrame:
    commands = inputs.cart_commands(spark, folder)
    return commerce.inventory_stock(commands, commerce.inventory_ledger(commands))


def stock_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Opening stock with which no add-to-cart request would have been refused."""
    return commerce.stock_needed(inputs.cart_commands(spark, folder))


def cart_baskets(spark: SparkSession, folder: str) -> DataFrame:
    commands = inputs.cart_commands(spark, folder)
    return commerce.open_baskets(commands, commerce.inventory_ledger(commands))


def shopping_cart_job(spark: SparkSession, folder: str) -> DataFrame:
    commands = inputs.cart_commands(spark, folder)
    return commerce.receipts(commands, commerce.inventory_ledger(commands))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Items that shoppers check out together, and how much more often than chance."""
    commands = inputs.cart_commands(spark, folder)
    return commerce.items_bought_together(commerce.checkout_lines(commands, commerce.inventory_ledger(commands)))


def receipt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts as messages for topic ``receipts``, keyed by the user."""
    return publish.keyed_text(shopping_cart_job(spark, folder), "user_id", "details", "receipts")


def cart_clear_returns(spark: SparkSession, folder: str) -> DataFrame:
    _, returns = commerce.settle_clears(_commands(spark, folder))
    return returns.select("partition", "offset", "user_id", "item_id", "quantity")


def inventory_ledger_with_clears(spark: SparkSession, folder: str) -> DataFrame:
    ledger, _ = commerce.settle_clears(_commands(spark, folder))
    return ledger.select(*LEDGER_COLS)


def cart_receipts_with_clears(spark: SparkSession, folder: str) -> DataFrame:
    commands = _commands(spark, folder)
    ledger, _ = commerce.settle_clears(commands)
    return commerce.receipts(commands, ledger, clears_active=True)
