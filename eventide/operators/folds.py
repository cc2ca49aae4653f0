"""Per-partition folds that run in Python workers.

The module is shipped to executors by value, so jobs need no copy of the
package installed on the cluster. Functions here use only numpy and pandas.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows examined per speculative step, and restarts allowed in one step
# before the step is finished row by row.
WINDOW = 4096
MAX_RESTARTS = 16


def _loop(stock: int, is_req: np.ndarray, qty: np.ndarray, granted: np.ndarray, after: np.ndarray,
          lo: int, hi: int) -> int:
    for i in range(lo, hi):
        q = int(qty[i])
        if is_req[i]:
            if stock >= q:
                stock -= q
                granted[i] = True
        else:
            stock += q
        after[i] = stock
    return stock


def fold_segment(stock: int, is_req: np.ndarray, qty: np.ndarray, window: int = WINDOW,
                 max_restarts: int = MAX_RESTARTS) -> tuple[int, np.ndarray, np.ndarray]:
    """Decide one item's rows in order, starting from ``stock``.

    Speculates that every request is granted (a cumulative sum), finds the
    first request the stock before it cannot cover, accepts everything
    before it, records the refusal and continues from there. Refusals are
    rare in practice, so most rows are decided by vectorised sums; a window
    with many refusals is finished row by row."""
    n = len(qty)
    granted = np.zeros(n, dtype=bool)
    after = np.zeros(n, dtype=np.int64)
    i = 0
    while i < n:
        end = min(n, i + window)
        restarts = 0
        while i < end:
            if restarts >= max_restarts:
                stock = _loop(stock, is_req, qty, granted, after, i, end)
                i = end
                break
            req = is_req[i:end]
            q = qty[i:end]
            delta = np.where(req, -q, q)
            cum = stock + np.cumsum(delta)
            before = cum - delta
            short = req & (before < q)
            if not short.any():
                granted[i:end] = req
                after[i:end] = cum
                stock = int(cum[-1])
                i = end
                break
            j = int(np.argmax(short))
            granted[i:i + j] = req[:j]
            after[i:i + j] = cum[:j]
            stock = int(before[j])
            after[i + j] = stock
            i += j + 1
            restarts += 1
    return stock, granted, after


def fold_stock(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by (item, order): ``amount`` adds stock on rows that
    are not requests; request rows are granted when stock covers them.
    The current item's stock carries across batches. Emits the request rows
    with their status and the stock after each."""
    item, stock = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        items = pdf["item_id"].to_numpy()
        is_req = pdf["is_request"].to_numpy(dtype=bool)
        qty = pdf["amount"].to_numpy(dtype=np.int64)
        granted = np.zeros(n, dtype=bool)
        after = np.zeros(n, dtype=np.int64)
        starts = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1])))
        bounds = list(starts) + [n]
        for k in range(len(starts)):
            lo, hi = bounds[k], bounds[k + 1]
            if items[lo] != item:
                item, stock = items[lo], 0
            stock, g, a = fold_segment(stock, is_req[lo:hi], qty[lo:hi])
            granted[lo:hi] = g
            after[lo:hi] = a
        out = pdf.loc[is_req, ["topic", "partition", "offset", "timestamp", "user_id", "item_id"]].copy()
        out["quantity"] = pdf.loc[is_req, "amount"].astype("int32")
        out["status"] = np.where(granted[is_req], "INSTOCK", "OUTOFSTOCK")
        out["stock_after"] = after[is_req]
        yield out


def fold_stock_with_clears(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by (item, order), of kind add, restock or clear.

    ``basket`` numbers the user's basket on adds whose basket will be cleared
    (-1 on others) and on the clear itself. The last quantity granted to such a
    basket is kept until its clear gives it back. Emits every add with its
    status and every return, with the stock after each."""
    item, stock, held = None, 0, {}
    for pdf in batches:
        status, quantity, after = [], [], []
        for name, kind, q, user, basket in zip(*(pdf[c].tolist() for c in ("item_id", "kind", "amount", "user_id", "basket"))):
            if name != item:
                item, stock, held = name, 0, {}
            outcome = None
            if kind == "restock":
                stock += q
            elif kind == "clear":
                q = held.pop((user, basket), None)
                if q is not None:
                    stock += q
                    outcome = "RETURNED"
            elif stock >= q:
                stock -= q
                outcome = "INSTOCK"
                if basket >= 0:
                    held[user, basket] = q
            else:
                outcome = "OUTOFSTOCK"
            status.append(outcome)
            quantity.append(q or 0)
            after.append(stock)
        out = pdf[["topic", "partition", "offset", "timestamp", "user_id", "item_id"]].copy()
        out["quantity"] = np.array(quantity, np.int64)
        out["status"] = np.array(status, object)
        out["stock_after"] = np.array(after, np.int64)
        out = out[out["status"].notna()]
        yield out.astype({"quantity": "int32"})
