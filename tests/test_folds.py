"""The vectorised stock fold equals a row-by-row fold."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators import folds


def _slow(stock, is_req, qty):
    granted, after = [], []
    for r, q in zip(is_req, qty):
        if r:
            ok = stock >= q
            stock -= q if ok else 0
            granted.append(ok)
        else:
            stock += q
            granted.append(False)
        after.append(stock)
    return stock, granted, after


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 30)), max_size=300), st.integers(0, 50),
       st.sampled_from([3, 64, 4096]), st.sampled_from([1, 16]))
def test_fold_segment_matches_row_by_row(ops, stock, window, restarts):
    is_req = np.array([o[0] for o in ops], dtype=bool)
    qty = np.array([o[1] for o in ops], dtype=np.int64)
    end, granted, after = folds.fold_segment(stock, is_req, qty, window, restarts)
    want_end, want_granted, want_after = _slow(stock, is_req, qty)
    assert end == want_end
    assert list(granted) == want_granted
    assert list(after) == want_after
    assert (np.asarray(after) >= 0).all()
