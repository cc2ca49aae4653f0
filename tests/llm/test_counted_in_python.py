"""Word-count scores and edited texts against plain Python over the same documents."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from eventide.llm import queries
from tests.conftest import data

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(folder):
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_base_scores(spark, sf):
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER)), None] for i, t in documents(data(sf)).items()}
    held = {i: crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, words in texts.items() if not held[i] for w in words)
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    got = queries.language_model_scores(spark, data(sf)).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - norm for w in words), rel=1e-9)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_edited_texts(spark, sf):
    texts = documents(data(sf))
    ids = sorted(texts, reverse=True)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    got = queries.document_fingerprints(spark, data(sf)).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        text, following = texts[r.doc_id], texts[after[r.doc_id]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert text != edited or r.fingerprint == r.edited_fingerprint
