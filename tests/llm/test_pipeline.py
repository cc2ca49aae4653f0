"""The whole corpus pipeline on small tables that the test makes up."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, target string, size int, copies string, doc_quality int"
TEXT = "doc_id long, toxic int, quality int"


@pytest.fixture
def folder(spark, tmp_path):
    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", f"start {passage} end", None, "", " ", "　 \u001f", "one"]
    texts += [f"awful nasty words {i} {texts[i]}" for i in range(20)]
    docs = [(i, t, "en", f"s{i % 3}" if i % 11 else None, 1, "kept", i, "c", None) for i, t in enumerate(texts)]
    docs += [docs[5], (None, "no key at all", None, None, None, None, None, None, 1)]
    store("documents", docs, DOCS)
    store("labels", [(i, int(i >= 68), i % 2) for i in range(0, len(texts), 2)] + [(1, None, None), (None, 0, 1)], TEXT)
    store("benchmark", [(1, passage), (2, None)], "item_id long, text string")
    return str(tmp_path), docs


def test_stages_keep_rows_and_columns(spark, folder):
    path, docs = folder
    given = {d[0]: d for d in docs}
    docs = spark.read.parquet(f"{path}/documents.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, path)
    assert unique.columns == docs.columns
    # Copies, edited copies and the repeated row go; texts of white space stay.
    assert sorted((r.doc_id for r in unique.collect()), key=str) == sorted(set(given) - {60, 61, *range(68, 88)}, key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, path)
    assert {r.doc_id for r in clean.collect()} == set(given) - {62}
    mixed = corpus_pipeline.mix_sources(spark, docs, path)
    assert mixed.columns == docs.columns
    assert all(tuple(r) == given[r.doc_id] for r in mixed.collect())


def test_run(spark, folder):
    path, docs = folder
    result = corpus_pipeline.run(spark, path)
    assert set(DOCS.replace(",", "").split()[::2]) <= set(result.columns)
    found = {r.doc_id for r in result.collect()}
    assert found and not found & {60, 61, 62}


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("labels", TEXT), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
