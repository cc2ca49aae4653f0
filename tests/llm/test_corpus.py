"""Corpus operators on small rows that the tests make up, odd ones included."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from eventide.llm import (decontaminate, html_text, language_model, lz_fingerprint, mixture, near_dedup, sharding,
                          token_counts, token_store, toxicity)

SCHEMA = "doc_id long, text string, source string, seed string, `word` int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


def rows(texts):
    return [(i, t, f"s{i % 3}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and long texts, a repeated row, a null key."""
    texts = [None, "", " \n", "one", "same text again and again", "same text again and again", prose(1, 20_000), "ß 🎉\t" * 9]
    data = rows(texts) + rows(texts)[4:5] + [(None, "no key here at all", None, None, None)]
    return spark.createDataFrame(data, SCHEMA).checkpoint() if spark.sparkContext.getCheckpointDir() else spark.createDataFrame(data, SCHEMA)


def test_near_duplicates_match_brute_force(spark):
    base = prose(2, 120).split()
    texts = [" ".join(base)]
    for i in range(12):  # copies with one or two words replaced
        edited = list(base)
        for at in random.Random(i).sample(range(len(base)), 1 + i % 2):
            edited[at] = f"new{i}"
        texts.append(" ".join(edited))
    texts += [texts[0], texts[3], prose(3, 90), prose(4, 90), "", None]
    got = {r[0]: r[1] for r in near_dedup.duplicate_groups(spark.createDataFrame(rows(texts), SCHEMA)).collect()}

    runs = [{tuple((t or "").split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))} if t else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if runs[a] and runs[b] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == dict(enumerate(root))
    kept = near_dedup.drop_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


def test_near_duplicates_among_texts_of_one_template(spark):
    template, texts = prose(12, 400).split(), []
    for i in range(600):  # 0.82 alike within a pair, 0.7 between pairs
        text, places = list(template), random.Random(i // 2).sample(range(5, 395, 6), 11)
        for n, at in enumerate(places[:3] + (places[3:7] if i % 2 else places[7:])):
            text[at] = f"pair{i // 2}n{n}" if n < 3 else f"own{i}n{n}"
        texts.append(" ".join(text))
    got = near_dedup.duplicate_groups(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_signature_estimates_probability_jaccard():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(61, 361, dtype=np.uint64)
    same = np.mean(near_dedup.signature(a, np.ones(300), 4096) == near_dedup.signature(b, np.ones(300), 4096))
    assert abs(same - 240 / 360) < 0.04
    heavy = np.where(a <= 60, 10.0, 1.0)  # what only one side has weighs most
    assert np.mean(near_dedup.signature(a, heavy, 4096) == near_dedup.signature(b, np.ones(300), 4096)) < 0.4


def test_benchmark_leaks(spark):
    item = prose(5, 30).split()
    replaced = [w if i not in (6, 17) else "other" for i, w in enumerate(item)]
    texts = [prose(6, 50) + " " + " ".join(item) + " " + prose(7, 50), " ".join(replaced).upper(), " ".join(item[:20]),
             " ".join(item[:7]) + " " + prose(8, 60), prose(9, 80), "", None]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench)
    assert {r.doc_id: r["items"] for r in found.collect()} == {0: [1], 1: [1], 2: [1]}
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()) == [3, 4, 5, 6]


def test_short_and_unspaced_benchmark_items(spark):
    around, nine, ten = (prose(20, 30), prose(21, 30)), prose(22, 9).split(), prose(23, 10).split()
    chinese = "床前明月光疑是地上霜举头望明月低头思故乡"
    inside = ["just four words here", "just four other here", *[" ".join(nine[:i] + ["new"] + nine[i + 1:]) for i in range(9)],
              *[" ".join("new" if i in gone else w for i, w in enumerate(ten)) for gone in ((0, 1), (0, 9), (4, 5), (8, 9), (0, 4, 9))],
              "他说" + chinese + "然后走了", "an item of exactly six words"]
    docs = spark.createDataFrame(rows([f"{around[0]} {t} {around[1]}" for t in inside] + ["just four words here"]), SCHEMA)
    bench = spark.createDataFrame([(1, "Just four words here"), (2, " ".join(nine)), (3, " ".join(ten)), (4, chinese),
                                   (5, "An item of exactly six words")],
                                  "item_id long, text string")
    found = {r.doc_id: r["items"] for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {0: [1], **{i: [2] for i in range(2, 11)}, **{i: [3] for i in range(11, 15)}, 16: [4], 17: [5], 18: [1]}


def test_mix_reaches_targets(spark):
    data = [(i, prose(i, 5 + i % 40), "abc"[min(2, i % 9)], "x", i) for i in range(900)]
    mixed = mixture.mix(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(mixed) == 900
    by_source = {}
    for r in mixed:
        by_source.setdefault(r.source, [r.source_size, r.target, 0])[2] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    total = sum(s for s, _, _ in by_source.values())
    assert abs(sum(t for _, t, _ in by_source.values()) - total) < 1e-6 * total
    assert all(t <= 3 * s + 1e-6 and abs(taken - t) <= 45 for s, t, taken in by_source.values())
    assert abs(by_source["a"][1] - 3 * by_source["a"][0]) < 1e-6  # the small, heavy source is full


def test_shards_fit(spark):
    docs = spark.createDataFrame([(i, "x" * (50 + i % 9), "s", "x", i) for i in range(500)] + [(900, "y" * 5000, "s", "x", 1)], SCHEMA)
    out = sharding.assign_shards(docs, limit_bytes=2000).collect()
    sizes = {}
    for r in out:
        sizes.setdefault(r.shard, []).append(r.doc_bytes)
    assert len(out) == 501 and all(sum(v) <= 2000 or len(v) == 1 for v in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_toxicity_learns_word_parts():
    rng = random.Random(1)
    def text(bad):  # made-up insults share a stem
        return " ".join(f"grumf{rng.choice('aeiou')}{rng.randint(0, 99)}" if bad and rng.random() < 0.1 else prose(rng.random(), 1) for _ in range(60))
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.train([text(y) for y in labels], [int(y) for y in labels])
    score = model.scorer()
    right = [(score(text(y)) >= 0.3) == y for y in (i % 2 == 0 for i in range(60))]
    assert np.mean(right) > 0.9 and 0 <= score(None) <= 1


def test_fingerprints(spark):
    texts = {9: prose(1, 200), 5: prose(2, 100), 2: None, 1: prose(1, 200)}
    docs = spark.createDataFrame([(k, v) for k, v in texts.items()], "doc_id long, text string")
    out = {r.doc_id: r for r in lz_fingerprint.compare_with_next(docs).collect()}
    assert out[9].fingerprint == out[1].fingerprint and out[1].near_next == 1.0
    assert 0.1 < out[9].near_edited < 0.9 and out[9].near_next < 0.1 and out[2].n_chars == 0
    assert lz_fingerprint.phrases("a b a b a b") == ["a", "b", "a b"]


@pytest.mark.skipif(not TOKENIZERS, reason="needs the public tokenizer files")
def test_tokens_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    for encoding in ("dictionary", "delta"):
        path = str(tmp_path / encoding)
        token_store.write_tokens(odd, path, file, end_id=2, encoding=encoding)
        got = token_store.read_tokens(spark, path).withColumn("crc", token_store.checksum("tokens")).orderBy("start").collect()
        assert [r.doc_id for r in got][-1] is None and len(got) == odd.count()
        texts = {r.doc_id: r.text or "" for r in odd.collect()}
        start = 0
        for r in got:
            assert r.start == start and r.tokens == plain.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
            assert r.crc == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
            start += r.n_tokens


@pytest.mark.skipif(not TOKENIZERS, reason="needs the public tokenizer files")
def test_encoder_equals_the_tokenizer_on_odd_texts():
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    encoder, plain, rng = token_store.Encoder(file), Tokenizer.from_file(file), random.Random(5)
    parts = ["don't", "it's.", "'s", "Été", "e\u0301,", "x", "12", "&&&", ",", "'", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x1f", "\x85",
             "\xa0", "\u2003", "\u200b", "\u3000", "日本", "🎉", "<|endoftext|>", "_", "×", "ª", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    for first in range(0, 4000, 500):
        some = texts[first:first + 500]
        for text, ids in zip(some, encoder.encode(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.skipif(not TOKENIZERS, reason="needs the public tokenizer files")
def test_token_counts_equal_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.read_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(pieces, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rng, counter = random.Random(3), token_counts.PieceCounter(pieces)
    for text in ["", " ", "a  b ", "▁a", "日本 🎉"] + ["".join(rng.choice("theing éß一\n") for _ in range(40)) for _ in range(300)]:
        assert counter.count(text) == len(exact.encode(text, add_special_tokens=False).ids)


def test_language_model(spark, odd):
    rng = random.Random(2)
    texts = [" ".join(rng.choice((["red", "green", "blue"], ["eins", "zwei", "drei"])[i % 2]) for _ in range(40)) for i in range(300)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    out = language_model.score_documents(docs, F.col("doc_id") % 10 != 0).collect()
    held = [r for r in out if r.doc_id % 10 == 0]
    assert len(out) == 300 and all(r.n_tokens == 41 == r.n_known and r.train_tokens == 270 * 41 for r in out)
    assert np.mean([r.score > r.base_score for r in held]) > 0.9
    assert language_model.score_documents(odd, F.lit(True)).count() == odd.count()
    assert all(r.n_known == 0 for r in language_model.score_documents(odd, F.lit(False)).collect())


def test_language_model_learns_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 5_000)  # three shards
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["red", "green", "blue", "grey"]) for _ in range(3)) for _ in range(30_000)]
    scores = []
    for text in ("red green blue", "blue green red"):  # same words in another order
        docs = spark.createDataFrame([(i, t) for i, t in enumerate([text, *texts])], "doc_id long, text string")
        out = language_model.score_documents(docs, F.lit(True)).where("doc_id between 1 and 50")
        scores.append([r.score for r in out.orderBy("doc_id").collect()])
    assert scores[0] != scores[1] and np.allclose(*scores, rtol=0.05)


def test_shards_of_one_task_send_one_sum(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    texts = [prose(i, 30) for i in range(2_000)] + [None, "", "same", "same"]
    learn = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    vocabulary = language_model._vocabulary(language_model.count_words(learn, "text"))
    sent, aggregate = [], RDD.treeAggregate
    monkeypatch.setattr(RDD, "treeAggregate", lambda rdd, *a: sent.append(rdd.getNumPartitions()) or aggregate(rdd, *a))
    few = language_model.train_network(learn, vocabulary).pack()
    assert sent == [spark.sparkContext.defaultParallelism] * language_model.ROUNDS
    monkeypatch.setattr(language_model, "SHARDS_PER_TASK", 1)  # a task for each of the 15 shards
    assert np.allclose(few, language_model.train_network(learn, vocabulary).pack(), atol=1e-3)
    assert sent[-1] == 15


def test_network_gradients():
    net = language_model.Network(100)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    ids = np.random.default_rng(0).integers(0, 150, (5, 3))
    fresh, state = np.zeros((5, 3), bool), np.zeros((3, language_model.HIDDEN))
    fresh[2, 1] = True
    loss = lambda: -net.log_probability(net.run(ids, fresh, state)[0].reshape(15, -1).astype(float), ids.ravel())[0].sum()
    grad, _ = net.gradients(ids, fresh, state)
    for name, at in (("h", (3, 5)), ("x", (2, 70)), ("group", (4, 1)), ("embed", (ids[0, 0], 7))):
        net.p[name][at] += 1e-2
        up = loss()
        net.p[name][at] -= 2e-2
        assert abs((up - loss()) / 2e-2 - grad[name][at]) < 2e-2 * (1 + abs(grad[name][at]))
        net.p[name][at] += 1e-2


def test_page_text():
    model = html_text.MainTextModel().fit(pages=300)
    page = ("<html><head><title>No</title></head><body><nav><ul><li><a href='/'>Menu</a></li></ul></nav><div class='cookie-notice'>We use"
            " things.</div><article><h1>A  title</h1><p>First &amp; long paragraph, with several words in it.<p>Second <b>one</b>\nhas"
            " words as well, and they go on.</article><footer>&copy; Nobody</footer><script>var a='</p>'</script></body></html>")
    assert model.extract([page, None, ""]) == [
        "A title\nFirst & long paragraph, with several words in it.\nSecond one has words as well, and they go on.", "", ""]


def test_page_text_with_odd_markup():
    page = html_text.Page("<title>Name</title><p>One <![foo[ x ]]>two</p><![ weird ><p>three</p><![CDATA[y]]><p>four<![ five")
    assert [t for t in page.text if t] == ["One two", "three", "four"]


def test_page_text_in_forms_and_after_unclosed_controls():
    model = html_text.MainTextModel().fit()
    main = [f"Paragraph {i} of the article, with enough words in it to be read." for i in range(4)]
    text = "".join(f"<p>{p}</p>" for p in main)
    head, menu = "<html><head><title>No</title></head><body>", "<nav><ul><li><a href='/'>Menu</a></li></ul></nav>"
    pages = [f"{head}<form method='post' id='aspnetForm'>{menu}<div class='content'>{text}</div></form></body></html>",
             f"{head}{menu}<form><input name='q'></div><article>{text}</article></body></html>",
             f"{head}{menu}<div><button>Send</div><article>{text}</article></body></html>",
             f"{head}{menu}<button>Send<article>{text}</article></body></html>",
             f"{head}{menu}<select><option>One<option>Two<article>{text}</article></body></html>",
             f"<html><head><title>No</title>{menu}<article>{text}</article></html>",
             f"{head}{menu}<article><button><div>Send</div></button><svg><path d=''/><g></svg>{text}</article></body></html>"]
    assert model.extract(pages) == ["\n".join(main)] * len(pages)


def test_odd_rows_and_empty_tables(spark, odd):
    bench = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert near_dedup.duplicate_groups(docs).count() == n
        assert mixture.mix(docs).count() == n and sharding.assign_shards(docs).count() == n
        assert lz_fingerprint.compare_with_next(docs).count() == n
        assert decontaminate.find_leaks(docs, bench).count() == (1 if n else 0)
        assert set(docs.columns) <= set(sharding.assign_shards(docs).columns)
    blanks = odd.sparkSession.createDataFrame([(i, t) for i, t in enumerate(["\xa0", "\u3000 \u3000", "\x1f", " ", None])], "doc_id long, text string")
    assert near_dedup.duplicate_groups(blanks).count() == near_dedup.drop_duplicates(blanks).count() == 5
    assert near_dedup.drop_duplicates(odd).count() == 8  # two copies of one row and one equal text go
