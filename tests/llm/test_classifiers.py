"""Quality rules against a plain count, and both classifiers on rows held out from training."""

import random
import re

from pyspark.sql import functions as F

from ledgerlane.llm import quality, toxicity


def plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = {}
    for k in range(len(words) - 7):
        runs.setdefault(tuple(words[k : k + 8]), []).append(k)
    twice = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(8)}
    failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(twice), failed


def test_counts(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b ", " ", "\n", "é", "#", "c\n", "\t"]) for _ in range(rng.randint(0, 200))) for _ in range(300)]
    texts += [None, "", "x " * 5000, "\n".join(["same line of words"] * 9), " ".join(map(str, range(50)))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = quality.judge(frame, None).collect()
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {i: plainly(t) for i, t in enumerate(texts)}
    assert all(r.kept == (not r.base_failed) for r in got)
    assert quality.judge(frame.limit(0), None).count() == 0


def split(spark, folder, label):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed(label, "_label").withColumn(label, F.col("_label"))
    return documents, labels.where("doc_id % 4 > 0"), labels.where("doc_id % 4 = 0").select(F.col("doc_id"), "_label")


def test_quality_on_held_out_rows(spark, large_dir):
    documents, known, apart = split(spark, large_dir, "quality")
    rows = quality.judge(documents.join(apart, "doc_id"), quality.train(documents, known)).where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r._label == k] for k in (1, 0))
    assert len(bad) > 20 and sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_toxicity_on_held_out_rows(spark, large_dir):
    documents, known, apart = split(spark, large_dir, "toxic")
    rows = toxicity.score(documents.join(apart, "doc_id"), toxicity.train(documents, known)).collect()
    toxic, clean = ([r.is_toxic for r in rows if r._label == k] for k in (1, 0))
    assert len(toxic) > 50 and sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    assert quality.train(documents, labels) is None
    assert toxicity.train(documents, labels.limit(0)) == []
    assert [r.is_toxic for r in toxicity.score(documents, []).collect()] == [False, False]


def test_word_parts_and_kinds_are_learnt(spark):
    # Made-up texts: two kinds of bad words, always between two different others in one longer word.
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in ("tal", "mor", "ven", "sil") for b in ("da", "re", "ki", "no")]
    stems = ("zgrub", "qwelt")
    texts, toxic = [], []
    for k in range(800):
        words = rng.choices(plain, k=30)
        if k % 4 == 0:
            words[rng.randrange(30)] = stems[k // 4 % 2].join(rng.sample(plain, 2))
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int")
    chain = toxicity.train(documents, labels)
    unseen = ["morda taldazgrubtalda talno", "morkiqweltmorki venki silre", "morda talno venki", None]
    got = toxicity.score(spark.createDataFrame([*enumerate(unseen)], "doc_id long, text string"), chain).orderBy("doc_id").collect()
    assert [r.is_toxic for r in got] == [True, True, False, False]
    assert (got[0].p_kind_1 > got[0].p_kind_2) != (got[1].p_kind_1 > got[1].p_kind_2)
