import random

import numpy as np

from cinelytics.llm import toxicity

INSULTS = ["loser", "worthless", "moron"]


def made_up_texts(count, seed):
    """Invented sentences; every third text holds an insult."""
    draw = random.Random(seed)
    parts = ["ta", "re", "on", "lis", "er", "mo", "ven", "ka", "or", "wo"]
    texts, labels = [], []
    for i in range(count):
        words = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(draw.randint(5, 80))]
        if i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        texts.append(" ".join(words) + ".")
        labels.append(int(i % 3 == 0))
    return texts, labels


def trained(spark, texts, labels):
    return toxicity.train(spark.createDataFrame(list(zip(texts, labels)), "text string, toxic int"))


def test_held_out_accuracy_and_inserted_characters(spark):
    texts, labels = made_up_texts(900, 1)
    model = trained(spark, texts, labels)
    fresh, truth = made_up_texts(300, 2)
    odd = [None, "", "ta re on lis you lo-ser er mo", "ta re on lis you loooser er mo", "Q" * 30_000]
    rows = [(i, t, 1.0) for i, t in enumerate(fresh + odd)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxicity double"), model)
    found = np.array([r["toxicity"] for r in scored.orderBy("doc_id").collect()])
    assert ((found >= 0) & (found <= 1)).all()
    assert np.mean((found[:300] >= 0.5) == np.array(truth)) > 0.95
    assert found[300] == found[301] < 0.5 and found[304] < 0.5
    assert found[302] > np.median(found[:300][np.array(truth) == 0]) + 0.1


def test_position_in_a_batch_changes_no_score(spark):
    texts, labels = made_up_texts(300, 3)
    model = trained(spark, texts, labels)
    together = toxicity.text_evidence(texts, model.weights, model.levels)
    alone = [toxicity.text_evidence([t], model.weights, model.levels)[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-3)


def test_mild_words_count_by_their_number(spark):
    """Invented texts: sound ones hold one mild word at times, toxic ones several."""
    draw = random.Random(7)
    texts, labels = [], []
    for i in range(600):
        words = draw.choices(["the", "cat", "river", "walks", "under", "seven", "lamps", "while", "nobody", "sings"], k=60)
        for _ in range(6 if i % 3 == 0 else i % 2):
            words[draw.randrange(len(words))] = "gromble" + "".join(draw.choices(["r", "st", "nd", "ing", "a", "ox", "li"], k=2))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts[400:])), "doc_id long, text string"),
                                     trained(spark, texts[:400], labels[:400]))
    found = [r["toxicity"] >= 0.5 for r in scored.orderBy("doc_id").collect()]
    assert np.mean(np.array(found) == np.array(labels[400:])) > 0.95


def test_one_label_or_no_rows_gives_low_scores(spark):
    for texts, labels in ((["a b"], [0]), (["you loser"] * 5, [1] * 5), ([], [])):
        model = trained(spark, texts, labels)
        docs = spark.createDataFrame([(1, "loser"), (2, None)], "doc_id long, text string")
        assert all(r["toxicity"] < 0.01 for r in toxicity.score_toxicity(docs, model).collect())
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score_toxicity(empty, model).count() == 0
