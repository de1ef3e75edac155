import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    draw = random.Random(3)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    long = prose(600)
    # The credential is made up for the test.
    rows = [(1, long, "en", "s", 1), (2, long + " end", "en", "s", 1), (3, "too short", "en", "s", 1), (4, None, "en", None, 0),
            (5, prose(40) + " password=abcdefghijkl123", "en", "s", 1), (6, prose(40), None, "t", 1), (6, prose(40), None, "t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, None)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
        seen.append({r["doc_id"] for r in docs.collect()})
    assert seen[0] == {1, 2, 5, 6} and 1 in seen[2]
    assert "abcdefghijkl123" not in " ".join(r["text"] for r in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, None)
    assert {r["doc_id"] for r in packed.collect()} == seen[3]
