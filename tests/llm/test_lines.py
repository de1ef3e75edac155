import random

from cinelytics.llm import lines


def plain_count(rows):
    """Lines that go, by comparing all pairs."""
    every = [(d, i, tuple(line.lower().split())) for d, t in rows for i, line in enumerate(t.split("\n"))]
    gone = {}
    for d, i, w in every:
        if w and any((e < d and (v == w or (min(len(v), len(w)) >= 5 and lines.one_word_apart(v, w))))
                     or (e == d and j < i and v == w) for e, j, v in every):
            gone[d] = gone.get(d, 0) + 1
    return gone


def test_removed_lines_match_all_pairs(spark):
    draw = random.Random(1)
    rows = [(d, "\n".join(" ".join(draw.choice("a b c D".split()) for _ in range(draw.choice([0, 1, 4, 5, 6, 7, 8])))
                          for _ in range(6))) for d in range(60)]
    found = lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["removed_lines"] for r in found.collect() if r["removed_lines"]} == plain_count(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(2, "one\n\n two three \nONE", "a"), (1, "two  Three\nlast", "b"), (3, None, "c"), (4, "", "d"),
            (None, "last", "e"), (None, "last", "e"), (5, long, "f"), (6, long + " more", "g"), (7, long, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = lines.deduplicate_lines(docs)
    assert set(found.columns) == {*docs.columns, "removed_lines"}
    assert {r["row"]: r["text"] for r in found.collect()} == {
        "a": "one\n", "b": "two  Three\nlast", "c": None, "d": "", "e": "", "f": long, "g": "", "h": ""}
    assert found.count() == len(rows) and lines.deduplicate_lines(docs.limit(0)).count() == 0


def test_deletion_keys_agree_with_shorter_lines():
    words = "a b c b a".split()
    keys = lines.deletion_keys(words)
    assert keys[1:] == [lines.deletion_keys(words[:i] + words[i + 1:])[0] for i in range(5)]
