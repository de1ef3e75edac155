import os
import random

from cinelytics.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", "a", "  two  spaces ", " ", "née 漢字 \n\n \U0001f600 end", "The quick brown fox, 1234 jumps! " * 3, "x" * 300]


def best_pieces(vocabulary, text):
    """Ids of the best total score by trying every piece at every place; ties go to the longer last piece."""
    known = {vocabulary.texts[i]: (s, i) for i, s in zip(vocabulary.piece.tolist(), vocabulary.score.tolist()) if i >= 0}
    best, last = [0.0] + [float("-inf")] * len(text), [None] * (len(text) + 1)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            part = text[start:end]
            score, piece = known.get(part, (vocabulary.unknown_score, pieces.UNKNOWN) if len(part) == 1 else (float("-inf"), None))
            if best[start] + score > best[end]:
                best[end], last[end] = best[start] + score, (start, piece)
    found, end = [], len(text)
    while end:
        start, piece = last[end]
        found = (list(vocabulary.expand(pieces.np.array([piece]), text[start:end])) if piece == pieces.UNKNOWN else [piece]) + found
        end = start
    return found


def test_words_and_chunks_give_the_best_pieces():
    vocabulary = pieces.Vocabulary(MODEL)
    draw = random.Random(0)
    texts = [*TEXTS, "".join(draw.choices("aaabé -\n", k=3000)), " ".join("".join(draw.choices("theinr", k=draw.randint(1, 90))) for _ in range(300))]
    for text, ids in zip(texts, pieces.encode_texts(vocabulary, texts)):
        if text:
            expected = best_pieces(vocabulary, " " + text)
            assert ids.tolist() == expected
            for chunk in (16, 24, 64, 512):
                assert pieces.encode_chunked(vocabulary, " " + text, chunk).tolist() == expected


def test_round_trip_through_spark(spark):
    giant = "No break" + "abc, né\n" * 9000
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS, giant, giant])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = pieces.decode_pieces(pieces.encode_pieces(docs, MODEL), MODEL)
    assert [r["decoded"] for r in found.orderBy("doc_id").collect()] == [r[1] for r in rows]
    checked = pieces.encode_pieces(docs, MODEL, restored_col="decoded").orderBy("doc_id").collect()
    assert [r["decoded"] for r in checked] == [None] + [True] * (len(rows) - 1)
    assert pieces.decode_pieces(pieces.encode_pieces(docs.limit(0), MODEL), MODEL).count() == 0
