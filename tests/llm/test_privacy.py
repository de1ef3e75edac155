"""All names, addresses and numbers below are made up for the test."""

import re

from cinelytics.llm import privacy

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")))
                    or (kind == "card" and 12 <= len(digits) <= 19 and luhn(digits))
                    or (kind == "phone" and 9 <= len(digits) <= 15)):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def rated(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, terms string")
    found = privacy.sanitise_documents(docs)
    assert found.columns == ["doc_id", "text", "terms", "clean_text", "privacy"]
    return found.orderBy("doc_id").collect()


def test_patterns_match_a_plain_search(spark):
    texts = [None, "", "é mail jo.doe+x@a-b.co.uk, or a@b.c_d@e.f.", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 00010.1.1.0255",
             "card 4539 1488 0343 6467 and 4539148803436468 and 4539-1488-0343-6467", "call +1 (377) 555-0271 or +12 or +1((((2",
             "+4539 1488 0343 6467 x@y.z1.2.3.4", "7" * 50_000 + " " + "a" * 10_000 + "@", "a@b" + ".c" * 30_000,
             "m@x.yz " * 3_000, "\U0001f600 q@w.er\n+49 30 1234567"]
    rows = rated(spark, texts)
    for text, row in zip(texts, rows):
        assert row["privacy"]["base_spans"] == row["privacy"]["spans"] == plain_spans(text)
    clean = [r["clean_text"] for r in rows]
    assert clean[:2] == [None, ""] and clean[4] == "card <card> and 4539148803436468 and <card>"
    assert clean[5] == "call <phone> or +12 or +1((((2"


def test_words_that_reveal_an_identifier_are_found_everywhere(spark):
    with_mail = [f"{'abcdefgh'[i] * 4} {'ghijklmn'[i] * 4}, Kowalska: k.7@mail.example {'stuvwxyz'[i] * 5}." for i in range(6)]
    # One context, however often it is copied.
    copies = ["The zebra knows z@mail.example well."] * 9
    plain = [f"Nothing to write about the {'lmnopqrs'[i % 8] * 4} at all." for i in range(300)]
    rows = rated(spark, [*with_mail, "Ask kowalska, not Kowalskas.", *copies, *plain])
    at = with_mail[0].index("Kowalska")
    assert rows[0]["privacy"]["spans"].startswith(f"term:{at}:{at + 8},email:")
    assert rows[0]["clean_text"] == "aaaa gggg, <term>: <email> sssss."
    assert rows[6]["privacy"]["spans"] == "term:4:12" and rows[6]["clean_text"] == "Ask <term>, not Kowalskas."
    assert all(r["privacy"]["n_term"] == 0 for r in rows[7:])


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.cd"), (1, "a@b.cd"), (None, "a@b.cd")], "doc_id long, text string")
    assert privacy.sanitise_documents(docs.limit(0)).count() == 0
    assert [r["clean_text"] for r in privacy.sanitise_documents(docs).collect()] == ["<email>"] * 3


def test_running_total(spark):
    from pyspark.sql import functions as F
    sizes = [0, 1, 255, 256, 257, 1000]
    rows = spark.createDataFrame([(list(range(n)),) for n in sizes], "v array<int>")
    got = [r[0] for r in rows.select(privacy.running_total(F.col("v"))).collect()]
    assert got == [[i * (i + 1) // 2 for i in range(n)] for n in sizes]
