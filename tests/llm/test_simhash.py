import random

from cinelytics.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def plain_fingerprint(text):
    import xxhash
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        low = low.replace(space, " ")
    words = [w for w in low.split(" ") if w]
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """{doc_id: smallest reachable doc_id}; prints: {doc_id: fingerprint}."""
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_plain_version():
    texts = [None, "", "One", "É Été a\xa0b C", "a b c d e f g a b c d", "x\x0by\tz\r\nw v " * 9]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_links_reach_the_same_components_as_all_pairs(spark):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {}
    for i in range(260):  # made-up fingerprints: chains and dense groups around a few centres
        base = draw.choice(centres) if i % 3 else draw.choice(list(prints.values()) or centres)
        for _ in range(draw.randrange(6)):
            base ^= 1 << draw.randrange(64)
        prints[i] = base
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints.values())]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    label = {p: p for p in prints.values()}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 64
        label[root(a)] = root(b)
    expected = plain_components(prints)
    for a in prints:
        for b in prints:
            assert (root(prints[a]) == root(prints[b])) == (expected[a] == expected[b])


def test_groups_and_removal_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash, "KEY_BLOCK", 3)  # many keys are then compared block against block
    draw = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    long = " ".join(draw.choices(words, k=400))
    rows = [(9, long, "x", 1), (4, long + " end", "x", 1), (7, long.upper(), "x", 1), (5, "other text", None, 2),
            (5, "other text", None, 2), (6, None, None, 3), (8, "", None, 3), (None, "alone here", None, 4)]
    rows += [(20 + i, long.replace(" ", "\n", 1) + f" {i}", "x", 1) for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = simhash.near_duplicate_groups(docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] % 2**64 for r in found if r["doc_id"] is not None}
    expected = plain_components(prints)
    assert len(found) == len(rows)
    assert all(r["component_id"] == expected[r["doc_id"]] for r in found if r["doc_id"] is not None)
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted([*{expected[i] for i in prints}, 5]) and None in ids
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_each_keep_a_row(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(60)) for w in ("alpha", "beta"))
    rows = [(3, a), (5, a), (5, b), (8, b), (8, b), (None, "gamma delta epsilon zeta eta"), (None, "one two three four five six")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([rows[0], rows[2], *rows[5:]], key=str)
