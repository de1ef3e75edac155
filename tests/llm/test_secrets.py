import os
import random
import re
import time

from cinelytics.llm import secrets

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# All credentials below are made up for the test.
RANDOM = "q7Zt9XwKp3LmVb82RfYc6HsD"


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return secrets.scan_secrets(docs, RANKS, mask="#").orderBy("doc_id").collect()


def test_patterns_random_strings_and_exclusions(spark):
    digest, uuid = "0123456789abcdef" * 4, "123E4567-E89B-12D3-A456-426614174000"
    texts = [None, "", "é Password = 'abcdefghijkl' x", "token: short then API-KEY=no api_key=abc.def/ghi=jkl",
             "AKIA" + "Q" * 14 + " AKIA" + "Q" * 13, digest, uuid, f"({RANDOM})", "a_long_name_of_4_parts_and_words",
             f"secret={RANDOM}", "token=password=abcdefghijkl"]
    spans = [r["secrets"]["spans"] for r in scan(spark, texts)]
    assert spans == ["", "", "assign:2:26", f"assign:{texts[3].index('api_key=')}:{len(texts[3])}", "access:0:18",
                     "hex:0:64", "", f"random:1:{1 + len(RANDOM)}", "", f"assign:0:{7 + len(RANDOM)}", "assign:0:27"]
    assert [r["secrets"]["redacted"] for r in scan(spark, texts)][7] == "(#)"


def test_random_strings_beside_a_pattern_are_found(spark):
    access, digest = "AKIA" + "Q" * 16, "0123456789abcdef" * 2 + "01234567"
    texts = [f"{access}/{RANDOM}", f"{digest}/{RANDOM} x", f"{RANDOM}_{digest}-{RANDOM}", f"{RANDOM}/token={RANDOM}",
             f"{digest}/a_long_name_of_4_parts_and_words", f"{access}/{access}"]
    found = scan(spark, texts)
    assert [r["secrets"]["spans"] for r in found] == [
        "access:0:20,random:21:45", "hex:0:40,random:41:65", "random:0:24,hex:25:65,random:66:90",
        "random:0:24,assign:25:55", "hex:0:40", "access:0:20,access:21:41"]
    assert [r["secrets"]["redacted"] for r in found][:3] == ["#/#", "#/# x", "#_#-#"]


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, "s"), (1, f"a {RANDOM} b", "s"), (None, "plain", None)],
                                 "doc_id long, text string, secrets string")
    clean = secrets.redact_secrets(docs, RANKS)
    assert clean.columns == docs.columns
    assert sorted(str(r["text"]) for r in clean.collect()) == ["None", "a <secret> b", "plain"]
    assert secrets.redact_secrets(docs.limit(0), RANKS).count() == 0


def test_many_short_parts_take_no_time(spark):
    start = time.monotonic()
    assert secrets.KNOWN.fullmatch("A-" * 5_000 + "12345") is None
    assert time.monotonic() - start < 1
    assert scan(spark, ["A-" * 5_000 + "12345", "word " * 200_000])[1]["secrets"]["spans"] == ""


def test_patterns_match_a_character_by_character_search(spark):
    """Random strings of the patterns' own parts, against a search that tries every start in turn."""
    draw = random.Random(5)
    parts = ["password", "Token", "api-key", "APIKEY", "secret", "AKIA", "AKI", ":", "=", " ", '"', "'", "a1b2c3d4e5f6", "0123456789abcdef",
             "ABCDEF0123456789", "xyz", "é", "\n", "/", "."]
    texts = ["".join(draw.choices(parts, k=30)) for _ in range(300)]
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(text, at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(text, at):
        for word in ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey"):
            if word != "api-key" and text[at:at + len(word)].lower() == word:
                rest = re.match("[\"']?\x20*[:=]\x20*[\"']?", text[at + len(word):])
                if rest:
                    # The value may start with characters that the separator could also take, such as '='.
                    start = at + len(word) + rest.end()
                    end = run(text, start, value)
                    if end > start:
                        return end, end - start >= 12
        return None

    def spans(text):
        found = []
        for kind, match in enumerate((
                assigned,
                lambda t, i: t[i:i + 4] == "AKIA" and (e := run(t, i + 4, set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))) > i + 4
                and (e, e - i >= 18),
                lambda t, i: (e := run(t, i, set("0123456789abcdef"))) > i and (e, e - i >= 16))):
            at = 0
            while at < len(text):
                hit = match(text, at)
                if hit and hit[1]:
                    found.append((at, kind, hit[0]))
                at = hit[0] if hit else at + 1
        return secrets.joined(sorted(found))

    got = [r["secrets"]["base_spans"] for r in scan(spark, texts)]
    assert got == [spans(t) for t in texts] and sum(map(bool, got)) > 100
