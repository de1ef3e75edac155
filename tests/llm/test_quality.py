import re

from cinelytics.llm import quality

SCHEMA = "doc_id long, text string, source string, row int"


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_count(spark):
    texts = [None, "", " \t\n", "one", "a b c d e a b c d e", "x x x x x x x", "a b c d e f\n\na b c d e f\n \n \né ß #$ <b>",
             " ".join(str(i % 7) for i in range(40)), "w\x0bx\x0cy\xa0z q\n" * 3, "p q r s t u v p q r s t z p q r s t"]
    rows = [(i, t, "h", 0) for i, t in enumerate(texts)]
    found = quality.text_statistics(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "statistics.*").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: statistics(t) for i, t in enumerate(texts)}


def test_boilerplate_goes_and_depleted_documents_fail(spark):
    def own(i):
        return " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(12))
    notice = "Subscribe to our weekly newsletter and never miss any of the great stories we have for you"
    rows = [(i, f"{own(i)}\n{notice} {i}!", "hot", 1) for i in range(40)]
    rows += [(100, notice + "\nok", "hot", 1), (101, notice, "other", 1), (102, None, None, 1), (None, own(90), None, 1)]
    rows += [(200 + i, own(300) + "\n" + own(301), "hot", 1) for i in range(30)]  # exact copies are one document
    rows += rows[:1]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in quality.quality_rules(docs).collect()}
    assert found[3]["clean_text"] == own(3) and found[3]["quality"]["removed_lines"] == 1 and found[3]["quality"]["kept"]
    assert not found[100]["quality"]["kept"] and not found[100]["quality"]["base_failed"]
    assert found[101]["quality"]["kept"] and found[102]["quality"]["base_failed"] and found[None]["quality"]["kept"]
    assert all(found[200 + i]["quality"]["kept"] and found[200 + i]["clean_text"] == rows[-2][1] for i in range(30))
    kept = quality.apply_quality_rules(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2


def test_every_document_counts_for_the_lines_it_shares(spark):
    def word(i):
        return "".join(chr(97 + i // 26 ** k % 26) for k in range(4))
    menu = "\n".join(f"menu entry {word(k)} of this site" for k in range(20))
    rows = [(h * 1000 + i, f"{menu}\nstory {word(i)}", f"host{h}", 1) for h in range(10) for i in range(30)]
    found = quality.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["quality"]["removed_lines"] for r in found} == {20} and not any(r["quality"]["kept"] for r in found)


def test_copies_count_once_for_their_host(spark):
    rows = [(i, f"shared line\nown {chr(97 + i)}", "h", 1) for i in range(12)] + [(100 + i, "copied", "h", 1) for i in range(30)]
    rows += [(200, None, "h", 1), (201, "1", "h", 1), (202, "", "h", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert quality.shared_lines(docs, max_share=0.5).count() == 12
    assert quality.shared_lines(docs, max_share=0.9).count() == 0


def test_empty_table(spark):
    assert quality.quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
