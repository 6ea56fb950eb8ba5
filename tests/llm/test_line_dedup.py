import re

from ridestar.llm import line_dedup
from tests.llm.rows import ODD_TEXTS, documents, empty, prose

NOTE = "All rights of this site reserved."


def cleaned(frame, **options):
    rows = line_dedup.remove_widespread_lines(frame, **options).select("document.*", "n_lines", "n_removed")
    return {r[0]: r for r in rows.collect()}


def test_removes_lines_that_many_sites_share(spark):
    texts = [f"{prose(k, 40)}\n {NOTE} \n{prose(100 + k, 30)}" for k in range(12)]
    rows = cleaned(documents(spark, texts, sources=12), min_sites=10)
    for k, text in enumerate(texts, 1):
        assert rows[k][1] == "\n".join(line for line in text.split("\n") if line.strip() != NOTE)
        assert rows[k]["n_removed"] == 1
        assert rows[k]["value"] == "extra"


def test_threshold_counts_sites_exactly(spark):
    body = [prose(k, 60) for k in range(40)]
    few = documents(spark, [f"{b}\n{NOTE}" for b in body], sources=5).where("source is not null")
    assert sum(r["n_removed"] for r in cleaned(few, min_sites=5).values()) == few.count()
    assert sum(r["n_removed"] for r in cleaned(few, min_sites=6).values()) == 0


def test_copies_of_whole_documents_stay_whole(spark):
    copies = documents(spark, [prose(1, 80)] * 30, sources=15)
    assert {r[1] for r in cleaned(copies, min_sites=5).values()} == {prose(1, 80)}


def test_short_pages_lose_a_long_footer(spark):
    footer = prose(500, 30).replace("\n", " ")
    pages = [f"{prose(k, 90)}\n{footer}" for k in range(12)] + [f"Page number {k} is short\n{footer}" for k in range(12)]
    rows = cleaned(documents(spark, [*pages, footer], sources=12).fillna("s99", ["source"]), min_sites=8)
    assert [rows[k + 13][1] for k in range(12)] == [f"Page number {k} is short" for k in range(12)]
    assert rows[25][1] == footer


def test_edited_copies_keep_their_body(spark):
    copies = [f"{prose(1, 80)}\nThis copy was edited by site {k}" for k in range(30)]
    rows = cleaned(documents(spark, copies, sources=15), min_sites=5)
    assert [rows[k][1] for k in range(1, 31)] == copies


def test_menu_entries_go_and_ordinary_short_lines_stay(spark):
    texts = [f"Home\nContact us\n{prose(k, 90)}" + "\nVery well." * (k < 7) for k in range(12)]
    rows = cleaned(documents(spark, texts, sources=12), min_sites=5)
    assert [rows[k + 1][1] for k in range(12)] == [text.removeprefix("Home\nContact us\n") for text in texts]


def test_odd_rows(spark):
    frame = documents(spark, ODD_TEXTS * 3, sources=11)
    frame = frame.union(frame).unionByName(frame.selectExpr("cast(null as bigint) doc_id", "* except (doc_id)"))
    rows = line_dedup.remove_widespread_lines(frame, min_sites=3).select("document.text").collect()
    assert len(rows) == 9 * len(ODD_TEXTS)
    assert sum(r.text is None for r in rows) == 9
    assert line_dedup.remove_widespread_lines(empty(spark)).count() == 0


def test_the_lines_of_each_document_are_not_broadcast(spark):
    frame = documents(spark, [f"{prose(k, 30)}\n{NOTE}" for k in range(30)], sources=15)
    found = line_dedup.remove_widespread_lines(frame)
    top = re.findall(r"\w+Join\b", found._jdf.queryExecution().executedPlan().toString())[0]
    assert top == "SortMergeJoin"
