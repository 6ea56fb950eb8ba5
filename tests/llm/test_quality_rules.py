import re
from collections import Counter

from ridestar.llm import quality_rules
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
    )


def verdicts(frame):
    return {r.doc_id: r for r in quality_rules.judged(frame).select("document.doc_id", *quality_rules.MEASURES, "base_failed", "kept").collect()}


def test_measures_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, *[prose(k, 5 * k) for k in range(40)], prose(1, 60) + "\n" + prose(1, 60), "a b c a b c x a b", "### $%& |<>* a"]
    rows = verdicts(documents(spark, texts))
    assert len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        expected = brute_force(text)
        assert tuple(rows[k][m] for m in quality_rules.MEASURES) == expected
        assert rows[k].base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert rows[k].kept in (False, not rows[k].base_failed)


def test_limits_follow_each_source(spark):
    words = [[f"w{k}x{j}" for j in range(80)] for k in range(60)]
    plain = [" ".join(w) for w in words]
    marked = [" ".join(x + "#" * (1 + k % 3) for x in w) for k, w in enumerate(words)]
    junk = [" ".join(x + "***" for x in w[::-1]) for w in words[:15]]
    frame = documents(spark, plain + junk, sources=1).fillna("s0", ["source"])
    frame = frame.unionByName(documents(spark, marked, first_id=1000, sources=1).selectExpr("* except (source)", "'code' source"))
    rows = verdicts(frame)
    assert all(rows[k + 1].kept for k in range(60))
    assert not any(rows[k + 61].kept for k in range(15))
    assert all(rows[k + 1000].kept for k in range(60))


def test_junk_cannot_set_its_own_limit(spark):
    # The words with stars are made up for the test.
    plain = [" ".join(f"w{k}x{j}" for j in range(80)) for k in range(90)]
    junk = [" ".join(f"j{k}x{j}***" for j in range(80)) for k in range(41)]
    source = "case when doc_id < 1000 then 'usual' when doc_id = 1000 then 'lone' else 'spam' end source"
    frame = documents(spark, plain).unionByName(documents(spark, junk, first_id=1000))
    rows = verdicts(frame.selectExpr("* except (source)", source))
    assert {k for k, r in rows.items() if r.kept} == set(range(1, 91))


def test_texts_are_not_shuffled_for_few_sources(spark):
    found = quality_rules.judged(documents(spark, [prose(k, 60) for k in range(20)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_empty_table(spark):
    assert quality_rules.judged(empty(spark)).count() == 0
