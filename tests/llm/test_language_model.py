import math
import re
from collections import Counter

import pytest

from ridestar.llm import language_model
from ridestar.llm.subword_lattice import Lattice
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


def every_way(text, pieces):
    """Probability of all segmentations, one by one."""
    return sum(p * every_way(text[len(name) :], pieces) for name, p in pieces.items() if text.startswith(name)) if text else 1.0


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁": 0.1, "▁a": 0.05, "a": 0.2, "b": 0.1, "ab": 0.15, "ba": 0.1, "aba": 0.05}
    lattice = Lattice({k: math.log(p) for k, p in pieces.items()}, [math.log(0.001)] * 256, math.log(0.2))
    for word in ("a", "ab", "abab", "babbaaba"):
        assert math.isclose(lattice.score(word), math.log(0.2 * every_way("▁" + word, pieces)))
    assert math.isclose(lattice.score("aé"), math.log(0.2 * (0.1 * 0.2 + 0.05) * 1e-6))
    assert -1e9 < lattice.score("ab" * 5000) < -1000


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_scores_match_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = [*ODD_TEXTS, *[prose(k, 60) for k in range(30)], "neverseen wordsonly here"]
    frame = documents(spark, texts).selectExpr("*", "doc_id % 5 > 0 and doc_id < 42 training")
    rows = {r.doc_id: r for r in language_model.score_texts(frame).collect()}
    known = Counter(t for k, text in enumerate(texts, 1) if k % 5 and k < 42 for t in tokens(text))
    total = sum(known.values())
    assert len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        own = tokens(text)
        base = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in own)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(t in known for t in own), total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9)
        assert rows[k].score < 0


def test_no_training_texts_repeated_ids_and_empty_table(spark):
    frame = documents(spark, ["a b", "c"]).selectExpr("if(doc_id = 2, null, doc_id) doc_id", "text", "false training")
    rows = language_model.score_texts(frame.union(frame)).collect()
    assert len(rows) == 4
    assert all(r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
    assert language_model.score_texts(empty(spark).selectExpr("*", "true training")).count() == 0
