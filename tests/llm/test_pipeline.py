import pytest

import corpus_pipeline
from ridestar.llm.bpe import WordCodec, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


@pytest.fixture()
def folder(spark, scratch):
    item = " ".join(prose(900, 30).split())
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_in_order(spark, folder):
    note = "All rights of this site reserved."
    distinct = [" ".join(f"w{k}x{j}" for j in range(90)) for k in range(24)]
    leaked = distinct[0][:200].rsplit(" ", 1)[0] + " " + " ".join(prose(900, 30).split()) + " " + " ".join(f"leak{j}" for j in range(60))
    texts = [*(f"{d}\n{note}" for d in distinct), distinct[5], leaked, *ODD_TEXTS]
    frame = documents(spark, texts, sources=12).drop("found")
    frame.write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(1, 25), 26}
    assert all("reserved" not in r.decoded for r in rows.values())
    rest = leaked.replace(" ".join(prose(900, 30).split()), "")
    assert rows[26].ids == memoryview(WordCodec(tokenizer_file("word_bpe_49k.json")).encode(rest)).cast("i").tolist()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_each_stage_keeps_the_columns_and_takes_odd_rows(spark, folder, stage):
    odd = documents(spark, ODD_TEXTS)
    odd = odd.union(odd).unionByName(odd.selectExpr("cast(null as bigint) doc_id", "* except (doc_id)"))
    for frame in (odd, empty(spark)):
        kept = stage[1](spark, frame, folder)
        assert kept.columns == frame.columns
        assert kept.count() <= frame.count()
