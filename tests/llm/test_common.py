import gc

from pyspark.sql import functions as F

from ridestar.llm.bpe import BpeColumns, WordCodec
from ridestar.llm.common import MADE, Memo, Shared
from tests.llm.rows import ODD_TEXTS, documents


def test_workers_keep_one_codec_for_all_queries(spark):
    @F.udf("int")
    def codecs(_):
        return sum(isinstance(held, WordCodec) for held in gc.get_objects())

    for _ in range(3):
        documents(spark, ODD_TEXTS).repartition(4).select(BpeColumns(spark).ids(F.col("text"))).collect()
    counts = {row[0] for row in documents(spark, ODD_TEXTS).repartition(4).select(codecs("doc_id")).collect()}
    assert 1 in counts and max(counts) == 1


def test_new_content_replaces_what_was_made_before(spark):
    made = [Shared(spark, value).made(list) for value in ((1, 2), (1, 2), (3,))]
    assert made == [[1, 2], [1, 2], [3]] and made[0] is made[1]
    assert MADE.pop(list)[1] == [3]


def test_memo_forgets_and_leaves_out_long_texts():
    asked = []
    memo = Memo(lambda key: asked.append(key) or len(key), limit=2)
    long = "x" * 1000
    assert [memo[k] for k in ("a", "a", long, long, "b", "c", "a")] == [1, 1, 1000, 1000, 1, 1, 1]
    assert asked == ["a", long, long, "b", "c", "a"] and len(memo) == 2
