import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridestar.llm import rans, token_files
from tests.llm.rows import ODD_TEXTS, documents, empty, prose

TEXTS = [*ODD_TEXTS, " leading", "trailing ", "two  blanks", "a \nb", "a\n b\tc", "x <|endoftext|> y", "it's we'll", "#", *[prose(k, 300) for k in range(8)]]


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 300_000])
def test_round_trip(size):
    pick = np.random.default_rng(size)
    ids = np.minimum(pick.zipf(1.3, size), 50_000).astype(np.uint32)
    table = rans.frequency_table(ids)
    assert table.sum() == 1 << rans.SCALE_BITS
    coder = rans.Coder(table)
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    if size > rans.LANES * rans.STEPS:
        assert (coder.decode(block, 1) == ids[rans.LANES * rans.STEPS :]).all()
        shares = np.bincount(ids)[np.unique(ids)] / size
        assert len(block) < 1.1 * size * -(shares * np.log2(shares)).sum() / 8 + 20_000
    if size:
        with pytest.raises(ValueError, match="checksum"):
            coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


@pytest.mark.parametrize("segment", [1 << 22, 500])
def test_files_hold_the_librarys_ids_in_order(spark, scratch, monkeypatch, segment):
    monkeypatch.setattr(token_files, "SEGMENT", segment)
    monkeypatch.setattr(token_files, "BLOCK", segment // 2)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_tokens(documents(spark, TEXTS).orderBy("value", "n_chars"), f"{scratch}/ids")
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/ids").collect())
    assert [r.doc_id for r in rows] == list(range(1, len(TEXTS) + 1))
    start = 0
    for row, text in zip(rows, TEXTS):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.start == start
        start += len(expected)


def test_repeated_and_missing_ids_and_empty_table(spark, scratch):
    frame = documents(spark, ["b", "a", "c"]).selectExpr("if(doc_id = 3, null, 1L) doc_id", "text")
    token_files.write_tokens(frame, f"{scratch}/odd")
    assert [(r.doc_id, r.start) for r in sorted(token_files.read_tokens(spark, f"{scratch}/odd").collect(), key=lambda r: r.start)] == [(None, 0), (1, 2), (1, 4)]
    token_files.write_tokens(empty(spark), f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
