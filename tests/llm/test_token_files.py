import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesops.llm import token_files
from tests.llm.conftest import documents


def test_files_hold_every_id(spark, odd_rows, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RECORD", 5_000)
    monkeypatch.setattr(token_files, "PART", 30_000)
    rows = [*odd_rows, (50, "An <|endoftext|> in a text.", "a"), (-4, "before all", None)]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(spark, rows), path)
    got = token_files.read_tokens(spark, path).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((-99 if i is None else i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
                  for i, t, _ in rows)
    assert sorted((-99 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in got) == want
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(row.ids) // 4, zlib.crc32(row.ids))
        at += row.n_tokens
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == [None, *sorted(i for i, _, _ in rows if i is not None)]
    records = spark.read.parquet(path + "/records").collect()
    assert len(records) > 5 and len({r.part for r in records}) > 1


def test_no_documents(spark, no_documents, tmp_path):
    token_files.write_tokens(no_documents, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_blocks_stand_alone_and_damage_is_found():
    draw = np.random.default_rng(3)
    ids = np.minimum(draw.geometric(0.01, 70_001), 60_000).astype(np.uint16)
    codec = token_files.Codec(token_files.slots(np.bincount(ids, minlength=1 << 16)))
    data = codec.encode(ids)
    assert (codec.decode(data)[:len(ids)] == ids).all()
    assert (codec.decode(data, 2, 3) == ids[2 * token_files.BLOCK:3 * token_files.BLOCK]).all()
    shares = np.bincount(ids) / len(ids)
    entropy = -(shares[shares > 0] * np.log2(shares[shares > 0])).sum() / 8
    assert len(data) < 1.2 * entropy * len(ids)
    broken = bytearray(data)
    broken[-5000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        codec.decode(bytes(broken))


def test_slots_of_few_and_many_ids():
    for counts in (np.array([0, 5, 0]), np.arange(1 << 16), np.array([1, 10 ** 13]), np.ones(3)):
        shares = token_files.slots(counts)
        assert shares.sum() == 1 << 20 and ((shares > 0) == (counts > 0)).all()
