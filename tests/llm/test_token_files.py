import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, sentence
from wayfare.llm.token_files import frame_record, read_record, token_file_digest

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up to meet every rule by which a tokenizer splits a text.
TRICKY = ["don't 'stop' it's  two   spaces\n\n\tTabs 3rd 4.5% m² ½ª", "<|endoftext|> Привет мир, naïve café — “quoted” …",
          " lead", "trail ", " nbsp  x", "a'b 'c d' e's\n'll", "", None, "x" * 5000, "é ok new", "日本語 text"]


def test_ids_match_the_tokenizer(spark):
    texts = TRICKY + [sentence(i, 30) for i in range(50)]
    docs = documents(spark, texts, extra="start").repartition(5)
    tokenizer = Tokenizer.from_file(PATH)
    found = {r["doc_id"]: r for r in token_file_digest(spark, docs, PATH).collect()}
    start = 0
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        r = found[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table_and_repeated_ids(spark):
    docs = documents(spark, ["a b", "c"])
    assert token_file_digest(spark, docs.limit(0), PATH).count() == 0
    twice = token_file_digest(spark, docs.union(docs).selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text"), PATH).collect()
    assert [r["doc_id"] for r in sorted(twice, key=lambda r: r["start"])] == [None, None, 1, 1]


def test_damage_is_found(tmp_path):
    data = bytearray(frame_record(b"some ids"))
    path = tmp_path / "one"
    path.write_bytes(data)
    with open(path, "rb") as stream:
        assert read_record(stream, 0) == b"some ids"
    data[14] ^= 1
    path.write_bytes(data)
    with open(path, "rb") as stream, pytest.raises(ValueError):
        read_record(stream, 0)
