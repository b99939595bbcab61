"""Token files: ids equal the library's on whole texts, records survive the round trip, damage is noticed."""

import os
import random
import zlib

import numpy as np
import pytest

from roadstats.llm import records, tokens

ODD = [None, "", " ", "it's 12,5 don't. 'S a,b .. x., é. É, ǅ, ΑΣ. ΑΣ", "<|endoftext|> a<|startoftext|>b", "tab\tand\x1cfile line end.",
       "é ́x ﬁ 漢字, 漢.", "A" * 5000 + "," + " b" * 40_000, "x. y, Z. !!, a.b. 5. '., ''s.",
       "a~b ~ x~. ~~ y", "end.*** é.*** <|endoftext|>. a<|endoftext|>!? b$$$ $$$ 's!! c'!!", "A<|ENDOFTEXT|>B", "É A<|EndOfText|>B. C'S H\u0331 H."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)


def whole(path, text):
    return [*tokens.encoder(path).library.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]


def test_words_in_turn_give_the_ids_of_the_whole_text(path):
    draw = random.Random(1)
    texts = [x or "" for x in ODD] + ["".join(draw.choice("abT'sé,. \n\t!1ß漢~*$") for _ in range(60)) for _ in range(3000)]
    words = tokens.encoder(path)
    for text in texts:
        assert np.frombuffer(words.encode(text), words.kind).tolist() == whole(path, text)[:-1], repr(text)


def test_files_hold_all_documents_in_order(spark, scratch, path):
    rows = [(i * 7 % 101 - 20, ODD[i % len(ODD)]) for i in range(101)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in tokens.document_tokens(spark, scratch, folder=f"file://{scratch}/out").collect()}
    start = 0
    for key, text in sorted(rows):
        ids = np.array(whole(path, text), "<u4")
        assert (found[key]["start"], found[key]["n_tokens"], found[key]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert tokens.document_tokens(spark, scratch, folder=f"{scratch}/out").count() == 0


def test_damage_is_noticed():
    record = records.frame(b"abcdef")
    assert records.unframe(record) == b"abcdef"
    for k in range(len(record)):
        with pytest.raises(records.DamagedRecord):
            records.unframe(record[:k] + bytes([record[k] ^ 1]) + record[k + 1:])
    with pytest.raises(records.DamagedRecord):
        records.unframe(record[:-1])
