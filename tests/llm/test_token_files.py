import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indicus.llm import queries, token_files
from indicus.session import work_dir

from .texts import corpus

ODD = ["a  b", "a   b ", " lead", "x\n y", "x \n  y", "it's  I'll", "été 日本 語", "tab\t b", "a b  c", "\x1c d", "<|endoftext|> z", "1 2 34  5", "a.\nB c;\n\nD", "őabc abcő ab12 a_b e\u0301a ²x x²",
       "don't!?\n x", ".,;", "a.\x1c b", "word.\u00a0next\u2003x", "\n", "\nA", "a\n", "a \nb", "ſ K"]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_reads_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    data = token_files.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (token_files.unpack(data, len(ids), bits) == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_hold_the_ids_of_whole_texts_in_order(spark, name):
    docs = corpus(spark).select("doc_id", "text").unionByName(spark.createDataFrame(enumerate(ODD, 1000), "doc_id long, text string"))
    docs = docs.unionByName(docs.where("doc_id < 4")).unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    expected, start = [], 0
    for doc, text in sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode())):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    folder = work_dir(spark, "test_token_files")
    token_files.write_token_files(docs, tokenizer_path(name), folder, end_id=2, file_docs=20, block_ids=100)
    got = token_files.read_documents(spark, folder).orderBy("start").collect()
    assert [tuple(r) for r in got] == expected

    files = token_files.token_files(spark, folder).orderBy("number").collect()
    assert len(files) > 2 and sum(f.n_ids for f in files) == start
    every = np.frombuffer(b"".join(r[3] for r in expected), "<u4")
    file = token_files.TokenFile(files[1].path)
    assert file.bits == 16
    for a, b in [(0, 1), (95, 205), (99, 100), (0, file.n_ids), (file.n_ids - 1, file.n_ids + 5), (7, 7)]:
        assert (file.ids(a, b) == every[files[1].start + a : min(files[1].start + b, files[1].start + file.n_ids)]).all()
    assert file.document(3).tobytes() == expected[files[0].n_docs + 3][3]


def test_an_empty_table_gives_no_documents(spark):
    folder = work_dir(spark, "test_token_files")
    token_files.write_token_files(corpus(spark).limit(0), tokenizer_path(), folder, end_id=2)
    assert token_files.read_documents(spark, folder).count() == 0


def test_checksums_of_stored_documents(spark, sf0001):
    plain, start = Tokenizer.from_file(tokenizer_path()), 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in queries.packed_token_ids(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for doc in sorted(texts):
        ids = plain.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert got[doc] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
