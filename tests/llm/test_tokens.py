import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wideclass.llm import addressable, token_counts, token_store, tokenize
from wideclass.llm.merge_replay import SPLIT_PATTERN, read_ranks

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(FOLDER, "byte_bpe_50k.json")
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")

# Made up for the tests: white space of all kinds, marks, other scripts, special strings.
TEXTS = [
    None,
    "",
    " ",
    "one",
    "It's  two   spaces, \n \n tabs\t and more \n",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa bananananana",
    "naïve café, 東京 12345 😀!!! ...",
    "end<|endoftext|> of text \n <|endoftext|>",
    "word " * 5000,
    "It's  two   spaces, \n \n tabs\t and more \n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", 7) for i, text in enumerate(TEXTS)] + [(None, "no id", None, 7), (3, "one", "en", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_tokens int")


def test_round_trip_equals_the_library(docs):
    with open(RANKS, "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = tokenize.round_trip_digests(docs, RANKS).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert len(got) == docs.count()
    for row in got:
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_counts_are_stored_once_and_used_again(spark, docs, tmp_path):
    library = SentencePieceProcessor(model_file=MODEL)
    cache = str(tmp_path / "cache")
    want = sorted((str(r.doc_id), len(library.encode(r.text or ""))) for r in docs.collect())
    for _ in range(2):
        got = token_counts.count_tokens(docs, MODEL, cache, limit=100)
        assert sorted((str(r.doc_id), r.n_tokens) for r in got.collect()) == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS} | {"no id"})
    files = len(os.listdir(cache))
    token_counts.count_tokens(docs.limit(0), MODEL, cache).collect()
    assert {r.over_limit for r in got.where("doc_id = 8").collect()} == {True}
    assert files


def test_codes_give_any_integer():
    values = np.array([0, 1, 255, 256, 65535, 65536, 50256, 2**32 - 1] * 40, np.uint32)
    codes = addressable.Codes(addressable.encode(values))
    places = np.random.default_rng(1).permutation(len(values))
    assert (codes.at(places) == values[places]).all()
    assert len(addressable.Codes(addressable.encode(values[:0])).at(np.zeros(0))) == 0


def test_store_holds_the_library_s_ids(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 50)
    library = Tokenizer.from_file(DEFINITION)
    known = docs.where("doc_id is not null and doc_id <> 3")
    path = str(tmp_path / "store")
    token_store.write_store(known, DEFINITION, path)
    start = 0
    rows = sorted(token_store.store_index(spark, path).collect())
    texts = {r.doc_id: r.text or "" for r in known.collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = np.array([*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    wanted = spark.createDataFrame([(5, 2), (5, 10_000), (8, 4999)], "doc_id bigint, place bigint")
    got = {(r.doc_id, r.place): r.token for r in token_store.read_tokens(spark, path, wanted).collect()}
    assert got == {(d, p): library.encode(texts[d]).ids[p] for d, p in ((5, 2), (8, 4999))}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert tokenize.encode_documents(none, RANKS).count() == 0
    token_store.write_store(none, DEFINITION, str(tmp_path / "none"))
    assert token_store.store_index(spark, str(tmp_path / "none")).count() == 0
