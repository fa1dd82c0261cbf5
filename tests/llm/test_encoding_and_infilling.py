"""Word-table encoding and infilling against plain versions over odd texts.  All texts are made up."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflux.llm import infilling, word_encoding
from keyflux.llm.infilling import fill_in_middle, restored_text
from keyflux.llm.jobs import encoded_documents, infilling_documents
from keyflux.llm.word_encoding import decode_documents, encode_documents
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, ids string, n string, word string, form string"
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

TEXTS = [
    None, "", " ", "\n\t  \r\n", "one", " one two ", "It's  the END, isn't it? Yes\x85no\xa0maybe\x1cso\x0bvt\x0cff",
    "a<|endoftext|>b <|startoftext|> <|endoftext|", "ΟΔΥΣΣΕΥΣ İstanbul ǅ H̱ é ́x Å ﬁ", "日本語のテキスト 한국어 가 👩‍👩‍👧 123 4٣",
    "x" * 50_000, "<P", "keep <S> as it is", "word " * 5_000 + "\n", "é" * 4_095 + " é" * 3_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(5)
    texts = TEXTS + ["".join(r.choice("ab é \n'sT.,9<日") for _ in range(r.randrange(1, 3_000))) for _ in range(60)]
    rows = [(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "No id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block_words", [1, 1 << 22])
def test_ids_equal_the_tokenizer_on_whole_texts(docs, monkeypatch, block_words):
    monkeypatch.setattr(word_encoding, "BLOCK_WORDS", block_words)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.ids, r.decoded) for r in decode_documents(encode_documents(docs, TOKENIZER), TOKENIZER).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_ids_decode_to_pieces(spark):
    rows = spark.createDataFrame([(1, [320, 49407, 0]), (1, []), (None, None)], "doc_id bigint, ids array<int>")
    text = Tokenizer.from_file(TOKENIZER).decode([320, 49407, 0], skip_special_tokens=False)
    assert sorted((r.decoded, r.ids) for r in decode_documents(rows, TOKENIZER).collect()) == [("", []), ("", []), (text, [320, 49407, 0])]
    unknown = spark.createDataFrame([(1, [10**6])], "doc_id bigint, ids array<int>")
    with pytest.raises(Exception, match="out of bounds"):
        decode_documents(unknown, TOKENIZER).collect()


def test_tokenizer_with_a_decoder_is_refused():
    with pytest.raises(ValueError, match="decoder"):
        word_encoding.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def parted(doc_id, text, percent=50):
    text = text or ""
    ends = [0, *(m.end() for m in UNITS.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(ends) - 1, "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("percent, block_bytes", [(50, 4096), (100, 4096), (100, 7)])
def test_cuts_equal_a_walk_over_all_units(docs, monkeypatch, percent, block_bytes):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block_bytes)
    want = [parted(*r, percent) for r in docs.select("doc_id", "text").collect()]
    out = fill_in_middle(docs, percent=percent)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)
    assert {r.form for r in out.collect()} == {"plain", "spm", "psm"}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")))
    assert texts.exceptAll(out.select("doc_id", restored_text())).count() == 0


def test_every_cut_of_a_text():
    text = "  ab é\n日本 c  " * 40 + "end \t"
    ends = [0, *(m.end() for m in UNITS.finditer(text))]
    tree = infilling.UnitTree(text.encode())
    assert [tree.cut(k) for k in range(tree.units + 1)] == [(len(text[:e].encode()), e) for e in ends]


def test_empty_tables(empty):
    assert encode_documents(empty, TOKENIZER).count() == 0
    assert fill_in_middle(empty).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_document_jobs(spark, sf):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir(sf)}/documents.parquet").select("doc_id", "text").collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want_encoded, want_parted = set(), set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want_encoded.add((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
        *rest, output = parted(doc_id, text)
        want_parted.add((*rest, sha(output), sha(text)))
    assert set(map(tuple, encoded_documents(spark, data_dir(sf)).collect())) == want_encoded
    assert set(map(tuple, infilling_documents(spark, data_dir(sf)).collect())) == want_parted
