"""SentencePiece encoding against the library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tablescope.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def made_up_texts() -> list[str]:
    rng = random.Random(8)
    bits = ["the ", " ", "  ", "\n", "tion", "éa", "ß", "🙂", "12", "?!", "Un", "haus", "　", "ing", ", ", "x"]
    return ["", " ", "  ", "a", " a ", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(3000))]


def test_same_ids_as_the_library(spark, model, sf001):
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    real = [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(150).collect()]
    for text in [*made_up_texts(), *real]:
        ids = transducer.encode(text)
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text), repr(text[:80])
        assert transducer.decode(ids) == text


@pytest.mark.parametrize("leading", [True, False])
@pytest.mark.parametrize("tidy", [True, False])
def test_normaliser_of_the_model(model, leading, tidy):
    rules = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=leading, remove_extra_whitespaces=tidy, escape_whitespaces=True
    )
    other = model + rules.serialized_model_proto()  # fields that come later replace earlier ones
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=other), pieces.PieceTransducer(other)
    rng = random.Random(4)
    bits = ["the ", " ", "  ", "\n", "\t", "ﬁne", "①", "２３", "ｶﾞ", "e\u0301", "\u200b", "▁", "\u3000", "½", "ing", "가", "\x01", "Å"]
    for text in ["", " ", "▁", " ▁ ", *("".join(rng.choices(bits, k=rng.randint(1, 15))) for _ in range(3000))]:
        ids = np.frombuffer(transducer.encode(text), "<i4").tolist()
        assert ids == library.encode(text), repr(text)
        assert transducer.decode(np.array(ids, "<i4").tobytes()) == library.decode(ids), repr(text)


def test_merges_look_only_at_pieces_that_end_at_a_character(model):
    transducer = pieces.PieceTransducer(model)
    transducer.pieces, transducer.begins = {"a": 1, "b": 2, "ab": 3, "cab": 4}, {"a", "b", "ab", "c", "ca", "cab"}
    assert transducer.reach("cab") == ("cab", ["cab", "ab", "b"])
    assert transducer.reach("xab") == ("ab", ["ab", "b"]) and transducer.reach("abc") == ("c", []) and transducer.reach("?") == ("", [])


def test_other_ways_to_write_blanks_are_refused(model):
    plain = sentencepiece.SentencePieceNormalizer(rule_name="nfkc", escape_whitespaces=False)
    with pytest.raises(ValueError, match="not supported"):
        pieces.PieceTransducer(model + plain.serialized_model_proto())


def test_independent_pieces_take_the_cheapest_path(model):
    transducer = pieces.PieceTransducer(model, merges=False)
    transducer.weight, transducer.longest = {"a": 1.0, "b": 1.0, "ab": 3.0, "abc": 2.5, "c": 2.0}, {"abc": 3}
    assert transducer.path("abc") == ["abc"] and transducer.path("ab") == ["a", "b"] and transducer.path("ab?") == ["a", "b", "?"]


def test_empty_table_and_extra_columns(spark, model):
    docs = spark.createDataFrame([(7, "a b", "x", 1)], "doc_id long, text string, ids string, restored int")
    assert [(r["doc_id"], r["restored"]) for r in pieces.encode_documents(docs, model).collect()] == [(7, True)]
    assert pieces.encode_documents(docs.limit(0), model).count() == 0


def test_documents(spark, model):
    rows = [(1, None), (2, ""), (2, "two  blanks \n"), (None, "word " * 40_000)]
    got = pieces.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [(r["doc_id"], len(r["ids"]) > 0, r["restored"]) for r in got] == [(1, False, True), (2, False, True), (2, True, True), (None, True, True)]
