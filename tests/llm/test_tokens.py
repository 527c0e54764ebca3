"""Token files: the library's own ids, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tablescope.llm import remembered, tokens

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts() -> list[str]:
    rng = random.Random(6)
    bits = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "word", "it's", "Ünï", "12", "?!", "<|endoftext|>", "🙂", "́", "''"]
    return ["", " ", "   ", "a ", " a", *("".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(3000))]


def test_pieces_give_the_ids_of_the_whole_text(tokenizer_json):
    plain, encoder = tokenizers.Tokenizer.from_str(tokenizer_json), tokens.PieceEncoder(tokenizer_json)
    texts = odd_texts()
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_what_is_forgotten_is_encoded_again(tokenizer_json, monkeypatch):
    monkeypatch.setattr(remembered, "REMEMBERED", 8)
    plain, encoder = tokenizers.Tokenizer.from_str(tokenizer_json), tokens.PieceEncoder(tokenizer_json)
    for text in ["one two three, four. five six seven one two", *odd_texts()[:300]] * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(encoder.pieces) <= 4 and len(encoder.pieces.older) <= 4


def test_files_hold_every_document_in_order(spark, tokenizer_json):
    plain = tokenizers.Tokenizer.from_str(tokenizer_json)
    texts = [None, "x " * 30_000, *odd_texts()[:200]]
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int").repartition(5)
    files = tokens.write_tokens(docs, tokenizer_json, end_id=2)
    got = {r["doc_id"]: r for r in tokens.described_tokens(files).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        row = got[i * 3]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = tokens.TokenFile(files.orderBy("start").first()["file"])
    assert len(file.read(1)) > 100_000 and file.ids == sorted(file.ids)
    assert tokens.described_tokens(tokens.write_tokens(docs.limit(0), tokenizer_json, 2)).count() == 0
