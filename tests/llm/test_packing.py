"""Packing: an exact round trip from documents to sequences and back."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from billwright.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["One two three.", None, "", "  spaces \n\n and\x1c odd   ones \n ", "word " * 3000, "word " * 3000, "é ß 漢字 🙂", "it's <|endoftext|> 12",
         "end  <|endoftext|><|endoftext|>\n<|endoftext", " " * 1_000_000, "a" + " " * 5000 + "b" + "\n" * 3000 + "c\t" + " \n" * 2000]


@pytest.mark.parametrize("length", [16, 1024])
def test_pieces_rebuild_every_document(spark, length):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    rows = packing.pack(docs.repartition(3), f"{FOLDER}/byte_bpe_50k.tiktoken", length).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) for r in pieces)
        assert [r.boundary for r in pieces] == [True] * (len(pieces) - 1) + [False]
    place = 0
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert divmod(place, length) == (r.sequence_id, r.offset) and r.offset + r.length <= length
        place += r.length


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect() == []
