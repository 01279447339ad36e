"""Packing tokenised documents into sequences of fixed length: concatenate, then cut.

The documents' tokens, each document closed by an end id, form one long row that
is cut every ``length`` tokens, so only the last sequence is short. The first
pass tokenises each partition and notes how many of its tokens come before each
document. Prefix sums over the partition totals, one number per partition, then
give every document its place in the whole row, and the second pass cuts each
document where it crosses a boundary. No task needs another task's tokens.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.llm.batches import beside
from billwright.session import work_dir
from billwright.sources.store import write_table

# How byte-level vocabularies of this family split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Characters that count as white space in ``SPLIT``.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, which holds a base64 token and its id per line; loaded once per process.

    Added tokens, such as marks for the end of a text, come from the .json file of the same name if there is one.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added, described = {}, os.path.splitext(path)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; an added token that it spells out is one id.

    ``SPLIT`` looks back over white space character by character. So that this stays short, a long run of it, but for
    the last character before more text, which may belong to the next word, is encoded as the one piece that it is.
    """
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoder.encode(text[done:run.start()], allowed_special="all")
        ids += encoder._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoder.encode(text[done:], allowed_special="all")


def tokenise(documents: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, part, before, tokens, ids) per document, stored; ``before`` counts the tokens earlier in its part.

    ``ids`` holds 16-bit numbers, or 32-bit ones where the vocabulary needs them. A NULL text is empty: one end id.
    An added token that a text spells out is one id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = load_ranks(tokenizer), TaskContext.get().partitionId(), 0
        width = "<u2" if max(encoder.max_token_value, end_id) < 65536 else "<u4"
        for batch in batches:
            coded = [np.array([*token_ids(encoder, t.as_py() or ""), end_id], width) for t in batch.column("_text")]
            tokens = np.array([len(c) for c in coded], np.int64)
            starts = before + np.cumsum(tokens) - tokens
            before += int(tokens.sum())
            yield beside(batch, [key], part=np.full(len(coded), part, np.int32), before=starts, tokens=tokens,
                         width=np.full(len(coded), int(width[2]), np.int32), ids=pa.array([c.tobytes() for c in coded], pa.binary()))

    kind = documents.schema[key].dataType.simpleString()
    out = documents.select(key, F.col(text).alias("_text")).mapInArrow(
        encode, f"`{key}` {kind}, part int, before long, tokens long, width int, ids binary")
    return write_table(out, work_dir(documents.sparkSession, "tokens"))


def pack(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, key: str = "doc_id",
         text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Columns: key, start (tokens of the document before the piece), length, ids (unless ``with_ids`` is false), ids_crc32
    (over unsigned 32-bit little-endian ids), doc_tokens, sequence_id, offset in the sequence, and boundary: whether
    the document goes on in the next sequence. No documents give no pieces; repeated documents are packed repeatedly.
    """
    stored = tokenise(documents, tokenizer, end_id, key, text)
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    kind = documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            places = zip(*(batch.column(name).to_pylist() for name in ("at", "width", "ids")))
            for doc, (at, width, ids) in enumerate(places):
                codes = np.frombuffer(ids, f"<u{width}").astype("<u4")
                start = 0
                while start < len(codes):
                    sequence, offset = divmod(at + start, length)
                    piece = codes[start:start + length - offset].tobytes()
                    taken = len(piece) // 4
                    rows.append((doc, start, taken, piece if with_ids else None, zlib.crc32(piece), len(codes),
                                 sequence, offset, start + taken < len(codes)))
                    start += taken
            docs, *columns = zip(*rows) if rows else [()] * 9
            keys = batch.column(key).take(pa.array(docs, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns, kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.bool_()]
    names = [key, "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset", "boundary"]
    placed = stored.join(F.broadcast(firsts), "part")  # one row per partition of the first pass
    pieces = placed.select(key, (F.col("first") + F.col("before")).alias("at"), "width", "ids").mapInArrow(
        cut, f"`{key}` {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long, boundary boolean")
    return pieces if with_ids else pieces.drop("ids")
