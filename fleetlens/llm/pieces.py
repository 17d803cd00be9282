"""SentencePiece encoding and decoding through a table of distinct marked words."""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.chunk_table import ChunkTable, cut_texts
from fleetlens.llm.text_blocks import TextBlock, map_blocks
from fleetlens.sources.tables import read_table

MARK = "▁"


@functools.lru_cache(maxsize=2)
def _table(model: bytes) -> tuple[ChunkTable, int, int]:
    """The worker's chunk table for a model, and its begin and end ids."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size())):
        raise ValueError("this model has pieces that cross white space; its texts can't be cut into words")
    mark = processor.piece_to_id(MARK)

    def encode(chunks: list[tuple[bytes, bool]]) -> tuple[list, list]:
        # the library puts one mark before whatever it encodes, and drops it again when it decodes
        texts = [(chunk if opens else chunk[1:]).decode() for chunk, opens in chunks]
        ids = [row or [mark] for row in processor.encode(texts, num_threads=1)]
        decoded = [("" if opens else " ") + text for text, (_, opens) in zip(processor.decode(ids, num_threads=1), chunks, strict=True)]
        return ids, [text.encode() for text in decoded]

    return ChunkTable(encode, (np.uint32, np.uint8)), processor.bos_id(), processor.eos_id()


def _word_cuts(data: np.ndarray) -> np.ndarray:
    """True at each space that follows neither a space nor a mark: no piece reaches across these places."""
    marked = data == 32
    cuts = marked.copy()
    if len(data):
        cuts[1:] &= ~marked[:-1]
        cuts[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))
    return cuts


def encode_texts(documents: DataFrame, model: bytes, digests: bool = False) -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    Returns doc_id, n_tokens, ids (array of int) and decoded, the text that the model's ``decode`` gives back. With
    ``digests`` the last two are replaced by SHA-256 sums: ids_sha256 over little-endian unsigned 32-bit ids,
    decoded_sha256 over UTF-8. Ids and decoded texts equal the library's own for the whole text. A NULL or empty text
    has just the begin and end id and decodes to an empty text; repeated rows are encoded one by one.

    :param model: content of a model file, whose size doesn't depend on the data.
    """

    def compute(block: TextBlock) -> dict:
        table, begin, end = _table(model)
        starts, ends, opens, first = cut_texts(_word_cuts(block.data), block.offsets)
        rows = table.rows_of(block.data, starts, ends, opens)
        ids, id_places = table.columns[0].take(rows)
        text, text_places = table.columns[1].take(rows)
        id_at, text_at = id_places[first], text_places[first]
        edge = lambda value: np.array([value], np.uint32)
        all_ids = [np.concatenate((edge(begin), ids[a:b], edge(end))) for a, b in zip(id_at[:-1], id_at[1:], strict=True)]
        decoded = [text[a:b] for a, b in zip(text_at[:-1], text_at[1:], strict=True)]
        out = {"doc_id": block.rows.column("doc_id"), "n_tokens": np.diff(id_at) + 2}
        if digests:
            return out | {"ids_sha256": [hashlib.sha256(x).hexdigest() for x in all_ids], "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in decoded]}
        return out | {"ids": [x.astype(np.int32) for x in all_ids], "decoded": [x.tobytes().decode() for x in decoded]}

    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return map_blocks(documents.select("doc_id", F.col("text")), compute, f"doc_id bigint, n_tokens bigint, {columns}")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_digests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and check sums of ids and decoded text of every document."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_vocabulary("piece_bpe_32k.model"), digests=True)
