"""Byte-level BPE through sentencepiece, with a model written straight from a rank file.

Each byte stands as the Latin-1 character of its number in the model, so its pieces are the
vocabulary's byte strings; a piece's score is its negative rank, which makes
sentencepiece merge in the order of the ranks. Normalisation is the identity.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.grams import text_blocks
from palimpsest.llm.memory import freeing

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The published split pattern of the rank files; white space is Unicode's property.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(r"\S", r"\P{White_Space}").replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
)
#: Stands for byte 0, which a piece may not hold.
NUL = "\u0100"
#: Words kept with their ids, per task.
CACHE = 300_000


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> list[bytes]:
    """Byte strings by rank; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One protocol-buffer field."""

    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the ranks; the id after the last is the unknown piece."""
    out = [_field(1, _field(1, p.decode("latin-1").replace("\0", NUL)) + _field(2, float(-rank))) for rank, p in enumerate(pieces)]
    out.append(_field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(out) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, pieces: list[bytes], model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {p.decode("latin-1").replace("\0", NUL): struct.pack("<I", rank) for rank, p in enumerate(pieces)}
        self.known: dict[str, bytes] = {}

    def _split(self, texts: list[str]) -> list[bytes]:
        """Ids of each text by its pre-tokens: a pre-token's own, if it is a piece, else those of its merges."""
        parts = [[t.encode().decode("latin-1").replace("\0", NUL) for t in PATTERN.findall(text)] for text in texts]
        merged = list({t for own in parts for t in own} - self.whole.keys())
        merges = self.processor.encode(merged, num_threads=1)
        ids = self.whole | {t: array("I", x).tobytes() for t, x in zip(merged, merges, strict=True)}
        return [b"".join([ids[t] for t in own]) for own in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.

        A space between two visible characters always begins a pre-token, so
        words are kept with their ids. Texts with other white space next to
        a space are split as a whole.
        """
        known = self.known
        if len(known) > CACHE:
            known.clear()
        words = [text.split(" ") for text in texts]
        new = [w for w in {w for own in words for w in own[1:]} - known.keys() if w and not (w[0].isspace() or w[-1].isspace())]
        known.update(zip(new, self._split([" " + w for w in new]), strict=True))
        out = []
        for first, own in zip(self._split([own[0] for own in words]), words, strict=True):
            ids = [known.get(w) for w in own[1:]]
            out.append(None if None in ids or own[0][-1:].isspace() else first + b"".join(ids))
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._split([texts[i] for i in rest]), strict=True):
            out[i] = ids
        return out


def encode(docs: DataFrame, pieces: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` as a binary column of little-endian 32-bit integers; null counts as empty."""
    model = sentencepiece_model(pieces)

    def run(batches):
        encoder = Encoder(pieces, model)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for block in text_blocks(batch.column(at)):
                part = batch.slice(block.first, len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(encoder.encode([t or "" for t in part.column(at).to_pylist()]), pa.binary())], [*batch.schema.names, ids]
                )

    return docs.mapInArrow(freeing(run), T.StructType([*docs.schema, T.StructField(ids, T.BinaryType())]))


def decode(docs: DataFrame, pieces: list[bytes], ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for."""

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            texts = (b"".join([pieces[i] for i in np.frombuffer(x or b"", "<u4").tolist()]) for x in column)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, data])

    return docs.mapInArrow(freeing(run), T.StructType([*docs.schema, T.StructField(data, T.BinaryType())]))


def token_digests(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each row, from its ids and their decoded bytes."""
    both = decode(encode(docs.select(F.col("doc_id").cast("long"), "text"), pieces).drop("text"), pieces)
    count = F.expr("cast(octet_length(ids) div 4 AS bigint)").alias("n_tokens")
    return both.select("doc_id", count, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
