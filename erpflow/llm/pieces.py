"""SentencePiece encoding that keeps every piece's place in the original text.

The text is normalised as the model asks: at each position the longest source string in
the model's compiled character map is replaced, and blanks are escaped. Each normalised
byte remembers the source byte it came from, so a piece, which is a run of normalised
bytes, projects to a span of the original UTF-8 text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

BLANK = "▁".encode()
SLICE_BYTES = 1 << 19
ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class CharacterMap:
    """The compiled character map: a double-array trie of source strings and their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest source string at position `at`."""
        units, found = self.units, None
        node = self._offset(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """Encodes texts with a SentencePiece model and aligns the pieces to the source bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        blob = self.spec.precompiled_charsmap
        self.map = CharacterMap(blob) if blob else None
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.library.unk_id()

    def align(self, source: bytes) -> np.ndarray:
        """The source offset of each byte of the normalised text, and the source's end."""
        if self.map or self.spec.remove_extra_whitespaces:
            text, origin = self._mapped(source)
        else:
            text, origin = np.frombuffer(source, np.uint8), np.arange(len(source))
        if self.spec.escape_whitespaces:
            origin = np.repeat(origin, np.where(text == 0x20, len(BLANK), 1))
        blank = len(BLANK) if self.spec.escape_whitespaces else 1
        if self.spec.add_dummy_prefix and len(text):
            origin = np.r_[origin, [len(source)] * blank] if self.suffix else np.r_[[0] * blank, origin]
        return np.r_[origin, len(source)]

    def _mapped(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        text, origin, at, trim = bytearray(), [], 0, self.spec.remove_extra_whitespaces
        while at < len(source):
            size = next(n for n in range(1, 5) if at + n == len(source) or source[at + n] & 0xC0 != 0x80)
            size, out = (self.map and self.map.longest(source, at)) or (size, source[at : at + size])
            if trim and (not text or text[-1] == 0x20):
                out = out.lstrip(b" ")
            text += out
            origin += [at] * len(out)
            at += size
        while trim and text and text[-1] == 0x20:
            text.pop(), origin.pop()
        return np.frombuffer(bytes(text), np.uint8), np.array(origin, np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text the piece ids and the source byte spans, starts and exclusive ends."""
        for text, ids in zip(texts, self.library.encode(texts, num_threads=1)):
            ids = np.array(ids, np.int32)
            lengths = self.lengths[ids]
            if self.unknown in ids:
                lengths = np.array([
                    size if i != self.unknown else len(piece.encode())
                    for i, size, piece in zip(ids, lengths, self.library.encode(text, out_type=str))
                ])
            bounds = np.r_[0, np.cumsum(lengths)]
            places = self.align(text.encode())[bounds]
            yield ids, places[:-1].astype(np.int32), places[1:].astype(np.int32)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def slices(batch: pa.RecordBatch, texts: list[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with some `size` characters of text each, so that results stay small in memory."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), [t or "" for t in texts[start : i + 1]]
            start, held = i + 1, 0


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Each document's piece ids, their spans in its UTF-8 text, and the text decoded from them.

    Returns (doc_id, ids, starts, ends, decoded). The ids equal the SentencePiece library's, without begin and end marks. Null and empty
    texts have no pieces. Rows keep their order and repeats.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part, texts in slices(batch, batch.column(1).to_pylist()):
                columns = list(zip(*encoder.encode(texts)))
                offsets = np.r_[0, np.cumsum([len(ids) for ids in columns[0]])].astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(c).astype(np.int32)) for c in columns]
                decoded = pa.array([encoder.library.decode(ids.tolist()) if len(ids) else "" for ids in columns[0]], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *lists, decoded], names=["doc_id", "ids", "starts", "ends", "decoded"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)
