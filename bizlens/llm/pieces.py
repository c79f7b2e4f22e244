"""SentencePiece encoding and decoding with a table of distinct chunks.

The pieces of a suitable model hold a white-space marker only at their start,
so no piece spans the place where a marked word begins.  A text is therefore
cut before each run of spaces, every distinct chunk is segmented once, and the
ids are put back together by position.  Words repeat many times in a corpus,
which makes this cheaper than segmenting every text as a whole.

The table is kept by each task for the texts it reads, and emptied at its end:
Spark uses the same worker process for later tasks, which need the memory.  A table
for the whole corpus would need every word occurrence shuffled twice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bizlens.llm.common import free_name

MARK = "▁"  # how the library writes a space inside pieces
CHUNK = re.compile(rf"[ {MARK}]([ {MARK}]*[^ {MARK}]+|[ {MARK}]*)")
TABLE_ENTRIES = 1_000_000  # a task's table is emptied beyond this, which bounds its memory
LONGEST_KEPT = 100  # characters; longer chunks hardly ever return
TEXTS_AT_ONCE = 200


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkTable:
    """Maps each chunk of text, without its first marker, to its piece ids as the bytes of 32-bit integers."""

    def __init__(self, model_file: str):
        self.ids: dict[str, bytes] = {}
        self.processor = p = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.splits = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        # Encoding must start a text with a marker and leave the rest as it is, or the cut would not be exact.
        self.splits &= p.encode("a  b", out_type=str) == p.encode("a", out_type=str) + p.encode(" b", out_type=str)
        self.lone_mark = array("i", [p.piece_to_id(MARK)]).tobytes()

    @staticmethod
    def _cut(text: str | None) -> list[str]:
        if not text:
            return []
        if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
            return CHUNK.findall(" " + text)
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids that the library gives for each text."""
        if not self.splits:
            return [np.array(x, np.int32) for x in self.processor.encode([x or "" for x in texts], num_threads=1)]
        if len(self.ids) > TABLE_ENTRIES:
            self.ids.clear()
        cut = [self._cut(text) for text in texts]
        new = list(set().union(*cut).difference(self.ids))
        found = self.processor.encode(new, num_threads=1)  # the library puts the first marker back
        self.ids.update((x, array("i", y).tobytes()) for x, y in zip(new, found, strict=True))
        self.ids[""] = self.lone_mark
        out = [np.frombuffer(b"".join(map(self.ids.__getitem__, chunks)), np.int32) for chunks in cut]
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self.ids[chunk]
        return out


@lru_cache(maxsize=1)
def _table(model_file: str) -> ChunkTable:
    return ChunkTable(model_file)


def with_pieces(df: DataFrame, model_file: str, text_col: str = "text", ids: str = "token_ids",
                decoded: str | None = "decoded") -> DataFrame:
    """Add ``ids``, the piece ids of the whole text, and ``decoded``, the text that they decode to.

    The ids equal those of the library without begin or end ids.  A null or empty
    text has no ids and decodes to an empty text.  ``df`` keeps its other columns;
    one that is already called ``ids`` or ``decoded`` is refused.
    """
    added = [T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)]
    if decoded:
        added.append(T.StructField(decoded, T.StringType(), False))
    for field in added:
        if free_name(df, field.name) != field.name:
            raise ValueError(f"the table already has a column named {field.name}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model_file)
        try:
            for whole in batches:
                for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                    batch = whole.slice(start, TEXTS_AT_ONCE)
                    found = table.encode(batch.column(text_col).to_pylist())
                    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    columns = [*batch.columns, pa.ListArray.from_arrays(ends, np.concatenate(found))]
                    if decoded:
                        columns.append(pa.array([table.processor.decode(x.tolist()) if len(x) else "" for x in found], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *(f.name for f in added)])
                    del batch, columns
                del whole
                pa.default_memory_pool().release_unused()
        finally:
            table.ids.clear()

    return df.mapInArrow(encode, T.StructType([*df.schema.fields, *added]))
