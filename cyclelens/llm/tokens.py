"""Token ids of texts and documents cut into pieces that fit a sequence."""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
_REMEMBERED = 1_000_000  # words whose ids a worker keeps between texts
# A word of Western European letters, each with one small form, and ASCII punctuation behind it.
_PLAIN = re.compile(rf"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(string.punctuation)}]*)")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its token ids (unsigned 32-bit), special tokens not added.

    The tokenizer drops white space and never joins across it, so ids are
    remembered by word. Words of Western European letters, with or without
    punctuation behind them, go straight to the vocabulary's merges in lower
    case; any other one goes through the whole tokenizer as it stands.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges, shown = tokenizer.model.tokenize, byte_letters()
    known: dict[bytes, bytes] = {}

    def ids_of(word: bytes) -> bytes:
        if word.islower() and word.isalpha():  # only a-z
            return array("I", [token.id for token in merges(word.decode())]).tobytes()
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if not plain:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        letters, marks = plain.groups()
        if marks:
            return remembered(letters.encode()) + remembered(marks.encode())
        small = text.lower()
        if small != text:
            return remembered(small.encode())
        return array("I", [token.id for token in merges(text.encode().decode("latin-1").translate(shown))]).tobytes()

    def remembered(word: bytes) -> bytes:
        found = known.get(word)
        if found is None:
            found = known[word] = ids_of(word)
        return found

    def encode(text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").split()
        if len(known) > _REMEMBERED:
            known.clear()
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")
        except KeyError:
            return np.frombuffer(b"".join(map(remembered, words)), "<u4")

    return encode


def document_ids(encode: Callable[[str | None], np.ndarray], text: str | None, longest: int) -> list[np.ndarray]:
    """A text's ids and the closing id, whole or cut into pieces of ``longest`` and a shorter last one."""
    ids = np.append(encode(text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
    return [ids[start : start + longest] for start in range(0, len(ids), longest)]


def document_pieces(docs: DataFrame, path: str, longest: int) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length and the ids' checksum.

    Only documents of more than ``longest`` tokens are cut, and no token is
    lost. A null or empty text is the closing id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
                for piece, ids in enumerate(document_ids(encode, text, longest)):
                    rows.append((doc_id, piece, piece * longest, len(ids), zlib.crc32(ids.tobytes())))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
