"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

The vocabulary is a rank file: one token per line, its bytes in base 64 and its
id. Bytes are mapped to printable characters, as the library's byte-level models
expect, and every way to join two tokens into a third becomes a merge, so the ids
equal those of a rank-based encoder.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Encoded words that a Python worker remembers, and how many new ones it encodes at once.
MEMORY_WORDS, ROW_WORDS = 300_000, 2_000
# Bytes of text that are cut into words at a time.
SLICE_BYTES = 1 << 18

_codecs: dict[bytes, "Codec"] = {}
_tokens: dict[bytes, dict[int, bytes]] = {}


def _ranked(rank_file: bytes) -> dict[bytes, int]:
    """The id of each token's bytes."""
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_file.splitlines()) if t}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 can
    print it, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Codec:
    """A tokenizer built from a rank file."""

    def __init__(self, rank_file: bytes):
        from tokenizers import Tokenizer, models, pre_tokenizers

        ranks = _ranked(rank_file)
        letters = byte_characters()
        spell = {token: "".join(letters[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            pairs = [(token[:i], token[i:]) for i in range(1, len(token))]
            known = [p for p in pairs if p[0] in ranks and p[1] in ranks]
            merges += [(spell[a], spell[b]) for a, b in sorted(known, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
        model = models.BPE({spell[t]: i for t, i in ranks.items()}, merges, ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.sizes = np.zeros(max(ranks.values()) + 1, "i8")
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        # For a word after a space: its ids. A single space between two characters that
        # are not white space always starts a token, so these words stand alone.
        self.memory: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; a null counts as empty.

        Texts are read and encoded in slices, so working memory follows the slice and
        not the batch.
        """
        found, ends = bytearray(), [0]
        slices = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        for begin, end in zip(cuts, cuts[1:]):
            for ids in self._encode_slice([t or "" for t in texts[begin:end].to_pylist()]):
                found += ids
                ends.append(len(found) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, "<i4")))

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        """Words repeat a lot, so each distinct one is encoded once while it is remembered."""
        cut = [t.split(" ") for t in texts]
        new = {w for first, *rest in cut for w in rest}.difference(self.memory)
        if len(self.memory) + len(new) > MEMORY_WORDS:
            self.memory = {}
            new = {w for first, *rest in cut for w in rest}
        self._remember([w for w in new if w and not w[0].isspace() and not w[-1].isspace()])
        parts = []
        for text, (first, *rest) in zip(texts, cut):
            try:
                known = b"".join(map(self.memory.__getitem__, rest))
                if rest and (not first or first[-1].isspace()):
                    raise KeyError(first)
                parts.append(self._ids(first) + known)
            except KeyError:  # white space next to a space: only the whole text is sure
                parts.append(self._ids(text))
        return parts

    def _ids(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids if text else []
        return np.array(found, "<i4").tobytes()

    def _remember(self, words: list[str]) -> None:
        """Encode words in long rows, and cut the ids where each word's bytes end."""
        rows = [words[k:k + ROW_WORDS] for k in range(0, len(words), ROW_WORDS)]
        for row in rows:
            text = " " + " ".join(row)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
            sizes = np.cumsum([len(w.encode()) + 1 for w in row])
            ends = (np.searchsorted(np.cumsum(self.sizes[ids]), sizes) + 1) * 4
            data = ids.tobytes()
            self.memory.update(zip(row, (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))

    def offsets(self, text: str) -> list[dict]:
        """Code point offsets of each token; a token that holds part of a character
        gets the whole character's."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [{"start": a, "end": b} for a, b in found.offsets]


def _codec(rank_file: bytes) -> Codec:
    """One codec per worker and vocabulary."""
    if rank_file not in _codecs:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        _codecs[rank_file] = Codec(rank_file)
    return _codecs[rank_file]


def _bytes_of(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id: all that decoding needs, so it builds no tokenizer."""
    if rank_file not in _tokens:
        _tokens[rank_file] = {i: t for t, i in _ranked(rank_file).items()}
    return _tokens[rank_file]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(df: DataFrame, ranks: bytes, text: str = "text", out: str = "ids", offsets: bool = False) -> DataFrame:
    """Add the token ids of a text column as ``array<int>``.

    No special tokens are added or recognised. A null or empty text gives an empty
    array. With ``offsets``, the column ``<out>_offsets`` holds each token's start
    and end in code points. An existing column of the same name is replaced.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _codec(ranks).encode(texts)

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def located(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([_codec(ranks).offsets(t or "") for t in texts.to_pylist()], kind)

    source = F.col(text)
    # Called non-deterministic so that Spark encodes once, however often the ids are used.
    added = {out: encoded.asNondeterministic()(source)}
    if offsets:
        added[f"{out}_offsets"] = located(source)
    return df.withColumns(added)


def decoded_bytes(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null ids give no bytes.

    The bytes of all tokens are joined before anything reads them as text, so
    characters split over tokens come out whole.
    """

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        token = _bytes_of(ranks).__getitem__
        values, ends = _flat(rows)
        return pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())

    return decoded(ids)


def ids_text(ids: Column) -> Column:
    """Token ids in decimal, joined by commas."""

    @F.arrow_udf("string")
    def joined(rows: pa.Array) -> pa.Array:
        values, ends = _flat(rows)
        digits = list(map(str, range(int(values.max(initial=0)) + 1)))
        return pa.array([",".join([digits[i] for i in values[a:b].tolist()]) for a, b in zip(ends, ends[1:])], pa.string())

    return joined(ids)


def _flat(rows: pa.Array) -> tuple[np.ndarray, list[int]]:
    """All values of a list column in one array, and where each row's begin and end."""
    lengths = np.nan_to_num(rows.value_lengths().to_numpy(zero_copy_only=False)).astype("i8")
    return rows.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *lengths]).tolist()
