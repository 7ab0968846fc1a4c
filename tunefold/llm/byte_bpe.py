"""Byte-level BPE encoding and decoding with a ranked vocabulary.

A rank file lists byte strings in merging order. The tokenizer works on
characters, so each of the 256 bytes is written as a printable character of
its own; decoding turns the characters back to bytes. A character of several
bytes may be split between tokens: ``token_spans`` tells which characters a
token touches, and ``decode_text`` shows an incomplete character as U+FFFD.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, models, pre_tokenizers

from tunefold.llm.common import slices, texts

# Text is cut into these pieces before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT = regex.compile(SPLIT_PATTERN)
# Beyond Latin letters the regex module knows characters that the tokenizers library does not; that one's own, slower splitter decides there.
_BEYOND_LATIN = re.compile(r"[^\x00-\u024f]")

# Pieces never reach across a space before a visible character, so text can be encoded stretch by stretch.
_STRETCHES = re.compile(r"(?= \S)")
_WIDE_SPACE = re.compile(r" \s| \Z")
_LONGEST_KEPT, _MOST_KEPT = 48, 300_000
_ROWS, _BYTES = 256, 1 << 20


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Kept(dict):
    """Remembers the ids of short strings, up to a number; words recur all the time."""

    def __init__(self, make: Callable[[str], list[int]]):
        self._make = make

    def __missing__(self, key: str) -> list[int]:
        value = self._make(key)
        if len(key) <= _LONGEST_KEPT:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        table = byte_characters()
        spelled = {token: "".join(table[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            splits = [(token[:i], token[i:]) for i in range(1, len(token))]
            known = [(ranks[a], ranks[b], a, b) for a, b in splits if a in ranks and b in ranks]
            merges += [(spelled[a], spelled[b]) for _, _, a, b in sorted(known)]
        self._model = models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self._characters = str.maketrans(dict(enumerate(table)))
        back = {character: byte for byte, character in enumerate(table)}
        self._bytes = {rank: bytes(back[c] for c in spelled[token]) for token, rank in ranks.items()}
        self._pieces = _Kept(self._merge)
        self._stretches = _Kept(lambda s: self._split(" " + s))  # by stretch, without its leading space

    @staticmethod
    @lru_cache(maxsize=2)
    def from_ranks(rank_file: bytes) -> ByteBpe:
        """From a rank file's content; a Python worker builds each vocabulary once."""
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _merge(self, piece: str) -> list[int]:
        return [token.id for token in self._model.tokenize(piece.encode().decode("latin-1").translate(self._characters))]

    def _split(self, text: str) -> list[int]:
        if _BEYOND_LATIN.search(text):
            pieces = [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
        else:
            pieces = _SPLIT.findall(text)
        return list(chain.from_iterable(map(self._pieces.__getitem__, pieces)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        if _WIDE_SPACE.search(text):
            return list(chain.from_iterable(map(self._split, _STRETCHES.split(text))))
        first, *rest = text.split(" ")
        return self._split(first) + list(chain.from_iterable(map(self._stretches.__getitem__, rest)))

    @property
    def ids(self) -> Iterable[int]:
        return self._bytes.keys()

    def token_spans(self, text: str) -> list[tuple[int, int]]:
        """For every token the first character of the text that it touches, and the one after the last."""
        character = [i for i, c in enumerate(text) for _ in c.encode()]  # of each byte
        ends = list(accumulate(len(self._bytes[i]) for i in self.encode(text)))
        return [(character[a], character[b - 1] + 1) for a, b in zip([0, *ends], ends)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))

    def decode_text(self, ids: Iterable[int]) -> str:
        return self.decode(ids).decode("utf-8", "replace")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``tokens`` (ids) of every row's whole text; null and empty texts have no tokens."""

    def encode(batches):
        bpe = ByteBpe.from_ranks(ranks)
        for part in slices(batches, "text", _ROWS, _BYTES):
            tokens = pa.array([bpe.encode(t) for t in texts(part)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``tokens``; a character cut off at either end becomes U+FFFD, null tokens null."""

    def decode(batches):
        bpe = ByteBpe.from_ranks(ranks)
        for batch in batches:
            found = [None if t is None else bpe.decode_text(t) for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(decode, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text, decode the ids, and digest both, to compare encoders without storing ids.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded bytes. Null texts count as empty; repeated rows each get a row.
    """

    def digest(batches):
        bpe = ByteBpe.from_ranks(ranks)
        decimal = {i: str(i) for i in bpe.ids}
        for part in slices(batches, "text", _ROWS, _BYTES):
            rows = []
            for text in texts(part):
                ids = bpe.encode(text)
                rows.append((len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), sha256(bpe.decode(ids)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
