"""Byte-level BPE: texts to token ids and back.

Most neighbouring bytes of a text, such as a letter and the space after it,
never stand side by side inside any token of the vocabulary. Every such pair is
a certain cut: no merge can cross it. A text is therefore cut there first, in
one vectorised pass over its bytes; the short fragments are encoded
independently, each distinct one once, and their ids are concatenated.

Token ids are stored packed, as little-endian unsigned 32-bit integers in one
binary value per text, so ``octet_length(ids) / 4`` is the number of tokens.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.llm.words import utf8

# White space as the vocabulary's split rule knows it; [^...] with letters and numbers is "other".
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The same white space beyond ASCII, in UTF-8.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_NO_MERGE = (1 << 40, -1)
LONG_WORD = 100  # bytes from which a word's merges are kept in a heap


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """An encoder and decoder; as a dict it maps the fragments seen so far to their packed ids."""

    MAX_FRAGMENTS = 400_000  # fragments remembered per Python worker, about 80 MB

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, alphabet = spec["model"], byte_alphabet()
        as_bytes = {token: bytes(alphabet[c] for c in token) for token in model["vocab"]}
        ids = {as_bytes[token]: i for token, i in model["vocab"].items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.byte_ids = [ids.get(bytes([b])) for b in range(256)]
        self.merges = {}
        for rank, (left, right) in enumerate(pairs):
            left, right = as_bytes[left], as_bytes[right]
            self.merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")") if self.special else None
        self.packed = {i: i.to_bytes(4, "little") for i in ids.values()}
        self.tokens = {i: token for token, i in ids.items()} | {i: token for token, i in self.special.items()}

        together = np.zeros((256, 256), bool)
        for token in ids:
            for a, b in zip(token, token[1:]):
                together[a, b] = True
        # Cuts in raw text must also leave the split into words as it is: white space stays with what
        # follows it, an apostrophe with what precedes it, and characters stay whole.
        text_cuts = ~together
        text_cuts[[*range(9, 14), 32], :] = False
        text_cuts[:, 0x80:0xC0] = False
        text_cuts[:, ord("'")] = False
        self.text_cuts = text_cuts.ravel()

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a UTF-8 text; special tokens written out in it become their ids."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._encode_plain(part)
                        for part in self.special_pattern.split(text))

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_plain(self, text: bytes) -> bytes:
        if len(self) > self.MAX_FRAGMENTS:
            self.clear()
        if _WIDE_SPACE.search(text):
            fragments = [word.encode() for word in _WORDS.findall(text.decode())]
        else:
            codes = np.frombuffer(text, np.uint8)
            cuts = np.flatnonzero(self.text_cuts[codes[:-1].astype(np.uint16) << 8 | codes[1:]]) + 1
            cuts = cuts.tolist()
            fragments = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        return b"".join(map(self.__getitem__, fragments))

    def __missing__(self, fragment: bytes) -> bytes:
        if fragment.lstrip(b" ").isalpha() and fragment[1:2] != b" ":
            words = [fragment]
        else:
            words = [word.encode() for word in _WORDS.findall(fragment.decode())]
        ids = [i for word in words for i in self._merge([self.byte_ids[b] for b in word])]
        packed = self[fragment] = b"".join([self.packed[i] for i in ids])
        return packed

    def _merge(self, ids: list[int]) -> list[int]:
        """Join the neighbours that come first in the merge list until no pair of them is in it."""
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        merges = self.merges
        found = [merges.get(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not _NO_MERGE:
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merges.get((ids[i - 1], ids[i]), _NO_MERGE)
            if i < len(found):
                found[i] = merges.get((ids[i], ids[i + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """The merges of :meth:`_merge` in the same order, from a heap: its time hardly grows faster than the word."""
        merges, n = self.merges, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapify(heap)
        while heap:
            _, merged, i, pair = heappop(heap)
            j = after[i]
            if j == n or (ids[i], ids[j]) != pair:
                continue  # one of the two has been merged with another neighbour
            ids[i], ids[j], after[i] = merged, None, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := (ids[left], ids[right])) in merges:
                    heappush(heap, (*merges[pair], left, pair))
        return [i for i in ids if i is not None]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> ByteBpe:
    """The encoder of a tokenizer file, built once per Python worker."""
    return ByteBpe(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the machine that plans the job; tasks get it with the functions below."""
    return Path(path).read_text(encoding="utf-8")


def encode(text: Column, tokenizer_json: str) -> Column:
    """Packed token ids of a text; NULL and empty texts give an empty value."""

    @F.arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        bpe = encoder(tokenizer_json)
        return pa.array([bpe.encode(t) if t else b"" for t in utf8(texts)], pa.binary())

    return packed_ids(text)


def decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of packed token ids, special tokens written out; NULL gives an empty text."""

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        bpe = encoder(tokenizer_json)
        return pa.array([bpe.decode(p) if p else "" for p in utf8(packed)], pa.string())

    return texts(ids)


def n_tokens(ids: Column) -> Column:
    """Number of tokens in a packed value."""
    return F.coalesce(F.octet_length(ids), F.lit(0)).cast("long") / 4
