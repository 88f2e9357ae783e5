"""Token identifiers of texts, by a byte-level tokenizer of the ``tokenizers`` library.

The library's own pipeline keeps the place of every token, which takes most of
its time.  Here many texts are split together by the published pattern of these
tokenizers, each different word is looked up once, and only words not met
lately go to the library's model.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Texts are split as by this pattern, which tells apart letters, numbers, white space and all other characters:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
_LETTER_NUMBER_OTHER, _SPACE, _UNKNOWN = "a1!", 3, 4
_SHORTENED = re.compile(r"'(?:[stmd]|re|ve|ll)")
_CUT = re.compile(r" (?=\S)")
# How these models write bytes: printable ones as themselves, the others as the letters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = sorted(set(range(256)) - set(_PRINTABLE))
_WRITTEN = "".join(chr(0x100 + _OTHERS.index(byte) if byte in _OTHERS else byte) for byte in range(256))
_REMEMBERED_WORDS, _REMEMBERED_BYTES, _SLICE = 200_000, 16 << 20, 4 << 20


def tokenizer_definition(path: str | None = None) -> bytes:
    """A tokenizer's JSON file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _load(definition: bytes) -> tuple[Tokenizer, re.Pattern | None]:
    """The tokenizer and a pattern of its added tokens, which are one token wherever they stand."""
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or parts["normalizer"]:
        raise ValueError("not a byte-level tokenizer that takes texts as they are")
    added = [re.escape(token["content"]) for token in parts["added_tokens"]]
    return Tokenizer.from_buffer(definition), re.compile("|".join(added)) if added else None


class _Words:
    """Identifiers of the words last met; when they are too many, all are forgotten."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenize = tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ids = pa.array([], pa.large_binary())

    def look_up(self, words: pa.DictionaryArray) -> pa.LargeBinaryArray:
        """The identifiers of each word; different words that are new go to the model once."""
        if len(self._places) > _REMEMBERED_WORDS or self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in different if word not in self._places]
        ids, ends = array("I"), array("q", [0])
        for word in new:
            written, _ = charmap_decode(word, "strict", _WRITTEN)
            ids.fromlist([token.id for token in self._tokenize(written)])
            ends.append(4 * len(ids))
        self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
        encoded = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        self._ids = pa.concat_arrays([self._ids, encoded])
        places = np.fromiter(map(self._places.__getitem__, different), np.int64, len(different))
        return self._ids.take(pa.array(places[words.indices.to_numpy()]))


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit identifiers, without special tokens of its own.

    One encoder serves one task: a worker keeps the tokenizer, but the words
    remembered go with the encoder.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer, self._added = _load(definition)
        self._words = _Words(self._tokenizer)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def encode(self, text: str | None) -> bytes:
        """All identifiers of a text; null and empty texts have none."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The identifiers of each text in turn; texts are encoded together, some millions of characters at a time."""
        waiting, size = [], 0
        for text in texts:
            text = text or ""
            alone = len(text) > _SLICE or self._added and self._added.search(text)
            if alone or size + len(text) > _SLICE:
                yield from self._encode(waiting)
                waiting, size = [], 0
            if alone:
                yield self._encode_alone(text)
            else:
                waiting.append(text)
                size += len(text)
        yield from self._encode(waiting)

    def _encode_alone(self, text: str) -> bytes:
        if self._added and self._added.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # A space that something visible follows never belongs to what stands before it, so long texts are cut there.
        cuts = [0]
        while len(text) - cuts[-1] > _SLICE and (cut := _CUT.search(text, cuts[-1] + _SLICE)):
            cuts.append(cut.start())
        return b"".join(ids for start, end in zip(cuts, [*cuts[1:], len(text)]) for ids in self._encode([text[start:end]]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        text = "".join(texts)
        if not text:
            return [b""] * len(texts)
        edges = np.cumsum([0, *map(len, texts)])
        begins = self._word_begins(text, edges)
        data = text.encode()
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        offsets = np.append(characters[begins], len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        _, ends, ids = self._words.look_up(words.dictionary_encode()).buffers()
        cuts = np.frombuffer(ends, np.int64)[np.searchsorted(begins, edges)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts), ids]).to_pylist()

    def _kind(self, character: str) -> int:
        """The kind that the library takes a character for: it splits no two characters of one kind, but for white space."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return next((kind for kind, known in enumerate(_LETTER_NUMBER_OTHER) if len(split(known + character)) == 1), _SPACE)

    def _word_begins(self, text: str, edges: np.ndarray) -> np.ndarray:
        """The places where words begin in texts that stand one behind the other, each from one edge to the next."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self._kinds[codes]
        if (unknown := codes[kinds == _UNKNOWN]).size:
            met = np.zeros(len(self._kinds), bool)
            met[unknown] = True
            for code in np.flatnonzero(met).tolist():
                self._kinds[code] = self._kind(chr(code))
            kinds = self._kinds[codes]
        inner = edges[(edges > 0) & (edges < len(codes))]
        space = kinds == _SPACE
        # The last white character before something visible leaves those before it; a plain space joins what follows.
        last = space[:-1] & ~space[1:]
        last[inner - 1] = False
        begins = np.ones(len(codes), bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) & (codes[:-1] != ord(" "))
        begins[:-1] |= last
        begins[inner] = True
        # Shortened words such as 's are words of their own where the apostrophe begins one and no text ends in them.
        short = np.array([match.span() for match in _SHORTENED.finditer(text)], np.int64).reshape(-1, 2)
        within = np.searchsorted(edges, short[:, 0], "right") == np.searchsorted(edges, short[:, 1] - 1, "right")
        short = short[begins[short[:, 0]] & within]
        begins[short[:, 0] + 1] = False
        begins[short[short[:, 1] < len(codes), 1]] = True
        return np.flatnonzero(begins)
