"""Token ids of whole texts, as bytes of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

from .corpus import worker_helper

CACHE_ENTRIES = 600_000

#: How byte-level BPE vocabularies of this family cut a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be handed to `TextEncoder` in each task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _SpaceRun(Exception):
    """White space next to a space: the text can't be cut at its spaces."""


class _Words(dict):
    """Ids of each word, encoded when first asked for; started anew when full."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        ids = self[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return ids


class _Pieces(dict):
    """Ids of each text between two spaces, with the space before it."""

    def __init__(self, words: _Words, find):
        self.words, self.find = words, find

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _SpaceRun
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        ids = b"".join(map(self.words.__getitem__, self.find(" " + piece)))
        if len(piece) < 40:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts with one tokenizer.

    Byte-level BPE never merges across words, so words are encoded once and
    then looked up.  Other kinds of tokenizers get every text whole.  Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.find = regex.compile(WORD_PATTERN).findall
        self.words = _Words(self.tokenizer)
        self.pieces = _Pieces(self.words, self.find)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        try:
            ids = b"".join(map(self.pieces.__getitem__, rest))
        except _SpaceRun:
            return b"".join(map(self.words.__getitem__, self.find(text)))
        if rest and first and first[-1].isspace():
            return b"".join(map(self.words.__getitem__, self.find(text)))
        return b"".join(map(self.words.__getitem__, self.find(first))) + ids


def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a stage in a Python worker, so that later tasks find its words."""
    return worker_helper(("text encoder", definition), lambda: TextEncoder(definition))


def as_ids(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4")
