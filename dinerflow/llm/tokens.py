"""Token ids by public byte-pair tokenizers, fast on text whose words recur.

Both tokenizers cut a text at white space before anything else, so the ids of a
stretch between spaces don't depend on the rest of the text.  They are worked
out once per stretch and task, and kept as bytes (unsigned 32-bit little-endian).
Tokens added to a vocabulary, such as ``<|endoftext|>``, are cut out before that.
Texts that contain one are left to the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import cache, cached_property

import tiktoken
from tokenizers import Tokenizer

from dinerflow.llm.words import Memo

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOSE_SPACE = re.compile(r"\s ")
_AFTER_WORD = re.compile(r"(?<=\S) ")
_SEPARATOR = re.compile("[\x1c-\x1f]")
#: Latin text that needs no normalisation, and its words, digits and symbols.
_LATIN = re.compile("[!-~¡-±´-¸º»¿-ſ]+")
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")


def printable_bytes() -> dict[int, str]:
    """The characters that stand for bytes in the vocabulary files: printable
    Latin-1 characters for themselves, the rest from U+0100 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _added_tokens(vocabulary: dict) -> re.Pattern:
    """Matches the added tokens of a vocabulary file, or nothing if it has none."""
    return re.compile("|".join(re.escape(t["content"]) for t in vocabulary["added_tokens"]) or "(?!)")


class ByteTokens:
    """Ids of a byte-level BPE vocabulary file in which spaces belong to the next word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path, self.added, vocabulary = path, _added_tokens(content), content["model"]["vocab"]
        byte = {ord(c): b for b, c in printable_bytes().items()}
        ranks = {bytes(byte[ord(c)] for c in token): i for token, i in vocabulary.items() if all(ord(c) in byte for c in token) and not token.startswith("<|")}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.memo = Memo(lambda run: _packed(self.encoding.encode_ordinary(" " + run)))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if self.added.search(text):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        runs = _AFTER_WORD.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        if runs[0]:
            runs[0] = _packed(self.encoding.encode_ordinary(runs[0]))
            return runs[0] + b"".join(map(self.memo.__getitem__, runs[1:]))
        return _packed(self.encoding.encode_ordinary(text))


class WordTokens:
    """Ids of a BPE vocabulary file with word ends, lower case and no white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = _added_tokens(json.loads(self.tokenizer.to_str()))
        self.model = self.tokenizer.model
        self.mapped = str.maketrans({chr(b): c for b, c in printable_bytes().items()})
        self.pieces, self.memo = Memo(self._piece), Memo(self._run)

    def _piece(self, piece: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.mapped))])

    def _run(self, run: str) -> bytes:
        if _LATIN.fullmatch(run):
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(run.lower())))
        return self._whole(run)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if _SEPARATOR.search(text) or self.added.search(text):
            return self._whole(text)
        return b"".join(map(self.memo.__getitem__, text.split()))


@cache
def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of a file, loaded once per Python process."""
    return ByteTokens(path)


@cache
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, loaded once per Python process."""
    return WordTokens(path)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
