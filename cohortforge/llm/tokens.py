"""Token ids of texts under a byte-level BPE vocabulary, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from tiktoken import Encoding
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# A space between white space and more white space (or the end). Everywhere else a space starts a new
# token, so the text can be cut there without changing its ids.
_JOINED_SPACE = re.compile(r"\s (?:\s|\Z)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, read where the job is planned, so that tasks need no file of their own."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")


# The characters that byte-level vocabularies write for bytes: printable Latin-1 for itself, then U+0100 on for the rest.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PLAIN} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _PLAIN)}
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordCache(dict):
    """Ids of " word" for each word asked for; emptied when it holds ``limit`` words."""

    def __init__(self, encode: Callable[[str], list[int]], limit: int = 1 << 19):
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[word] = _id_bytes(self.encode(" " + word))
        return ids


class TextEncoder:
    """Encodes texts exactly as the tokenizer file says, several times faster, as little-endian 32-bit ids.

    Single words go through tiktoken, which is quicker on short strings and takes merges in order of their ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.added}
        short = Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = WordCache(short.encode_ordinary)

    def encode_whole(self, text: str) -> bytes:
        return _id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if _JOINED_SPACE.search(text) or any(token in text for token in self.added):
            return self.encode_whole(text)
        head, *rest = text.split(" ")
        return self.encode_whole(head) + b"".join(map(self.words.__getitem__, rest))

    def document(self, text: str | None) -> bytes:
        """The ids of a document: its text's (a null text has none), then the end id."""
        return self.encode(text or "") + END_ID.to_bytes(4, "little")


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python process, so that a worker's next task finds the words it has met."""
    return TextEncoder(definition)


def pieces(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document; all but the first piece are full."""
    first = tokens % capacity or min(tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, tokens, capacity))]
