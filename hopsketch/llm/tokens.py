"""Token ids of whole texts by a tokenizer file.

JSON tokenizers are slow on running text but have few distinct pieces.  White space 
starts a new token in them, so a text is cut before each white-space run that
follows other characters, and every distinct piece is encoded once per worker.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

#: Words that rank files are meant for: contractions, letters, digits, other characters, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in Python but not in tokenizers.
INNER = r"\x1c-\x1f"
PIECE = re.compile(rf"[^\S{INNER}]*[\S{INNER}]+|[^\S{INNER}]+")
#: White space before a space or line feed; a text without it can be cut at every one of those.
DOUBLE = re.compile(rf"[^\S{INNER}][ \n]")
#: Distinct pieces after which a worker forgets those it hasn't met since the last time.
CACHE_PIECES = 200_000


def cut_text(text: str) -> list[str | tuple[str]]:
    """Keys of the pieces of a text: a word stands for itself after a space, a 1-tuple or a line's first word for itself."""
    if not text:
        return []
    if DOUBLE.search(text):
        return [(piece,) for piece in PIECE.findall(text)]
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = (keys[0],)
    return keys


def piece_of(key: str | tuple[str]) -> str:
    """The text that a key of :func:`cut_text` stands for."""
    if isinstance(key, tuple):
        return key[0]
    return key if key[:1] == "\n" else " " + key


class Recent:
    """Values by key, made in bulk by ``make`` and forgotten when they haven't been used lately."""

    def __init__(self, make, size: int = CACHE_PIECES):
        self.make, self.size, self.now, self.before = make, size, {}, {}

    def __call__(self, keys: set) -> dict:
        """A dict with the values of ``keys``, among others."""
        if len(self.now) > self.size:
            self.before, self.now = self.now, {}
        new = keys - self.now.keys()
        again = new & self.before.keys()
        self.now.update((key, self.before[key]) for key in again)
        new = list(new - again)
        self.now.update(zip(new, self.make(new)))
        return self.now


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; ``encode`` maps new pieces to such bytes."""

    def __init__(self, encode):
        self.known = Recent(lambda keys: encode(list(map(piece_of, keys))))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        cut = [cut_text(text or "") for text in texts]
        known = self.known(set().union(*cut))
        return [b"".join(map(known.__getitem__, keys)) for keys in cut]


@lru_cache(maxsize=2)
def json_encoder(definition: str) -> TextEncoder:
    """Encoder for the JSON definition of a ``tokenizers`` tokenizer, without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return TextEncoder(encode)


@lru_cache(maxsize=2)
def rank_encoder(ranks: bytes):
    """Encoder for the content of a rank file (a base64 token and its rank per line), without special tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={})
    return lambda texts: [encoding.encode_to_numpy(text or "").astype("<u4").tobytes() for text in texts]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
