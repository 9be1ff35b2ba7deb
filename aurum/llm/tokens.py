"""Token ids of the word-end BPE vocabulary, with plain words read from a cache."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE = 400_000  # pieces of text remembered by one worker

# The vocabulary's own split pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Characters that Unicode normalisation leaves alone, and no control characters.
PLAIN = re.compile("[!-~¡-˿]+")


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Pieces(dict):
    """Token ids (16-bit, little-endian) of text without spaces or line ends.

    Plain pieces use the same merges with a zero byte as the word end; any
    other piece goes through the tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        names, ranks = _byte_names(), {}
        for token, rank in vocabulary.items():
            if token.startswith("<|"):
                continue
            ends = token.endswith("</w>") and len(token) > 4
            ranks[bytes(names[c] for c in (token[:-4] if ends else token)) + b"\0" * ends] = rank
        self._merge = tiktoken.Encoding("word ends", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self._whole = Tokenizer.from_file(path)
        self._pack = [struct.Struct(f"<{count}H").pack for count in range(32)]

    def __missing__(self, piece: str) -> bytes:
        if not piece:
            ids = []
        elif piece.isascii() and piece.isalpha():  # one word
            ids = self._merge(piece.lower() + "\0")
        elif PLAIN.fullmatch(piece) and "<|" not in piece:
            ids = self._merge("\0".join(WORDS.findall(piece.lower())) + "\0")
        else:
            ids = self._whole.encode(piece, add_special_tokens=False).ids
        if len(self) >= CACHE:
            self.clear()
        self[piece] = found = self._pack[len(ids)](*ids) if len(ids) < len(self._pack) else np.array(ids, "<u2").tobytes()
        return found


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The vocabulary of a file, loaded once per worker."""
    return Pieces(path)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """All token ids of a text; none for a null text."""
    known = pieces(path)
    return np.frombuffer(b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" "))), "<u2")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
