"""Token ids of whole texts with a byte-level BPE vocabulary, remembering ids of words seen before."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

# The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Longer parts are rare and would only take memory.
LONGEST_REMEMBERED = 32


class Encoder:
    """Encodes texts to uint16 ids.

    A token never spans a single space that is followed by a visible character, so such
    texts are split at spaces and each part is looked up; only unseen parts are merged anew.
    """

    def __init__(self, path: str, remembered: int = 100_000):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._plain = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._remembered = remembered
        self._seen: dict[str, bytes] = {}
        self._odd_space = re.compile(r" \s| $")
        self._opens_word = np.zeros(END_OF_TEXT_ID + 1, bool)
        self._opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the text; the end-of-text marker inside a text is its own id."""
        if not text:
            return np.zeros(0, np.uint16)
        if END_OF_TEXT in text:
            first, *rest = text.split(END_OF_TEXT)
            return np.concatenate([self.encode(first), *(np.append(np.uint16(END_OF_TEXT_ID), self.encode(x)) for x in rest)])
        if self._odd_space.search(text):
            return np.array(self._plain(text), np.uint16)
        first, *parts = text.split(" ")
        known = list(map(self._seen.get, parts))
        if None in known:
            new = self._encode_parts({part for part, ids in zip(parts, known) if ids is None})
            known = [new[part] if ids is None else ids for part, ids in zip(parts, known)]
            if len(self._seen) < self._remembered:
                self._seen |= {part: ids for part, ids in new.items() if len(part) <= LONGEST_REMEMBERED}
        return np.frombuffer(np.array(self._plain(first), np.uint16).tobytes() + b"".join(known), np.uint16)

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Encode unseen parts in one call; each begins at an id whose token starts with a space."""
        ids = np.array(self._plain(" " + " ".join(parts)), np.uint16)
        cuts = np.flatnonzero(self._opens_word[ids]).tolist()
        data = ids.tobytes()
        return {part: data[2 * a : 2 * b] for part, a, b in zip(parts, cuts, [*cuts[1:], len(ids)], strict=True)}


@lru_cache(maxsize=1)
def encoder(path: str | None = None) -> Encoder:
    """One encoder per process; the vocabulary's folder defaults to TOKENIZER_DIR."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
