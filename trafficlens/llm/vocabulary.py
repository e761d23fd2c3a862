"""Byte-level BPE vocabularies: loading, encoding through a piece memory, and decoding.

A byte-level tokenizer splits a text before it merges bytes, and it always splits in front of a
space that stands between two visible characters. The pieces between such spaces can therefore
be encoded one by one. ``PieceEncoder`` sends each distinct piece to the ``tokenizers`` library
once and remembers its ids, so a frequent word costs one dictionary lookup.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

MEMORY_PIECES = 400_000
LONGEST_REMEMBERED = 100

INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def byte_characters() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points from
    256 on, in byte order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def tokenizer_from_ranks(path: str) -> Tokenizer:
    """A ``tokenizers`` tokenizer for a file of base64 tokens and merge ranks.

    Ranked vocabularies merge any two neighbours whose bytes together form a token, lowest rank
    first. Each way to split a token into two tokens therefore becomes a merge rule, in order of
    the token's rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    letters = byte_characters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [(spelled[token[:i]], spelled[token[i:]])
              for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges,
                                     ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct piece once."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        tokenizer.model = models.BPE(model["vocab"], [tuple(m) for m in model["merges"]], cache_capacity=0,
                                     ignore_merges=model["ignore_merges"])  # pieces are remembered here
        tokenizer.encode_special_tokens = True
        values = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(values[c] for c in token)
        self.widths = np.array([len(b) for b in self.token_bytes])
        self.tokenizer = tokenizer
        self.memory: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, dtype=np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        ids = self._encode(" " + " ".join(pieces))
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        stops = (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1) * 4
        raw, start = ids.tobytes(), 0
        for piece, stop in zip(pieces, stops.tolist()):
            self.memory[piece] = raw[start:stop]
            start = stop

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (null or empty: none) as unsigned 32-bit integers."""
        if not text:
            return np.empty(0, np.uint32)
        head, *rest = text.split(" ")
        unknown = set(rest).difference(self.memory)
        tail = []
        if not head or head[-1].isspace() or any(
                not p or p[0].isspace() or p[-1].isspace() for p in unknown):
            head, *rest = INNER_SPACE.split(text)  # some space stands beside other white space
            if rest and rest[-1][-1].isspace():
                tail = [self._encode(" " + rest.pop()).tobytes()]
            unknown = set(rest).difference(self.memory)
        if unknown:
            if len(self.memory) + len(unknown) > MEMORY_PIECES:
                self.memory.clear()
                unknown = set(rest)
            self._learn(list(unknown))
        ids = b"".join([self._encode(head).tobytes(), *map(self.memory.__getitem__, rest), *tail])
        for piece in unknown:
            if len(piece) > LONGEST_REMEMBERED:
                del self.memory[piece]
        return np.frombuffer(ids, np.uint32)

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for; ids may end in the middle of a character."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last character of each token; tokens that share a character both cover it."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        stops = np.cumsum(self.widths[ids])
        return character[stops - self.widths[ids]], character[stops - 1] + 1


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file (``.json`` or ``.tiktoken``), one per Python process."""
    return PieceEncoder(tokenizer_from_ranks(path) if path.endswith(".tiktoken")
                        else Tokenizer.from_file(path))
