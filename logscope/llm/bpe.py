"""Byte-pair tokenizers read from a ``tokenizer.json`` file.

The file is read once where the job starts and travels to the tasks with
their code (it is a vocabulary of a few megabytes, whatever the size of the
corpus), so executors need no copy of it.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule of byte-level BPE vocabularies, with possessive quantifiers.
SPLIT_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of every byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes and decodes exactly as the vocabulary's own library does.

    Texts are merged by tiktoken, which is several times faster; texts that
    hold a special token's string go to the vocabulary's own library.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        alphabet = byte_alphabet()
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in parsed["added_tokens"]]
        ranks = {bytes(map(alphabet.__getitem__, token)): i
                 for token, i in parsed["model"]["vocab"].items() if token not in self.special}
        self.ranks = ranks
        self.token_bytes = [b""] * self.library.get_vocab_size()
        for token, i in ranks.items():
            self.token_bytes[i] = token
        for token in parsed["added_tokens"]:
            self.token_bytes[token["id"]] = token["content"].encode()
        self._merger = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text`` as unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._merger.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load(spec: str) -> ByteBpe:
    """The tokenizer of a file's text, built once per Python process."""
    return ByteBpe(spec)
