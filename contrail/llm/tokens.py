"""Token ids of many texts with a byte-level tokenizer."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# How a byte-level tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 1_000_000


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and characters from 256 on for the other bytes in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Gives the ids that ``tokenizers`` gives for the same file, in less time.

    The file's merges must be numbered in the order in which they apply.
    With ``special`` the names of special tokens in a text become those tokens;
    otherwise they are text like any other.
    """

    def __init__(self, tokenizer_json: str, special: bool = True):
        spec = json.loads(tokenizer_json)
        named = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        alphabet = byte_alphabet()
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in named}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's merges are not numbered in the order in which they apply")
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks={b: i for i, b in self.token_bytes.items()}, special_tokens=named)
        self.tokenizer_json, self.special = tokenizer_json, special
        self.allowed = set(named) if special else set()

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # about a million blanks in a row are too many for the pattern
            whole = Tokenizer.from_str(self.tokenizer_json)
            whole.encode_special_tokens = not self.special
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str, special: bool = True) -> ByteEncoder:
    """One encoder for all tasks that a worker process runs."""
    return ByteEncoder(tokenizer_json, special)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most`` bytes of text, or of one longer text, so that what is made of them stays small."""
    sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(column)], dtype=np.int64)
    first = 0
    while first < len(sizes):
        reached = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, reached + most, "right")))
        yield batch.slice(first, last - first)
        first = last
