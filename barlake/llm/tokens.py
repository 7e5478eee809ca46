"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Where byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that these vocabularies write as themselves; the others follow from code point 256.
PRINTED_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding a ``tokenizers`` JSON file describes.

    It gives the ids that library gives with ``add_special_tokens=False``, in
    about a fifth of the time. A token's id is its merge rank in such files.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    hidden = [b for b in range(256) if b not in set(PRINTED_BYTES)]
    byte_of = {chr(b): b for b in PRINTED_BYTES} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a whole text as unsigned 32-bit numbers.

    The fast encoder refuses white-space runs of about a million characters;
    such texts take the slower one.
    """
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
