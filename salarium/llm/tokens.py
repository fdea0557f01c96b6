"""Token ids of whole texts, with a cache of the ids of words."""

from __future__ import annotations

import json
import re

import numpy as np

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts made only of these take the fast encoder; others, with letters that
#: Unicode versions may class differently, go through the tokenizer itself.
PLAIN = re.compile(r"[\t\n\r -~¡-ſ‐-‧]*")
_BLANKS = re.compile(r"\s\s")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the byte-level BPE in ``tokenizer_file``, adding no special tokens.

    As the tokenizer does by default, a special token's string in a text
    becomes that token's id.

    No piece of the vocabulary's split reaches over a single blank between
    two words, so a text's ids are the ids of its words in order.  They are
    kept in a cache of at most ``cache_words`` words, emptied when full.
    """

    def __init__(self, tokenizer_file: str, cache_words: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = re.compile("|".join(re.escape(token.content) for token in added.values()) or r"(?!)")
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in word): i for word, i in model["vocab"].items() if i not in added}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words

    def _ids(self, text: str) -> bytes:
        if PLAIN.fullmatch(text) and not self.special.search(text):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if _BLANKS.search(text) or self.special.search(text):  # runs of blanks and special tokens are split by their own rules
            return self._ids(text)
        cache = self.cache
        if len(cache) > self.cache_words:
            cache.clear()
        out = []
        for n, line in enumerate(text.split("\n")):
            head, *rest = line.split(" ")
            for word in ("\n" * (n > 0), head, *[" " + w for w in rest]):
                ids = cache.get(word)
                if ids is None:
                    ids = cache[word] = self._ids(word)
                out.append(ids)
        return b"".join(out)
