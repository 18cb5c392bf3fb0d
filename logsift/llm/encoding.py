"""Exact and fast use of byte-pair tokenizers: each piece between spaces is encoded once and remembered."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

from logsift.llm.worker_memory import kept_by_worker

#: The characters with the Unicode property White_Space, as a regular-expression class.
SPACES = r"\t-\r \x85\xa0  -     　"
#: A run of other characters with the space before it, or white space as byte-level tokenizers cut it.
PIECE = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
_CUT = re.compile(f"(?<=[^{SPACES}])(?= [^{SPACES}])")
SLICE_CHARS = 1 << 20
MOST_CACHED = 1_000_000


def slices(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a long text that can be cut into pieces one by one."""
    lo = 0
    while lo < len(text):
        cut = _CUT.search(text, lo + SLICE_CHARS) if len(text) - lo > SLICE_CHARS else None
        hi = cut.start() if cut else len(text)
        yield lo, hi
        lo = hi


class TokenCounter:
    """Counts tokens as a byte-level tokenizer does that cuts texts by the usual pattern of letters, digits and signs."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent, counter = frequent, self

        class Lengths(dict):
            def __missing__(self, piece: str) -> int:
                if len(self) >= MOST_CACHED:
                    self.clear()
                    self.update(counter.frequent)
                self[piece] = n = counter.encode(piece)
                return n

        self.lengths = Lengths(frequent)

    def encode(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):  # these also end a run of white space
            return self.encode(text)
        length = self.lengths.__getitem__
        return sum(sum(map(length, PIECE.findall(text, lo, hi))) for lo, hi in slices(text))


class WordEncoder:
    """Token ids, as little-endian 32-bit numbers, of a tokenizer that ignores case and never joins text across white space or letters and signs."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

        class Ids(dict):
            def __missing__(self, word: bytes) -> bytes:
                if len(self) >= MOST_CACHED:
                    self.clear()
                if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # the same word without it is often known
                    ids = self[word[:-1]] + self[word[-1:]]
                else:
                    numbers = tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
                    ids = struct.pack(f"<{len(numbers)}I", *numbers)
                self[word] = ids
                return ids

        self.ids = Ids()

    def encode(self, text: bytes) -> bytes:
        lower = text.lower()  # ASCII letters only
        if not any(s in lower for s in self.special):  # in capitals these are ordinary text
            text = lower
        ids = self.ids.__getitem__
        return b"".join(b"".join(map(ids, part.split())) for part in _byte_slices(text))


def _byte_slices(text: bytes) -> Iterable[bytes]:
    lo = 0
    while len(text) - lo > SLICE_CHARS:
        hi = text.find(b" ", lo + SLICE_CHARS)
        if hi < 0:
            break
        yield text[lo:hi]
        lo = hi
    yield text[lo:]


@kept_by_worker
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(definition)
