"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

The library encodes each distinct chunk between white space once per worker; texts are then
put together from the chunks' ids. This gives the ids of the whole text for vocabularies
whose pre-tokenizer drops white space and never joins what it separates.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from tokenizers import Tokenizer

#: Distinct chunks whose ids a worker remembers before it forgets those that came only once; longer chunks are not kept.
REMEMBERED_CHUNKS = 250_000
LONGEST_REMEMBERED = 64
#: Marks after a word. Where the pre-tokenizer sets them apart from letters, the word and its marks are looked up on their own.
CLOSING_MARKS = ".,;:!?"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self._library = Tokenizer.from_file(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = tuple(t.content for t in self._library.get_added_tokens_decoder().values())
        normalizer, splitter = self._library.normalizer, self._library.pre_tokenizer
        self._ignores_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self._marks = "".join(m for m in CLOSING_MARKS if splitter is not None and len(splitter.pre_tokenize_str("a" + m)) == 2)
        self._known: dict[str, bytes] = {}
        self._repeated: set[str] = set()

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Many chunks in one text, told apart by where their tokens begin, as each call of the library has its price."""
        if any(a in c for c in chunks for a in self._added):
            return [np.array(e.ids, "<u4").tobytes() for e in self._library.encode_batch_fast(chunks, add_special_tokens=False)]
        found = self._library.encode(" ".join(chunks), add_special_tokens=False)
        starts = np.cumsum([0, *(len(c) + 1 for c in chunks)])
        ends = np.searchsorted([start for start, _ in found.offsets], starts).tolist()
        data = np.array(found.ids, "<u4").tobytes()
        return [data[4 * a:4 * b] for a, b in pairwise(ends)]

    def _learn(self, chunks: Iterable[str]) -> None:
        new = list(chunks)
        for start in range(0, len(new), 500):
            part = new[start:start + 500]
            self._known.update(zip(part, self._encode_chunks(part), strict=True))

    def _without_case(self, text: str) -> str:
        """The text with A-Z in lower case if that changes no id."""
        lower = text.encode().lower().decode()
        return text if any(a.lower() in lower for a in self._added) else lower

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a NULL or empty one."""
        whole = [self._without_case(t or "") if self._ignores_case else t or "" for t in texts]
        chunks = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in whole]
        known, every = self._known, set().union(*chunks)
        if len(known) > REMEMBERED_CHUNKS:
            kept = self._repeated if len(self._repeated) < REMEMBERED_CHUNKS // 2 else ()
            known = self._known = {c: known[c] for c in kept}
            self._repeated = set()
        new = every.difference(known)
        self._repeated |= every - new
        closed = {}
        for chunk in new:
            word = chunk.rstrip(self._marks)
            if len(word) < len(chunk) and word[-1:].isascii() and word[-1:].isalpha():
                closed[chunk] = word, chunk[len(word):]
        self._learn(new.difference(closed).union(*closed.values()).difference(known))
        known.update((chunk, known[word] + known[marks]) for chunk, (word, marks) in closed.items())
        encoded = [b"".join(map(known.__getitem__, c)) for c in chunks]
        for chunk in new.union(*closed.values()):
            if len(chunk) > LONGEST_REMEMBERED:
                del known[chunk]
        return encoded


@lru_cache(maxsize=1)
def chunk_encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder that the tasks of one Python worker share, with the chunks it remembers."""
    return ChunkEncoder(vocabulary)
