"""Token ids of whole texts, encoding each distinct word once in a worker.

The tokenizer itself does all encoding.  Where it drops white space and never
merges across it, a text's ids are those of its words in a row, so each
worker process remembers the ids of the words it has met.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

SLICE_CHARS = 1 << 20
#: Words remembered before the older half of them is given up, at some 200 bytes each.
MOST_WORDS = 600_000
#: Latin letters, then ASCII marks other than the apostrophe; the letters' lower-case forms are single characters of the same kind.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
LETTERS = "".join(c for c in map(chr, range(0x100)) if PLAIN.fullmatch(c) and c == c.lower())
PROBE = "Ab, ab.\nÉté  x9!! a'b Zü\n"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordwiseEncoder:
    """Ids as little-endian 32-bit numbers."""

    _one: tuple[str, WordwiseEncoder] | None = None

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        by_word = [i for w in re.split("[ \n]", PROBE) for i in self._ids([w])[0]]
        self.wordwise = by_word == self._ids([PROBE])[0]
        # Lower-case letters need neither normalization nor splitting, only the alphabet in which the model spells them.
        self.model = self.tokenizer.model
        spelling = self.tokenizer.pre_tokenizer
        self.spelled = str.maketrans({c: "".join(p for p, _ in spelling.pre_tokenize_str(c)) if spelling else c for c in LETTERS})
        halves = ["ab" + LETTERS, ",;**", LETTERS[::-1], "?"]
        self.by_letters = [i for w in halves[::2] for i in self._spell([w])[0]] == [
            i for w in halves[::2] for i in self._ids([w.upper().replace("SS", "ß")])[0]] and self._ids(["".join(halves)])[0] == [
            i for w in halves for i in self._ids([w])[0]]

    @classmethod
    def shared(cls, tokenizer_json: str) -> WordwiseEncoder:
        """The encoder of this worker process, which lives longer than a task."""
        if cls._one is None or cls._one[0] != tokenizer_json:
            cls._one = (tokenizer_json, cls(tokenizer_json))
        return cls._one[1]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spell(self, words: list[str]) -> list[list[int]]:
        return [[t.id for t in self.model.tokenize(w.translate(self.spelled))] for w in words]

    def _unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` that have to be learned; older ones that are used again are kept."""
        recalled = {w: self.older[w] for w in words if w in self.older}
        self.known.update(recalled)
        return {w for w in words if w not in self.known}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``; letters and the marks behind them are looked up apart."""
        split = {w: (m[1].lower(), m[2]) for w in words if (m := PLAIN.fullmatch(w))} if self.by_letters else {}
        for ids, new in ((self._spell, {letters for letters, _ in split.values()}),
                         (self._ids, {marks for _, marks in split.values()} | (words - split.keys()))):
            new = list(self._unknown(new))
            self.known.update(zip(new, map(_packed, ids(new)), strict=True))
        for w, (letters, marks) in split.items():
            self.known[w] = self.known[letters] + self.known[marks]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        waiting: list[list[str]] = []
        size = 0
        for k, text in enumerate(texts):
            text = text.as_py() or ""
            if not self.wordwise:
                yield _packed(self._ids([text])[0])
                continue
            waiting.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size >= SLICE_CHARS or k == len(texts) - 1:
                if len(self.known) > MOST_WORDS:
                    self.known, self.older = {}, self.known
                found = [list(map(self.known.get, words)) for words in waiting]
                gaps = [[k for k, ids in enumerate(own) if ids is None] for own in found]
                new = self._unknown({words[k] for words, missing in zip(waiting, gaps, strict=True) for k in missing})
                if new:
                    self._learn(new)
                for words, own, missing in zip(waiting, found, gaps, strict=True):
                    for k in missing:
                        own[k] = self.known[words[k]]
                    yield b"".join(own)
                waiting, size = [], 0
