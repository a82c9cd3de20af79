"""Token ids of whole texts, with a cache of what was encoded before."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space, as the splitting rule of byte-level vocabularies has it, Latin letters and some ASCII signs.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-zÀ-ÖØ-öø-ÿ"
_SIGNS = r"!#-&(-/:-@\[-\^`{-~"
#: A run of letters or of signs where the rule surely splits at both ends, else all up to the next white space.
PIECES = re.compile(rf" ?[{_LETTERS}]++(?![^{_SIGNS}{_WHITE}])| ?[{_SIGNS}]++(?![^{_LETTERS}{_WHITE}])"
                    rf"| ?[^{_WHITE}]++|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Pieces that are remembered, the characters of the longest, and those encoded together.
REMEMBERED, LONGEST, TOGETHER = 850_000, 40, 1 << 19


def vocabulary(path: str | None = None) -> str:
    """The contents of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.

    The driver reads it and sends it along, so executors need no copy.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


class Encoder:
    """Encodes texts with a byte-level BPE vocabulary.

    Such a vocabulary never merges over the white space before a word, so a text's
    ids are those of its pieces in turn, and frequent pieces are encoded once.
    A text that spells out a special token is encoded as a whole.
    """

    def __init__(self, contents: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(contents)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [array(self.dtype.char, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _short(self, pieces: Iterable[str], whole: set[str]) -> dict[str, bytes]:
        """The ids of each piece. Short words are encoded together, a line break between them.

        Texts in ``whole`` may hold line breaks of their own, or a special token that takes in
        the white space around it, so each is encoded alone.
        """
        single = [p for p in pieces if len(p) <= LONGEST and not p.isspace() and p not in whole]
        ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(single)], add_special_tokens=False)[0].ids, dtype=self.dtype)
        ends = np.append(np.flatnonzero(ids == self.line_break), len(ids)) * ids.itemsize
        joined = ids.tobytes()
        known = dict(zip(single, map(joined.__getitem__, map(slice, np.append(0, ends[:-1] + ids.itemsize).tolist(), ends.tolist()))))
        rest = [p for p in pieces if p not in known]
        return known | dict(zip(rest, self._plain(rest)))

    def _joined(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of some texts, each piece looked up once."""
        pieces, ends, whole = [], [], set()
        for text in texts:
            if any(s in text for s in self.special):
                whole.add(text)
                pieces.append(text)
            else:
                pieces += PIECES.findall(text)
            ends.append(len(pieces))
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = self._short(dict.fromkeys(pieces[i] for i in missing), whole)
        for i in missing:
            found[i] = new[pieces[i]]
        self.known.update((p, ids) for p, ids in new.items() if len(p) <= LONGEST)
        if len(self.known) > REMEMBERED:  # pieces that came first are more frequent, so the last eighth goes
            for _ in range(len(self.known) - REMEMBERED * 7 // 8):
                self.known.popitem()
        for start, end in zip([0, *ends], ends):
            yield np.frombuffer(b"".join(found[start:end]), dtype=self.dtype)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= TOGETHER:
                yield from self._joined(group)
                group, size = [], 0
        yield from self._joined(group)


@lru_cache(1)
def encoder(contents: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return Encoder(contents)
