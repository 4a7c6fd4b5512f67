"""Token ids of whole texts: each different word of many texts is encoded once, and remembered."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind cut a text before they merge letters; no piece reaches beyond another.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_REMEMBERED = 400_000
_LONGEST_REMEMBERED = 100
_CHARACTERS_AT_ONCE = 8_000_000


def _letters() -> dict[int, str]:
    """The character that stands for each byte: printable ones for themselves, the others from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for each character there is."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizers file, to be sent to the tasks; by default that of ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts with a byte-level tokenizers vocabulary, exactly as it encodes the whole text.

    Texts are cut where no piece can reach across, mostly into words with the
    space before them.  Such a word always encodes alike.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        if type(self.tokenizer.pre_tokenizer).__name__ != "ByteLevel" or self.tokenizer.normalizer is not None:
            raise ValueError("not a plain byte-level vocabulary")
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _letters()
        self.kinds = _kinds()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def kept(cls, content: str) -> Encoder:
        """This process's encoder for a vocabulary: the tasks it runs one after the other share the words they met."""
        # this module reaches every task by value, so what outlasts a task needs a module of its own
        place = sys.modules.setdefault("gavel_kept_encoder", ModuleType("gavel_kept_encoder"))
        if getattr(place, "content", None) != content:
            place.content, place.encoder = content, cls(content)
        return place.encoder

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", self.letters[ord(" ")])
        else:
            letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a part of a text as bytes."""
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self._piece(word)
        if any(token in word for token in self.added):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return b"".join([self._piece(piece) for piece in _PIECE.findall(word)])

    def _cuts(self, text: str) -> np.ndarray:
        """Whether a part starts at each character; each part encodes on its own as it does within the text."""
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        kinds = self.kinds[points]
        before, after = kinds[:-1], kinds[1:]
        space = kinds == _SPACE
        cuts = np.ones(len(points), dtype=bool)
        # runs of one kind end where another begins, but an apostrophe may take letters along
        cuts[1:] = (before != after) & ~space[:-1] & ((points[:-1] != ord("'")) | (after != _LETTER))
        # a single line break or tab stands alone; a space belongs to what follows
        cuts[2:] |= space[1:-1] & ~space[:-2] & ~space[2:] & (points[1:-1] != ord(" "))
        return cuts

    def _together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts).encode("utf-8", "replace")
        text = joined.decode("utf-8")
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        cuts = np.append(self._cuts(text), True)
        cuts[ends] = True
        for t, end in zip(texts, ends):
            if any(token in t for token in self.added):
                cuts[end - len(t) + 1 : end] = False
        places = np.flatnonzero(cuts)
        data = np.frombuffer(joined, dtype=np.uint8)
        offsets = places if len(data) == len(text) else np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[places]
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined)
        parts = pa.StringArray.from_buffers(len(places) - 1, *buffers).dictionary_encode()

        if len(self.known) >= _REMEMBERED:
            # words in use come back from the older half
            self.known, self.older = {}, self.known
        words, which = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy()
        ids = list(map(self.known.get, words))
        for n in [n for n, known in enumerate(ids) if known is None]:
            ids[n] = self.older.get(words[n]) or self._word(words[n])
            if len(words[n]) <= _LONGEST_REMEMBERED:
                self.known[words[n]] = ids[n]

        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        lengths = sizes[which]
        until = np.append(0, lengths.cumsum())
        source = np.repeat((sizes.cumsum() - sizes)[which] - until[:-1], lengths) + np.arange(until[-1])
        totals = until[np.searchsorted(places, ends)]
        return np.frombuffer(b"".join(ids), dtype=np.uint32)[source], np.diff(totals, prepend=0)

    def encode_all(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has; missing texts have none."""
        texts = [text or "" for text in texts]
        part = np.cumsum([len(text) for text in texts], dtype=np.int64) // _CHARACTERS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        ids, lengths = zip(*(self._together(texts[a:b]) for a, b in pairwise(cuts)))
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a missing text has none."""
        return self.encode_all([text])[0]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
