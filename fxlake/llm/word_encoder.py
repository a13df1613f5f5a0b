"""Token ids of many texts by public tokenizer files, with every word encoded once.

The vocabularies here do not join what a space parts, so the ids of a text are
those of its words, one after the other.  A batch is cut into words and its
distinct ones are looked up; words not met before are encoded many at a time,
which takes a fraction of the time that whole texts need.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word with its ids takes about 200 bytes.
CACHED_WORDS = 600_000
_TOGETHER = 100
#: Signs that form one token run after a word; an apostrophe may belong to the word.
_STOPS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: White space that may form one token with a space beside it, in byte-level vocabularies.
_JOINED_SPACE = re.compile(r"\s (?:\s|\Z)")
#: Control characters that some take for spaces and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(i) // 4 for i in ids], dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


class WordEncoder(ABC):
    """Encodes texts to lists of ids, by the ids of their words."""

    def __init__(self) -> None:
        self.words: dict[str, bytes] = {}

    @abstractmethod
    def encode(self, text: str) -> bytes:
        """The ids of one text, as unsigned 32-bit numbers."""

    @abstractmethod
    def indivisible(self, text: str) -> bool:
        """Whether the text's words, encoded one by one, could give other ids than the text."""

    @abstractmethod
    def learn(self, new: set[str]) -> None:
        """Add words to those known."""

    def split(self, texts: pa.Array) -> pa.ListArray:
        return pc.split_pattern(texts, " ")

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        whole = [i for i, t in enumerate(texts) if self.indivisible(t)]
        order = np.arange(len(texts))
        order[whole] = len(texts) + np.arange(len(whole))
        parts = self.split(pa.array(texts, pa.string()))
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = {w for w in distinct if w not in self.words}
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = {w: self.words[w] for w in distinct if w not in new}  # what is met again stays known
        self.learn(new)
        found = _lists([self.words[w] for w in distinct]).take(words.indices)
        ends = found.offsets.take(parts.offsets)
        lists = pa.ListArray.from_arrays(ends, found.values)
        return pa.concat_arrays([lists, _lists([self.encode(texts[i]) for i in whole])]).take(pa.array(order)) if whole else lists


class TokenizerWords(WordEncoder):
    """A ``tokenizers`` file: byte-level, where a word starts with its space, or with word ends, where spaces are dropped.

    Special tokens in a text are plain text.  Byte-level vocabularies get a space before every text.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        pieces = self.tokenizer.get_vocab(with_added_tokens=False)
        self.word_ends = any(p.endswith("</w>") for p in pieces)
        self.border = np.zeros(max(pieces.values()) + 1, bool)
        self.border[[i for p, i in pieces.items() if (p.endswith("</w>") if self.word_ends else p.startswith("Ġ"))]] = True
        self.space = "" if self.word_ends else " "

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        return self._ids(self.space + text)

    def indivisible(self, text: str) -> bool:
        return (_SEPARATORS.search(text) if self.word_ends else _JOINED_SPACE.search(" " + text)) is not None

    def split(self, texts: pa.Array) -> pa.ListArray:
        return pc.utf8_split_whitespace(texts) if self.word_ends else super().split(texts)

    def _letters(self, words: list[str]) -> Iterable[bytes]:
        """The ids of words of letters alone: each run of ids between two borders is one word."""
        for at in range(0, len(words), _TOGETHER):
            some = words[at:at + _TOGETHER]
            raw = self.encode(" ".join(some))
            cuts = np.flatnonzero(self.border[np.frombuffer(raw, "<u4")])
            cuts = [0, *(cuts + 1).tolist()] if self.word_ends else [*cuts.tolist(), len(raw) // 4]
            yield from (raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])) if len(cuts) == len(some) + 1 else map(self.encode, some)

    def learn(self, new: set[str]) -> None:
        stems = {w: w.rstrip(_STOPS) for w in new if not w.isalpha()}
        letters = {s for s in stems.values() if s.isalpha()}.difference(self.words).union(new.difference(stems))
        plain = [s for s in letters if s.isascii() or (s.lower().isalpha() and is_normalized("NFC", s))]
        self.words.update(zip(plain, self._letters(plain)))
        stops: dict[str, bytes] = {}
        self.words.update((w, self.encode(w)) for w in letters.difference(self.words))
        for word, stem in stems.items():
            if stem.isalpha():
                end = word[len(stem):]
                if end not in stops:
                    stops[end] = self._ids(end)
                self.words[word] = self.words[stem] + stops[end]
            else:
                self.words[word] = self.encode(word)


class PlainTokenizerWords(TokenizerWords):
    """A byte-level ``tokenizers`` file as it encodes texts by itself: without a space before them, and with its special tokens in them as such."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.tokenizer.encode_special_tokens = False
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def indivisible(self, text: str) -> bool:
        return False  # such texts are set aside before

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as unsigned 32-bit numbers.

        The first word has no space before it and is encoded alone.
        """
        parts = [(t, "", "") if _JOINED_SPACE.search(t) or any(s in t for s in self.special) else t.partition(" ") for t in texts]
        rests = self.encode_all([rest for _, space, rest in parts if space])
        raw, ends = rests.values.to_numpy().tobytes(), rests.offsets.to_pylist()
        found = (raw[4 * a:4 * b] for a, b in zip(ends, ends[1:]))
        return [self._ids(first) + (next(found) if space else b"") for first, space, _ in parts]


class PieceWords(WordEncoder):
    """A ``sentencepiece`` model, which puts a space before every text itself."""

    def __init__(self, model: str):
        import sentencepiece
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.apart = not any("▁" in p.lstrip("▁") for p in self.pieces)

    def encode(self, text: str) -> bytes:
        return array("I", self.model.encode(text)).tobytes()

    def indivisible(self, text: str) -> bool:
        return not self.apart or "▁" in text or "  " in text or text[:1] == " " or text[-1:] == " "

    def learn(self, new: set[str]) -> None:
        words = list(new)
        self.words.update((w, array("I", ids).tobytes()) for w, ids in zip(words, self.model.encode(words, num_threads=1)))


@lru_cache(maxsize=4)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each file and worker process, so that words stay known between batches."""
    return PieceWords(vocabulary) if vocabulary.endswith(".model") else TokenizerWords(vocabulary)


@lru_cache(maxsize=1)
def plain_encoder(vocabulary: str) -> PlainTokenizerWords:
    """Like :func:`word_encoder`, for the ids that the file gives whole texts."""
    return PlainTokenizerWords(vocabulary)
