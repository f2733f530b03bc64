"""Token ids of many texts at once, asking the tokenizer only once for each distinct word.

A BPE tokenizer first splits a text into words and never merges across them, so a text's ids
are those of its words in a row. The words of many texts are found together and looked up by a
digest of their characters. The characters themselves are compared after each look-up, so words
that share a digest cannot take each other's ids.

Texts that could be split or normalised otherwise go to the tokenizer whole: those with an
apostrophe, which may start a contraction, with a special token, with a character that the
encoder marks as unsafe, or of great length.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from erpflow.llm.repeated_text import PIECE, stretch_digests

KNOWN_WORDS = 500_000
WHITE, LETTER, NUMBER, OTHER = range(4)
PATTERNS = {WHITE: r"\s+", LETTER: r"\p{L}+", NUMBER: r"\p{N}+"}


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file's text, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the tokenizers' own pattern engine sees it."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    splits = [(kind, Split(Regex(pattern), "removed", invert=True)) for kind, pattern in PATTERNS.items()]
    for first in range(0, len(kinds), 0x800):
        if first != 0xD800:  # surrogates are no characters
            block = "".join(map(chr, range(first, first + 0x800)))
            for kind, split in splits:
                for _, (start, end) in split.pre_tokenize_str(block):
                    kinds[first + start : first + end] = kind
    return kinds


class WordEncoder:
    """The common part: subclasses say where words start and ask the tokenizer for new ones."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = ["'", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.kinds = character_kinds()
        self.unsafe = np.zeros(0x110000, bool)
        self._forget()

    def _forget(self) -> None:
        """Known words in the order of their digests, with the places of their characters and ids."""
        self.digests = np.zeros(0, np.uint64)
        self.words = np.zeros((4, 0), np.int64)  # place and number of a word's characters, place and number of its ids
        self.characters, self.ids = np.zeros(0, "<u4"), np.zeros(0, "<u4")

    def ask(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Texts of less than PIECE characters may have 2 * PIECE in all."""
        plain = [len(t) < PIECE and not any(s in t for s in self.special) for t in texts]
        results = iter(self._encode_plain([t for t, easy in zip(texts, plain) if easy]))
        return [next(results) if easy else self.ask(t) for t, easy in zip(texts, plain)]

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, "<u4")] * len(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        text_ends = np.cumsum([len(t) for t in texts])
        starts = self.word_starts(points, np.r_[0, text_ends[:-1]])
        ends = np.r_[starts[1:], len(points)]
        digests, first, word = np.unique(stretch_digests(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.digests) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(digests, self.digests, assume_unique=True)
        if new.any():
            self._learn(digests[new], joined, points, starts[first[new]], ends[first[new]])
        place, size, id_place, id_size = self.words[:, np.searchsorted(self.digests, digests)[word]]
        # The known word's characters, laid over the text.
        known = self.characters.take(np.repeat(place - starts, ends - starts) + np.arange(len(points)), mode="clip")
        doubtful = np.r_[np.flatnonzero((known != points) | self.unsafe[points]), starts[size != ends - starts]]
        after = np.cumsum(id_size)
        ids = self.ids[np.repeat(id_place - (after - id_size), id_size) + np.arange(after[-1])]
        results = np.split(ids, np.r_[0, after][np.searchsorted(starts, text_ends)][:-1])
        for text in np.unique(np.searchsorted(text_ends, doubtful, "right")).tolist():
            results[text] = self.ask(texts[text])
        return results

    def _learn(self, digests: np.ndarray, joined: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        order, groups = self.new_words(points, starts, ends)
        words = [joined[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        ids, sizes, at = [], [], 0
        for size, ask_together in groups:
            group = words[at : at + size]
            found = ask_together(group) if group else None
            if group and (found is None or len(found[1]) != size):  # they are split otherwise when joined
                alone = [self.ask(w) for w in group]
                found = np.concatenate(alone), np.array([len(a) for a in alone])
            if found:
                ids.append(found[0])
                sizes.append(found[1])
            at += size
        id_sizes, lengths = np.concatenate(sizes), (ends - starts)[order]
        id_places = len(self.ids) + np.cumsum(id_sizes) - id_sizes
        places = len(self.characters) + np.cumsum(lengths) - lengths
        merged = np.r_[self.digests, digests[order]]
        by_digest = np.argsort(merged, kind="stable")
        self.digests = merged[by_digest]
        self.words = np.c_[self.words, np.stack([places, lengths, id_places, id_sizes])][:, by_digest]
        self.characters = np.r_[self.characters, np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        self.ids = np.r_[self.ids, *ids]


class BlankFirstEncoder(WordEncoder):
    """For byte-level BPE: words are runs of letters, numbers or other signs, each with one blank before it."""

    def __init__(self, definition: str):
        super().__init__(definition)
        (blank,), (self.line_feed,) = self.ask(" "), self.ask("\n")
        sign, vocabulary = self.tokenizer.id_to_token(int(blank)), self.tokenizer.get_vocab()
        self.blank_first = np.zeros(max(vocabulary.values()) + 1, bool)
        self.blank_first[[i for token, i in vocabulary.items() if token.startswith(sign)]] = True

    def word_starts(self, points: np.ndarray, texts: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        start = np.r_[True, kinds[1:] != kinds[:-1]]
        inner = np.ones(len(points) + 1, bool)
        inner[texts] = False
        start |= ~inner[:-1]
        word = np.flatnonzero(start[1:] & inner[1:-1] & (kinds[1:] > WHITE) & (kinds[:-1] == WHITE)) + 1
        start[word - 1] = True
        start[word[points[word - 1] == 0x20]] = False
        return np.flatnonzero(start)

    def new_words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Words after a blank, words without one, and white space, with how to ask for many together."""
        head, second = points[starts], points[np.minimum(starts + 1, len(points) - 1)]
        bare = (self.kinds[head] > WHITE) & (head > 0x20)
        blank = (head == 0x20) & (ends - starts > 1) & (self.kinds[second] > WHITE) & (second > 0x20)
        groups = [np.flatnonzero(g) for g in (blank, bare, ~blank & ~bare)]
        return np.concatenate(groups), list(zip(map(len, groups), (self._after_blanks, self._after_lines, lambda words: None)))

    def _after_blanks(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ask("".join(words))
        return ids, np.diff(np.r_[np.flatnonzero(self.blank_first[ids]), len(ids)])

    def _after_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ask("".join("\n" + w for w in words))
        return ids[ids != self.line_feed], np.diff(np.r_[np.flatnonzero(ids == self.line_feed), len(ids)]) - 1


class WordEndEncoder(WordEncoder):
    """For BPE with word ends: lower case, white space dropped, every digit a word of its own."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.unsafe = _changed_by_normalising(self.kinds)

    def word_starts(self, points: np.ndarray, texts: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        start = np.r_[True, kinds[1:] != kinds[:-1]] | (kinds == NUMBER)
        start[texts[texts < len(points)]] = True
        return np.flatnonzero(start)

    def new_words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        white = self.kinds[points[starts]] == WHITE
        groups = [np.flatnonzero(~white), np.flatnonzero(white)]
        nothing = np.zeros(0, "<u4")
        return np.concatenate(groups), [
            (len(groups[0]), self._between_blanks), (len(groups[1]), lambda words: (nothing, np.zeros(len(words), np.int64)))
        ]

    def _between_blanks(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ask(" ".join(words))
        return ids, np.diff(np.r_[0, np.flatnonzero(self.last[ids]) + 1])


@lru_cache(maxsize=1)
def _characters_of_lower_planes() -> list[str]:
    return [chr(c) for c in range(0x20000)]


def _changed_by_normalising(kinds: np.ndarray) -> np.ndarray:
    """Characters that may join their neighbours, or that change their kind in lower case."""
    unsafe = np.ones(0x110000, bool)
    for c, sign in enumerate(_characters_of_lower_planes()):
        lower = sign.lower()
        unsafe[c] = (
            len(lower) != 1
            or kinds[ord(lower)] != kinds[c]
            or unicodedata.category(sign)[0] in "MC" and not sign.isspace()
            or 0x1100 <= c < 0x1200  # Hangul letters join to syllables
            or not unicodedata.is_normalized("NFC", sign)
        )
    return unsafe


@lru_cache(maxsize=4)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder for a tokenizer file, kept for later tasks of the same worker."""
    has_word_ends = Tokenizer.from_str(definition).model.end_of_word_suffix == "</w>"
    return (WordEndEncoder if has_word_ends else BlankFirstEncoder)(definition)
