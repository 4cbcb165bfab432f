"""Token ids of whole texts from a tokenizer file, fast enough for a corpus.

A byte-level BPE tokenizer starts a new token at a single space or line
break that stands between two visible characters.  Texts are cut there, each
distinct piece is encoded once and then looked up, so the ids are exactly
those of the whole text and only repeated work is saved.
"""

from __future__ import annotations

import functools
import os
import re

# ASCII marks, but for the apostrophe, which may belong to the letters after it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")


def default_tokenizer_file() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _UnevenGap(ValueError):
    """White space other than one space or line break between two words."""


class _Pieces(dict):
    """Ids of ``prefix + piece`` for each piece, as little-endian unsigned 32-bit bytes."""

    def __init__(self, prefix: str, encode, encode_word, most: int, after_break: _Pieces | None = None):
        super().__init__()
        self.prefix, self.encode, self.encode_word, self.most, self.after_break = prefix, encode, encode_word, most, after_break

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            out = self.encode_word(self.prefix, piece)
            if len(self) < self.most:
                self[piece] = out
            return out
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _UnevenGap
        if "\n" in piece and self.after_break is not None:
            head, *lines = piece.split("\n")
            return self[head] + b"".join([self.after_break[line] for line in lines])
        word = piece.rstrip(_MARKS)
        if word.isalpha():  # marks after a letter are split from it
            out = self[word] + self.encode(piece[len(word):])
        else:
            out = self.encode(self.prefix + piece)
        if len(self) < self.most:
            self[piece] = out
        return out


class _ByteLetters(dict):
    """Letters as the tokenizer's byte-level alphabet writes them, for ``str.translate``."""

    def __init__(self, pre_tokenizer):
        super().__init__()
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        out = self[code] = "".join([part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(code))])
        return out


class TextEncoder:
    """Encodes texts; remembers the first ``max_pieces`` pieces it meets, which frequent ones are among."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._letters = _ByteLetters(self._tokenizer.pre_tokenizer)
        self._space = self._letters[ord(" ")]
        self._marks: dict[str, bytes] = {}
        self._break = self._encode("\n")
        few = max_pieces // 10  # starts of texts and lines repeat less
        self._breaks = _Pieces("\n", self._piece, self._word, few)
        self._spaced = _Pieces(" ", self._piece, self._word, max_pieces, self._breaks)
        self._first = _Pieces("", self._piece, self._word, few, self._breaks)

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self._bytes[i] for i in ids])

    def _piece(self, piece: str) -> bytes:
        """Ids of any piece; those of marks alone are few and remembered."""
        known = self._marks.get(piece)
        if known is None:
            known = self._encode(piece)
            if len(piece) <= 3 and len(self._marks) < 10_000:
                self._marks[piece] = known
        return known

    def _word(self, prefix: str, word: str) -> bytes:
        """Ids of ``prefix`` and one word.

        A line break stands alone.  Latin letters, with the space before
        them, are one piece for the tokenizer and leave only merges to do.
        """
        if word.isascii() or max(word) < "\u0250":
            letters = word if word.isascii() else word.translate(self._letters)
            tokens = self._model.tokenize(self._space + letters if prefix == " " else letters)
            return (self._break if prefix == "\n" else b"") + b"".join([self._bytes[t.id] for t in tokens])
        return self._encode(prefix + word)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self._first[first] + b"".join(map(self._spaced.__getitem__, rest))
        except _UnevenGap:
            return b"".join(map(self._uneven, _CUTS.split(text)))

    def _uneven(self, piece: str) -> bytes:
        known = self._breaks if piece[0] == "\n" else self._spaced if piece[0] == " " else self._first
        try:
            return known[piece[len(known.prefix):]]
        except _UnevenGap:
            return self._encode(piece)


@functools.cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker and file, so tasks share what it remembers."""
    return TextEncoder(tokenizer_file)
