"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as Unicode defines it; the split patterns of the tokenizers use the same.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# A word of letters that take one character in any normal form, before a space, a sign or the end.
# Tokenizers always divide the text there; an apostrophe is left out, as it can start a token.
PLAIN = rf"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[{SPACE}!-&(-/:-@\[-`{{-~]|\Z)"

# Pieces that a byte-level vocabulary never joins: a word with the space before it, all but the
# last character of a run of white space, and what is left of the run.
BYTE_LEVEL_PIECES = rf" ?{PLAIN}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"

# For lower-case vocabularies that drop white space, words are all there is.
WORD_PIECES = rf"{PLAIN}|[^{SPACE}]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file `name` in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else
    the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + place) for place, byte in enumerate(hidden)}


class PieceEncoder(dict):
    """Encodes texts as a `tokenizers` file does, without adding special tokens.

    Natural text repeats its words, so each distinct piece is encoded once and looked up from then
    on. `most_pieces` bounds the memory: a full table is emptied, and pieces of more than `longest`
    characters, such as paragraphs without spaces, are not kept. Whole texts are encoded, of any
    length; the result equals encoding each text in one call. Special tokens that stand in a text, such as
    its end mark, get their own id, as the library gives them.
    """

    def __init__(self, path: str, pieces: str, most_pieces: int = 400_000, longest: int = 64):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.find_pieces = re.compile(pieces).findall
        self.byte_level = pieces == BYTE_LEVEL_PIECES
        self.characters = byte_characters()
        self.most_pieces, self.longest = most_pieces, longest
        self.special = {token.content: np.array([number], dtype="<u4").tobytes()
                        for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split

    def encode(self, text: str) -> np.ndarray:
        """The ids of `text` as unsigned 32-bit little-endian integers."""
        if any(token in text for token in self.special):
            parts = [self.special.get(part) or self.encode(part).tobytes() for part in self.split_special(text)]
            return np.frombuffer(b"".join(parts), dtype="<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, self.find_pieces(text))), dtype="<u4")

    def __missing__(self, piece: str) -> bytes:
        if piece.lstrip(" ").isalpha() and max(piece) <= "ÿ":
            # One word with one spelling: the vocabulary's merges are all that is left to do.
            word = piece if self.byte_level else piece.lower()
            ids = [token.id for token in self.tokenize(word.encode().decode("latin-1").translate(self.characters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        data = np.array(ids, dtype="<u4").tobytes()
        if len(piece) <= self.longest:
            if len(self) >= self.most_pieces:
                self.clear()
            self[piece] = data
        return data


@lru_cache(maxsize=1)
def piece_encoder(path: str, pieces: str) -> PieceEncoder:
    """The encoder of this process, kept from task to task with the pieces it knows."""
    return PieceEncoder(path, pieces)


def byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes of text that each id of a byte-level vocabulary stands for."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)  # such vocabularies write every byte as one character
    return lengths
