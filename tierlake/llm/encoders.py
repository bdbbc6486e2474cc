"""Encoders made from the files of public tokenizers.

Every encoder maps a text to its ids as bytes of little-endian unsigned 32-bit
numbers, without begin, end or other added tokens. The driver reads the file
and sends its bytes to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

#: Letters up to this one are single code points that lower-casing and NFC treat alike everywhere.
_LAST_PLAIN_LETTER = "ɏ"
#: A task forgets its words beyond so many, which bounds its memory.
_MOST_WORDS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_encoder(content: bytes) -> Callable[[str], bytes]:
    """An encoder for the content of a ``tokenizers`` .json or ``sentencepiece`` .model file.

    Load it on the driver: tasks get what was compiled, and open the libraries themselves.
    """
    if content[:1] == b"{" and json.loads(content)["model"].get("end_of_word_suffix"):
        return WordEncoder(content)
    return TextEncoder(content)


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, content: bytes):
        self.content, self.encode = content, None

    def __call__(self, text: str) -> bytes:
        if self.encode is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            if self.content[:1] == b"{":
                from tokenizers import Tokenizer
                tokenizer = Tokenizer.from_str(self.content.decode())
                self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            else:
                import sentencepiece
                processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
                self.encode = lambda text: processor.encode(text, num_threads=1)
        return np.array(self.encode(text), dtype="<u4").tobytes()


class WordEncoder(dict):
    """Encodes text word by word for a BPE with word ends, and each word once.

    Such a tokenizer drops blanks and never joins words, so the ids of a text
    are those of its words. Plain words go through the same merges in a faster
    library; the tokenizer itself encodes all others, and whole texts that hold
    one of its special strings. The dictionary maps words to their ids.
    """

    def __init__(self, content: bytes):
        self.whole, self.merge = TextEncoder(content), None
        spec = json.loads(content)
        self.special = [token["content"].lower().encode() for token in spec["added_tokens"]]
        suffix, ids = spec["model"]["end_of_word_suffix"], spec["model"]["vocab"]
        letters = byte_letters()
        to_byte = {letter: byte for byte, letter in letters.items()}
        # A zero byte stands for the end of a word; merging it with the letter before it comes first.
        self.ranks = {bytes([byte]): byte for byte in range(256)}
        own = [ids.get(letters[byte], 0) for byte in range(256)]
        merged = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        for token in [letters[byte] + suffix for byte in range(1, 256)] + ["".join(pair) for pair in merged]:
            core = token.removesuffix(suffix)
            piece = bytes(to_byte[letter] for letter in core) + b"\0" * (core != token)
            if piece not in self.ranks:
                self.ranks[piece] = len(own)
                own.append(ids[token])
        self.own = np.array(own, dtype="<u4")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower()
        if lower.isalpha() and max(lower) <= _LAST_PLAIN_LETTER:
            ids = self.own[self.merge(lower.encode() + b"\0")].tobytes()
        elif text[-1] in ".," and lower[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(text)
        self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if self.merge is None:
            import tiktoken
            encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})
            self.merge = encoding._core_bpe.encode_single_piece
        data = text.encode().lower()  # of bytes: only A-Z change
        if any(special in data for special in self.special):
            return self.whole(text)
        if len(self) > _MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, data.split()))


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(0x100 + n) for n, byte in enumerate(hidden)}
