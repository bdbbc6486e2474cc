"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads normalised text and writes piece ids. Its states are the
pieces written last; an arc to the next piece costs nothing if merging by the
vocabulary's ranks leaves the border between the two pieces alone, and is
missing otherwise. Characters that no piece has cost one arc for each of their
bytes. In the tropical semiring the shortest path through text and transducer
is then the segmentation that byte-pair merging gives, and it is the only one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tierlake.llm.encoders import tokenizer_file

_SPACE = "▁"
_MOST_WORDS, _LONGEST_KEPT = 1_000_000, 64


class PieceTransducer(dict):
    """Composes words with the compiled vocabulary; the dictionary maps words met before to their ids."""

    def __init__(self, content: bytes):
        """Compile a BPE model with byte fallback whose normaliser only marks spaces."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        if model.encode("  ﬁ", out_type=str)[0][0] != _SPACE or model.decode(model.encode("  ﬁ")) != "  ﬁ":
            raise ValueError("only models that keep the text as it is can be compiled")
        numbers = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(n)[3:5], 16): n for n in numbers if model.is_byte(n)}
        self.pieces = {model.id_to_piece(n): n for n in numbers
                       if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n))}
        self.ranks = {piece: -round(model.get_score(n)) for piece, n in self.pieces.items()}
        self.sizes: dict[str, list[int]] = {}  # of the pieces that start with the same three characters, falling
        for size in sorted({len(piece) for piece in self.pieces}, reverse=True):
            for start in {piece[:3] for piece in self.pieces if len(piece) == size > 2}:
                self.sizes.setdefault(start, []).append(size)
        self.shorter = {piece: self._prefix(piece[:-1]) for piece in self.pieces}
        self.halves = {piece: self._last_merge(piece) for piece in self.pieces if len(piece) > 1}
        self.pairs = {piece[at:at + 2] for piece in self.pieces for at in range(len(piece) - 1)}
        letters = set("".join(self.pieces))
        # No piece reaches over these or into a space after other characters, so words end there.
        breaks = "".join(letter for letter in "\n\t" if letter not in letters)
        self.word = re.compile(f"[{breaks}]|{_SPACE}+[^{_SPACE}{breaks}]*|[^{_SPACE}{breaks}]+" if breaks else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self.arcs: dict[tuple[str, str], bool] = {}
        self.written = {n: piece.replace(_SPACE, " ").encode() for piece, n in self.pieces.items()}
        self.written |= {n: bytes([byte]) for byte, n in self.bytes.items()}

    def _prefix(self, word: str, start: int = 0) -> str | None:
        """The longest piece at a place; a lone character if there is none."""
        for size in self.sizes.get(word[start:start + 3], ()):
            piece = word[start:start + size]
            if piece in self.pieces:
                return piece
        piece = word[start:start + 2]
        return piece if piece in self.pieces else piece[:1] or None

    def _last_merge(self, piece: str) -> tuple[str, str]:
        """The two parts that merging by rank joins last to form a piece."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _arc(self, left: str, right: str) -> bool:
        """Whether merging by rank never joins the end of one piece with the start of the next.

        Goes back in time: of the parts at the border, the one merged last is
        split again. The two parts then at the border would have been joined if
        their merge ranks before that one; among equal ranks the first pair in
        the text is merged first.
        """
        before = np.inf
        while self.ranks.get(left + right, np.inf) >= before or left + right not in self.ranks:
            of_left = self.ranks[left] if left in self.halves else -1
            of_right = self.ranks[right] if right in self.halves else -1
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                before, left = of_left, self.halves[left][1]
            else:
                before, right = of_right + 1, self.halves[right][0]
        return False

    def __missing__(self, word: str) -> bytes:
        # No piece reaches over these borders, so the parts between them are encoded on their own.
        borders = [at for at in range(1, len(word)) if word[at - 1:at + 1] not in self.pairs]
        if borders:
            found = b"".join(self[word[a:b]] for a, b in zip([0, *borders], [*borders, len(word)]))
            if len(word) <= _LONGEST_KEPT:
                self[word] = found
            return found
        path, at, dead = [], 0, set()
        piece = self._prefix(word)
        while at < len(word):
            if piece is None:  # no arc leads on from here
                dead.add(at)
                piece = path.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)
                continue
            fits = at + len(piece) not in dead
            if fits and path:
                pair = (path[-1], piece)
                fits = self.arcs.get(pair)
                if fits is None:
                    fits = self.arcs[pair] = self._arc(*pair)
            if fits:
                path.append(piece)
                at += len(piece)
                piece = self._prefix(word, at)
            else:
                piece = self.shorter.get(piece)
        ids = []
        for piece in path:
            ids += [self.pieces[piece]] if piece in self.pieces else [self.bytes[byte] for byte in piece.encode()]
        self[word] = found = np.array(ids, "<i4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if len(self) > _MOST_WORDS:
            self.clear()
        words = self.word.findall(_SPACE + text.replace(" ", _SPACE)) if text else []
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for: the transducer run backwards."""
        return b"".join(map(self.written.__getitem__, ids))[1:].decode(errors="replace")


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text and decode it again: doc_id, ids, n_pieces, and whether the text came back.

    A null text counts as empty and has no pieces. Only a text that itself
    holds the character that marks spaces comes back changed.
    """
    compiled = PieceTransducer(model)

    def encode(batches):
        for batch in batches:
            found, same = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                found.append(np.frombuffer(compiled.encode(text), "<i4"))
                same.append(compiled.decode(found[-1].tolist()) == text)
            sizes = np.array([len(ids) for ids in found], np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                                           pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(sizes), pa.array(same, pa.bool_())],
                                             names=["doc_id", "ids", "n_pieces", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_pieces long, round_trip boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
