"""Conversations as training text: one template, one encoding, and a mask of what to learn."""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.encoders import byte_letters

#: The template: <|turn|>role<|text|>text<|end|> for every turn.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What byte-level tokenizers take for a word.
_WORD = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def escape(text: str) -> str:
    """Put one more backslash between < and | wherever at most backslashes part them, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
    """A conversation's text, and the sorted first and end bytes of its assistant texts."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = TURN + escape(turn["role"] or "") + TEXT, escape(turn["text"] or "")
        begin = at + len(head.encode())
        at = begin + len(text.encode())
        if turn["role"] == "assistant" and text:
            spans.append((begin, at))
        parts += [head, text, END]
        at += len(END)
    spans = np.array(spans, np.int64).reshape(-1, 2)
    return "".join(parts), spans[:, 0], spans[:, 1]


def parse(formatted: str) -> list[tuple[str, str]]:
    """Read role and text of every turn back from a rendered conversation."""
    turns = [part.removesuffix(END).split(TEXT) for part in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


class ChatEncoder:
    """A byte-level BPE to which the template's control strings are single tokens."""

    def __init__(self, content: bytes):
        """Compile the content of a ``tokenizers`` .json file whose ids follow the order of its merges."""
        import tiktoken
        spec = json.loads(content)
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary, added = spec["model"]["vocab"], {token["content"] for token in spec["added_tokens"]}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        merged = [vocabulary["".join(pair)] for pair in pairs]
        if merged != sorted(merged) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level tokenizers with ids in the order of their merges can be compiled")
        ranks = {bytes(map(to_byte.__getitem__, token)): n for token, n in vocabulary.items() if token not in added}
        free = max(*vocabulary.values(), *(token["id"] for token in spec["added_tokens"])) + 1
        marks = {mark: free + n for n, mark in enumerate((TURN, TEXT, END))}
        self.library = tiktoken.Encoding("chat", pat_str=_WORD, mergeable_ranks=ranks, special_tokens=marks)
        self.sizes = np.zeros(free + len(marks), np.int64)
        for piece, n in [*ranks.items(), *marks.items()]:
            self.sizes[n] = len(piece)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, and the first and end byte of each token."""
        ids = np.array(self.library.encode(text, allowed_special="all"), np.int32)
        ends = np.cumsum(self.sizes[ids])
        return ids, np.stack([ends - self.sizes[ids], ends], axis=1)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode_bytes(ids.tolist()).decode()


def loss_mask(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens, given by their first and end bytes, lie in one of the sorted spans."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(starts, offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 1] <= ends[span])


def format_conversations(conversations: DataFrame, tokenizer: bytes) -> DataFrame:
    """Render and encode whole conversations: conv_id, formatted, ids, and loss_mask, true on assistant texts.

    ``conversations`` has conv_id, turn, role and text. Turns are in the order
    of turn; rows that share one are ordered by role and text, and repeated rows
    stay. A null role or text counts as empty. Rows without conv_id are one
    conversation. A conversation is one value, so it must fit into a task.
    """
    sent = conversations.sparkSession.sparkContext.broadcast(tokenizer)
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")

    def encode(batches):
        encoder = ChatEncoder(sent.value)
        for batch in batches:
            texts, ids, masks = [], [], []
            for turns in batch["turns"]:
                text, starts, ends = render(turns.as_py())
                tokens, offsets = encoder.encode(text)
                texts.append(text)
                ids.append(tokens)
                masks.append(loss_mask(offsets, starts, ends))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(masks, pa.list_(pa.bool_()))], names=["conv_id", "formatted", "ids", "loss_mask"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.groupBy("conv_id").agg(turns).mapInArrow(
        encode, f"conv_id {kind}, formatted string, ids array<int>, loss_mask array<boolean>")


def conversation_digests(formatted: DataFrame, tokenizer: bytes) -> DataFrame:
    """What can be read back from formatted conversations, as sizes and digests.

    turns_sha256 covers role, line break, text, line break of every turn;
    loss_sha256 the texts of the tokens under the mask, one after the other.
    """
    sent = formatted.sparkSession.sparkContext.broadcast(tokenizer)

    def read(batches):
        decoder = ChatEncoder(sent.value)
        for batch in batches:
            rows = []
            for text, ids, mask in zip(batch["formatted"].to_pylist(), batch["ids"], batch["loss_mask"]):
                turns, ids = parse(text), ids.values.to_numpy()
                edges = np.flatnonzero(np.diff(np.r_[False, mask.values.to_numpy(zero_copy_only=False), False]))
                learned = "".join(unescape(decoder.decode(ids[a:b]))
                                  for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(turns), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *map(pa.array, columns, kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
