"""Chat formatting with loss masks aligned by character offsets.

A conversation is rendered whole and encoded once. Every turn reads::

    <|im_start|>ROLE<|im_sep|>TEXT<|im_end|>

The three control strings are tokens of their own, so no token crosses the
border of a text. Inside roles and texts ``<|`` is written ``<\\|``, and one
backslash more is put into every ``<\\|``, ``<\\\\|``, ...; so a text can neither
end its turn nor start another, and taking one backslash out restores it.

The tokenizer reports the characters that each token stands for. Turn spans
are sorted, so a binary search finds the turn of each token, and the loss mask
is set for the tokens of assistant texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = "formatted string, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@lru_cache(maxsize=2)
def load_chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file with the template's control strings added as tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (START, SEPARATOR, END)])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation, and (start, end) of each learned text in it, ascending."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def token_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    turn = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (turn >= 0) & (offsets[:, 0] < spans[turn, 1])


def format_chats(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids``, ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn`` (null first), then role and
    text; repeated rows are repeated turns. A null role or text counts as
    empty, rows without a conversation id form one conversation. A
    conversation is one example, so it must fit in a task's memory.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_chat_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts, ids, masks = [], [], []
                for conversation in part.column("turns").to_pylist():
                    text, spans = render([(t["role"], t["text"]) for t in conversation])
                    encoded = tokenizer.encode(text, add_special_tokens=False)
                    offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                    texts.append(text)
                    ids.append(encoded.ids)
                    masks.append(token_mask(offsets, spans))
                yield pa.RecordBatch.from_arrays([
                    part.column("conv_id"), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())),
                ], names=["conv_id", "formatted", "ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, {FORMATTED}")


def read_chats(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (role, text) from the
    formatted text, ``loss_texts`` from the ids under the loss mask, one per run of tokens,
    and ``formatted_chars``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_chat_tokenizer(tokenizer_path)
        for batch in batches:
            turns, learned = [], []
            for text, ids, mask in zip(*(batch.column(c) for c in ("formatted", "ids", "loss_mask"))):
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text.as_py())])
                ids, mask = ids.as_py(), np.array(mask.as_py(), np.int8)
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
                learned.append([unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False)) for a, b in edges])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"),
                pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(learned, pa.list_(pa.string())),
                pa.array([len(t.as_py()) for t in batch.column("formatted")], pa.int64()),
            ], names=["conv_id", "turns", "loss_texts", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role:string,text:string>>, loss_texts array<string>, "
             "formatted_chars long")
