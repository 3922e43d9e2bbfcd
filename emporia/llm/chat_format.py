"""Chat turns rendered as token sequences, with a mask of what the model learns from.

A turn reads ``<turn>role<text>text</turn>``. Each mark is one token of its own, so
no token reaches across the border of a turn. A mark inside a role or text gets a
backslash after its ``<`` (one more if it has some already), which ``read_turns``
takes away again. A conversation is encoded once, with the place of each token in
the text; the sorted spans of the learned turns then find their tokens by binary search.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from emporia.llm.words import pieces

VOCABULARY = "byte_bpe_50k.json"
TURN, TEXT, END = MARKS = ("<turn>", "<text>", "</turn>")
NAMES = "turn>|text>|/turn>"
ESCAPED = re.compile(rf"<\\(\\*(?:{NAMES}))")
WHOLE_TURN = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)

#: Longer conversations are handed to the tokenizer in runs of whole turns of about so many characters.
BLOCK = 1 << 20

FORMATTED = "n_turns long, text string, token_ids array<int>, loss_tokens array<struct<start:int,end:int>>, loss_spans array<struct<start:int,end:int>>"


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file; the default is ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def tokenizer(vocabulary: str) -> Tokenizer:
    """The vocabulary with the marks as further tokens; its own special tokens count as plain text."""
    out = Tokenizer.from_str(vocabulary)
    out.encode_special_tokens = True
    out.add_tokens([AddedToken(mark, normalized=False, special=False) for mark in MARKS])
    return out


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"<(\\*(?:{NAMES}))", r"<\\$1")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in WHOLE_TURN.findall(text)]


def encode(text: str, learned: str, model: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of a formatted conversation, and the runs of tokens and of characters under the mask."""
    turns = list(WHOLE_TURN.finditer(text))
    ids, starts, ends, begin = [], [], [], 0
    for turn in turns:
        if turn.end() - begin >= BLOCK or turn is turns[-1]:
            found = model.encode(text[begin : turn.end()], add_special_tokens=False)
            offsets = np.array(found.offsets, np.int64).reshape(-1, 2) + begin
            ids.append(np.array(found.ids, np.int32))
            starts.append(offsets[:, 0])
            ends.append(offsets[:, 1])
            begin = turn.end()
    ids, starts, ends = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, starts, ends))
    spans = np.array([t.span(2) for t in turns if t[1] == learned and t[2]], np.int64).reshape(-1, 2)
    tokens = np.stack([np.searchsorted(ends, spans[:, 0], "right"), np.searchsorted(starts, spans[:, 1], "left")], 1)
    return ids, tokens, np.stack([starts[tokens[:, 0]], ends[tokens[:, 1] - 1]], 1) if len(tokens) else tokens


def _spans(runs: list[np.ndarray]) -> pa.Array:
    """One list of (start, end) structs for each array of runs."""
    both = np.concatenate([np.zeros((0, 2), np.int64), *runs]).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["start", "end"])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)]).astype(np.int32), structs)


def _format(batches: Iterator[pa.RecordBatch], learned: str, vocabulary: str) -> Iterator[pa.RecordBatch]:
    model = tokenizer(vocabulary)
    for batch in pieces(batches, "text", BLOCK):
        ids, tokens, spans = zip(*(encode(text, learned, model) for text in batch.column("text").to_pylist()))
        ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), pa.array(np.concatenate(ids).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids, _spans(tokens), _spans(spans)], [*batch.schema.names, "token_ids", "loss_tokens", "loss_spans"])


def format_chats(turns: DataFrame, learned: str = "assistant", vocabulary: str | None = None) -> DataFrame:
    """One row per ``conv_id``: its turns in one text, that text's tokens, and what is learned.

    ``loss_tokens`` are the runs of token positions under the mask, ``loss_spans``
    the characters (code points, end exclusive) that these tokens stand for: the
    whole texts of the role ``learned``, without marks. ``vocabulary`` is the
    contents of a tokenizers file.

    Turns are ordered by ``turn`` (null last), then role, then text; repeated rows
    are repeated turns. A null role or text counts as empty, and rows without a
    ``conv_id`` form one conversation. Other columns are left out. A conversation is
    one training sample, so it must fit a row of Spark (2 GB).
    """
    said = F.struct(F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    rendered = F.transform("said", lambda t: F.concat(F.lit(TURN), _escaped(t.role), F.lit(TEXT), _escaped(t.text), F.lit(END)))
    chats = chats.select("conv_id", F.size("said").cast("long").alias("n_turns"), F.array_join(rendered, "").alias("text"))
    own = vocabulary or read_vocabulary()
    return chats.mapInArrow(lambda batches: _format(batches, learned, own), f"conv_id {chats.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")
