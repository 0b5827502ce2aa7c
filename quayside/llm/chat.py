"""Chat formatting: conversations as one token sequence each, with a loss mask over the assistant's words.

A conversation is rendered whole, encoded once with character offsets, and the
sorted spans of the assistant's texts are intersected with the token spans by
binary search. Control strings mark where a role, a text and a turn end; they
are single tokens, so no token runs over the edge of a text. Inside roles and
texts, every ``<`` before a bar gets one more bar, which leaves no control
string and can be undone.

Defined results: null roles and texts count as empty; turns with equal numbers
are ordered by role, then text; repeated rows are turns of their own.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(?=\|)", "<|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(?=\|)", "<", text)


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, list[int], list[int]]:
    """The conversation's text, and where the trained role's texts begin and end in it."""
    out, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == trained_role and body:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        out += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(out), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_masked(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the loss mask: one per unbroken stretch of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


@cache
def _tokenizer(definition: str):
    from tokenizers import AddedToken, Tokenizer, processors

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (START, SEPARATOR, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(
    messages: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, tokenizer_file: str | None = None, trained_role: str = "assistant"
) -> DataFrame:
    """(``id_col``, n_turns, formatted, token_ids, token_starts, token_ends, loss_mask), one row per conversation.

    ``tokenizer_file`` defines a byte-level tokenizer and is read on the driver;
    by default it is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = messages.sparkSession.sparkContext.broadcast(file.read())
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    talks = messages.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def encode(batches):
        tokenizer = _tokenizer(shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                talks = [[(t["role"], t["text"]) for t in turns] for turns in batch.column("turns").to_pylist()]
                rendered = [render(turns, trained_role) for turns in talks]
                columns = [[] for _ in range(4)]
                for (text, starts, ends), encoded in zip(rendered, tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False)):
                    spans = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                    next_span = np.searchsorted(ends, spans[:, 0], side="right")
                    mask = np.append(starts, len(text) + 1)[next_span] < spans[:, 1]
                    for column, value in zip(columns, (np.array(encoded.ids, np.int32), spans[:, 0], spans[:, 1], mask)):
                        column.append(value)
                ints = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([len(t) for t in talks], pa.int64()), pa.array([r[0] for r in rendered], pa.string()),
                     *(pa.array(c, ints) for c in columns[:3]), pa.array(columns[3], pa.list_(pa.bool_()))],
                    ["id", "n_turns", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"],
                )

    ints = ArrayType(IntegerType())
    schema = StructType([
        talks.schema["id"], StructField("n_turns", LongType()), StructField("formatted", StringType()), StructField("token_ids", ints),
        StructField("token_starts", ints), StructField("token_ends", ints), StructField("loss_mask", ArrayType(BooleanType())),
    ])
    return talks.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
