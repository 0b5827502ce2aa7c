"""Alignment of two tokenizers' tokens over the same bytes.

Where tokens of both tokenizers end at the same byte, both token lists are cut:
the cumulative ends of each list are keys of a dictionary, and the sorted keys
that both dictionaries share cut the lists into groups. Within a group, each
token is linked to those of the other tokenizer whose bytes it shares.

The first tokenizer is a byte-level BPE, the second a sentencepiece model that
puts a space before a text; the first one is given the same space. Neither has
tokens that run from a word into the white space after it, so a text's tokens
are those of its words, and each distinct word is aligned once for many texts.

Defined results: null and empty texts have no tokens; nor have texts that a
tokenizer does not give back byte by byte. Strings of special tokens are text.
"""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quayside.llm.text_batches import pieces, sum_by_row, utf8_bytes
from quayside.session import fresh_dir

# How byte-level BPE cuts a text into words: contractions, letters, numbers, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_BYTES = 4 << 20  # of text aligned at once
SMALL_TABLE = 1 << 20  # link counts that may be broadcast: 16 bytes each


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by their bytes. Bytes without a visible sign are written as characters from U+0100 on."""
    vocabulary = json.loads(definition)
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in vocabulary["added_tokens"]}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}


@cache
def _tokenizers(definition: str, model: bytes):
    """For each tokenizer: the encoder of words to lists of ids, the bytes of every id, and their lengths."""
    import sentencepiece
    import tiktoken

    ranks = byte_level_tokens(definition)
    first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [second.id_to_piece(i) for i in range(second.vocab_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("the second tokenizer has tokens that run over the start of a word")
    of_first = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        of_first[i] = token
    of_second = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    encode = lambda words: list(map(first.encode_ordinary, words)), lambda words: second.encode([w[1:] for w in words], num_threads=1)
    return [(f, table, np.array(list(map(len, table)))) for f, table in zip(encode, (of_first, of_second))]


@cache
def _labels(count: int) -> pa.Array:
    """Every id as text with each of the signs that can follow it."""
    return pa.array([f"{i}{sign}" for i in range(count) for sign in ",|;"])


def common_ends(first_ends: np.ndarray, second_ends: np.ndarray) -> list[np.ndarray]:
    """How many tokens of each list end at or before each byte where tokens of both end."""
    places = [dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (first_ends, second_ends)]
    shared = sorted(places[0].keys() & places[1].keys())
    return [np.fromiter(map(place.__getitem__, shared), np.int64, len(shared)) for place in places]


def _aligned(words: pa.Array, tokenizers) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For each word: tokens of both kinds, groups and links in numbers, and the groups as text; all links; which words are not given back."""
    names = words.to_pylist()
    ids = [encode(names) for encode, _, _ in tokenizers]
    lost = np.zeros(len(names), bool)
    for own, (_, table, _) in zip(ids, tokenizers):
        if b"".join([table[i] for i in chain.from_iterable(own)]) != "".join(names).encode():
            lost |= [b"".join([table[i] for i in tokens]) != name.encode() for tokens, name in zip(own, names)]
    if lost.any():
        ids = [[[] if gone else tokens for tokens, gone in zip(own, lost)] for own in ids]
    counts = [np.fromiter(map(len, own), np.int64, len(own)) for own in ids]
    a, b = (np.fromiter(chain.from_iterable(own), np.int64, n.sum()) for own, n in zip(ids, counts))
    ends = [np.cumsum(sizes[own]) for own, (_, _, sizes) in zip((a, b), tokenizers)]
    cuts = common_ends(*ends)
    # Each byte where a token of either kind ends closes one link.
    links = np.zeros(ends[0].max(initial=0) + 1, bool)
    links[ends[0]] = links[ends[1]] = True
    links = np.flatnonzero(links)
    pairs = a[np.searchsorted(ends[0], links)] << 32 | b[np.searchsorted(ends[1], links)]
    word_ends = np.append(0, ends[0])[np.cumsum(counts[0])]
    in_words = lambda own: np.diff(np.searchsorted(own, word_ends, side="right"), prepend=0)
    sizes = np.stack([*counts, in_words(ends[0][cuts[0] - 1]), in_words(links)], axis=1)
    # As text, the first tokens of a group go before the second ones.
    signs = [np.zeros(len(own), np.int64) for own in (a, b)]
    signs[0][cuts[0] - 1], signs[1][cuts[1] - 1] = 1, 2
    group = [np.searchsorted(cut, np.arange(len(own)), side="right") for cut, own in zip(cuts, (a, b))]
    label = np.zeros(len(a) + len(b), np.int64)
    label[np.arange(len(a)) + np.append(0, cuts[1])[group[0]]] = 3 * a + signs[0]
    label[np.arange(len(b)) + cuts[0][group[1]]] = 3 * b + signs[1]
    text, starts = utf8_bytes(_labels(max(len(table) for _, table, _ in tokenizers)).take(pa.array(label)))
    starts = starts[np.append(0, np.cumsum(counts[0] + counts[1]))].astype(np.int32)
    return sizes, pa.StringArray.from_buffers(len(names), pa.py_buffer(starts), pa.py_buffer(text)), pairs, lost


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Every text behind a space, cut before each space that follows a visible ASCII character, and where each text's words end.

    A text's last character is never a word of its own: a tokenizer gives nothing for a space without a word.
    """
    texts = pc.fill_null(texts, "")
    data, ends = utf8_bytes(pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise("", texts, " "), ""))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    cut[np.maximum(ends - 1, 0)] = False
    cut[ends] = True
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(starts, ends[1:])


def _aligned_texts(texts: pa.Array, tokenizers) -> list[pa.Array]:
    """For each text: tokens of both kinds, groups and links in numbers, the groups as text, distinct links and how often each occurs."""
    words, ends = _words(texts)
    coded = words.dictionary_encode()
    sizes, groups, pairs, lost = _aligned(coded.dictionary, tokenizers)
    code, owner = coded.indices.to_numpy(), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    if lost.any():  # a text with a word that is not given back has no tokens at all
        sound = ~np.isin(owner, owner[lost[code]])
        code, owner = code[sound], owner[sound]
        ends = np.searchsorted(owner, np.arange(len(ends)), side="right")
    columns = [pa.array(sum_by_row(sizes[code, i], ends)) for i in range(4)]
    groups = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), groups.take(pa.array(code)))
    columns.append(pc.ascii_rtrim(pc.binary_join(groups, ""), ";"))
    # Equal links of a text become one with a count.
    pairs, pair = np.unique(pairs, return_inverse=True)
    kinds, width = max(1, len(pairs)), sizes[code, 3]
    begin = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[code] - (np.cumsum(width) - width)
    each = np.repeat(owner * kinds, width) + pair[np.repeat(begin, width) + np.arange(width.sum())]
    each.sort()
    first = np.flatnonzero(np.diff(each, prepend=-1))
    cuts = pa.array(np.searchsorted(each[first], np.arange(len(ends) + 1) * kinds).astype(np.int32))
    times = np.diff(first, append=len(each)).astype(np.int32)
    return columns + [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (pairs[each[first] % kinds], times)]


def align_tokens(docs: DataFrame, text_col: str, keep: list[Column], first_file: str | None = None, second_file: str | None = None) -> DataFrame:
    """The columns ``keep`` and, for every text: n_a, n_b, n_groups, n_links, groups, links, times.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the first and the second
    tokenizer in order. ``links`` holds each distinct linked pair as
    ``a * 2^32 + b``, and ``times`` how often the text has it. The files
    are read on the driver; by default they are ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    with open(first_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(second_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((first, file.read()))
    rows = docs.select(F.struct(*keep).alias("keep"), F.col(text_col).cast("string").alias("text"))
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches):
        tokenizers = _tokenizers(*shared.value)
        for piece in pieces(batches, "text", PIECE_BYTES):
            columns = _aligned_texts(piece.column("text"), tokenizers)
            yield pa.RecordBatch.from_arrays([piece.column("keep"), *columns], ["keep", *counts, "groups", "links", "times"])

    schema = StructType([
        rows.schema["keep"], *(StructField(name, LongType()) for name in counts), StructField("groups", StringType()),
        StructField("links", ArrayType(LongType())), StructField("times", ArrayType(IntegerType())),
    ])
    return rows.mapInArrow(encode, schema).select("keep.*", *counts, "groups", "links", "times")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without links and times, but with n_best and count_sum.

    A pair's count is how often the whole table links it. ``count_sum`` adds
    the counts of a text's links; ``n_best`` is how many of them have the
    highest count of their second token, ties included.
    """
    path, others = fresh_dir(aligned.sparkSession, "aligned"), [c for c in aligned.columns if c not in ("links", "times")]
    own = F.struct(*(F.col(f"`{c}`") for c in others))
    aligned.select(F.monotonically_increasing_id().alias("row"), own.alias("own"), F.arrays_zip("links", "times").alias("pairs")).write.parquet(path)
    rows = aligned.sparkSession.read.parquet(path)
    pairs = rows.select("row", F.explode("pairs").alias("pair")).select("row", "pair.*")
    counts = pairs.groupBy("links").agg(F.sum("times").alias("count")).checkpoint()
    second = F.col("links").bitwiseAND(0xFFFFFFFF).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    counts = counts.select("links", "count", second).join(highest, "second").select("links", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()
    if counts.count() <= SMALL_TABLE:  # beyond that, Spark joins by shuffling both sides
        counts = F.broadcast(counts)
    rated = pairs.join(counts, "links").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("best"), F.sum(F.col("count") * F.col("times")).alias("total"))
    value = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return rows.drop("pairs").join(rated, "row", "left").select("own.*", value("best").alias("n_best"), value("total").alias("count_sum"))
