"""Prediction by partial matching: code lengths of texts under a byte-context trie learned from a corpus.

A text is a sequence of tokens: words, then one end mark. Three kinds of
context predict them:

* the CONTEXT words before a token, at every place, then ever fewer of them.
  Each context blends its own counts with the prediction of the next shorter
  one, which weighs as much as the context has different followers
  (Witten-Bell escapes). A learned text is not predicted from itself.
* without words before it, a token has its frequency in the corpus. The escape
  probability is the Good-Turing estimate, from the tokens seen once.
* inside a new token, the up to ``depth`` bytes before it, back to the token's
  start, predict each byte. Escapes follow method C, and bytes that the longer
  context has seen are excluded at the shorter one; the last resort is an even
  choice among the bytes never excluded.

Corpus counts are tables, joined and never broadcast whole: tokens, and one per
order of the byte contexts, each context with its at most 256 next bytes. Every
task knows a bounded number of frequent words. Tokens are dealt once, by the
word before them, so that one task can count all contexts that end in this word.

Defined results: a null text counts as empty; an empty text is its end mark
alone; rows sharing an id are scored as parts of one document; an empty
training set predicts every byte with probability 1/256.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from quayside.llm.text_batches import BYTE_VALUES, hash_runs, mixed, pieces, split_words, utf8_bytes

END = "\n"  # white space, so no word can equal it
CONTEXT = 3
FREQUENT = 1 << 20  # words that every task knows, with their frequencies
RARE = 0xFFFFFF  # above every code of a frequent word
PART_PLACES = 3_000_000  # tokens whose contexts are counted by one task,
STEP_PLACES = 250_000  # about so many at a time
TEXTS = ["ids", "held_out", "n_tokens", "n_known", "base_score"]


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All tokens in order, an end mark after each text's words, and the text that each belongs to."""
    words, owner = split_words(texts)
    ends = np.searchsorted(owner, np.arange(len(texts)), side="right") + np.arange(len(texts))
    coded = words.dictionary_encode()
    codes = np.full(len(words) + len(texts), len(coded.dictionary), np.int32)
    word = np.ones(len(codes), bool)
    word[ends] = False
    codes[word] = coded.indices.to_numpy()
    all_owners = np.cumsum(~word) - ~word
    return pa.DictionaryArray.from_arrays(pa.array(codes), pa.concat_arrays([coded.dictionary, pa.array([END])])), all_owners


def _counted_tokens(docs: DataFrame) -> DataFrame:
    """(word, n, places): every token, its occurrences in learned texts and in all. ``docs`` has text and held."""

    def count(batches):
        for batch in pieces(batches, "text"):
            coded, owner = _tokens(batch.column("text"))
            learn = ~batch.column("held").to_numpy(zero_copy_only=False).astype(bool)
            codes = coded.indices.to_numpy()
            counts = (np.bincount(x, minlength=len(coded.dictionary)) for x in (codes[learn[owner]], codes))
            yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, counts)], ["word", "n", "places"])

    counted = docs.select("text", "held").mapInArrow(count, "word string, n long, places long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("places").alias("places"))


def _spelled(words: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """One key per predicted byte: the byte in the lowest eight bits, its context above. Also where each word's keys end."""
    data, offsets = utf8_bytes(words)
    opened = offsets + np.arange(len(offsets))  # each word is followed by the space that opens the next
    flat = np.full(len(data) + len(offsets), 0x20, np.uint8)
    inner = np.ones(len(flat), bool)
    inner[opened] = False
    flat[inner] = data
    sizes = np.diff(opened)
    back = np.arange(1, len(flat)) - np.repeat(opened[:-1], sizes)
    keys = flat[1:].astype(np.int64)
    for k in range(1, depth + 1):
        near = np.zeros(len(keys), np.int64)
        near[k - 1 :] = flat[: len(flat) - k]
        keys |= np.where(back >= k, near, 0) << (8 * k)
    return keys, np.cumsum(sizes)


def _byte_contexts(words: DataFrame, depth: int) -> DataFrame:
    """(word, gram): one row for each byte of each word and its closing space."""

    def spell(batches):
        for batch in pieces(batches, "word", 1 << 20):
            keys, ends = _spelled(batch.column("word"), depth)
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(owner)), pa.array(keys)], ["word", "gram"])

    return words.select("word").mapInArrow(spell, "word string, gram long")


def _counted_contexts(words: DataFrame, depth: int) -> DataFrame:
    """(gram, n): in how many places of the spellings each context and its next byte stand."""

    def merged(held):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["gram", "n"])

    def count(batches):
        held, size = [], 0
        for batch in pieces(batches, "word"):
            held.append(_spelled(batch.column("word"), depth)[0])
            size += len(held[-1])
            if size > 2_000_000:
                yield merged(held)
                held, size = [], 0
        if held:
            yield merged(held)

    return words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _trie_costs(grams: DataFrame, depth: int) -> DataFrame:
    """(gram, cost): the natural log probability of each gram's byte after its context.

    Order k has one row per context of k bytes and next byte. Joined with the
    order below on the shortened context, a context's at most 256 rows give
    what an escape from it leaves there: ``fall`` is the log probability of the
    byte at the lower orders, given that it escaped.
    """
    below = None
    for order in range(depth + 1):
        key = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        level = grams.groupBy(key.alias("key")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("key", 8))
        seen = F.col("n") > 0
        level = level.withColumns({"total": F.sum("n").over(context), "kinds": F.count_if(seen).over(context)})
        if below is None:
            level = level.withColumn("fall", -F.log(F.greatest(F.lit(1), 256 - F.col("kinds")).cast("double")))
        else:
            level = level.withColumn("short", F.col("key").bitwiseAND(F.lit((1 << 8 * order) - 1))).join(below, "short")
            excluded = F.coalesce(F.sum(F.when(seen, F.col("n_below"))).over(context), F.lit(0))
            level = level.withColumns({"left": F.col("total_below") - excluded, "new": F.col("kinds_below") - F.col("kinds")})
            spread = F.log((F.col("left") + F.col("new")).cast("double"))
            level = level.withColumn(
                "fall",
                F.when(F.col("left") + F.col("new") <= 0, F.col("fall_below"))
                .when(F.col("n_below") > 0, F.log(F.col("n_below").cast("double")) - spread)
                .otherwise(F.log(F.col("new").cast("double")) - spread + F.col("fall_below")),
            )
        level = level.select("key", "n", "total", "kinds", "fall")
        if order < depth:
            level = level.checkpoint()  # each order is a small table; one plan over all of them is slow to optimise
        below = level.select(
            F.col("key").alias("short"), *(F.col(c).alias(f"{c}_below") for c in ("n", "total", "kinds", "fall"))
        )
    spread = F.log((F.col("total") + F.col("kinds")).cast("double"))
    cost = (
        F.when(F.col("total") == 0, F.col("fall"))
        .when(F.col("n") > 0, F.log(F.col("n").cast("double")) - spread)
        .otherwise(F.log(F.col("kinds").cast("double")) - spread + F.col("fall"))
    )
    return level.select(F.col("key").alias("gram"), cost.alias("cost"))


def _scored_tokens(vocabulary: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """(word, n, base, cost) of every token, with log10 probabilities, and the number of learned tokens."""
    n_train, kinds, once = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    once = max(1, once)
    base = F.log10((F.col("n") + 0.1) / (n_train + 0.1 * (kinds + 1)))

    def listed(words: DataFrame, cost: Column) -> DataFrame:
        return words.select("word", "n", base.alias("base"), (cost / math.log(10)).alias("cost"))

    known, new = vocabulary.where("n > 0"), vocabulary.where("n = 0")
    spelled = _byte_contexts(new, depth)
    learned = _counted_contexts(known, depth).unionByName(spelled.select("gram", F.lit(0).cast("long").alias("n")).distinct())
    trie = _trie_costs(learned.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint(), depth)
    new = new.join(spelled.join(trie, "gram").groupBy("word").agg(F.sum("cost").alias("spelled")), "word")
    # Only new tokens need joins; what known ones cost follows from their own counts.
    new = listed(new, F.col("spelled") + math.log(once / (n_train + once))).checkpoint()
    return listed(known, F.log(F.col("n") / (n_train + once))).unionByName(new), n_train


def _hashes(words: pa.Array) -> np.ndarray:
    """Negative numbers that tell words apart."""
    data, offsets = utf8_bytes(words)
    return hash_runs(BYTE_VALUES[data], offsets[:-1]).view(np.int64) | np.int64(-1 << 63)


def _frequent_words(scored: DataFrame) -> tuple[pa.Table, int]:
    """The most frequent learned words, FREQUENT at most and the most frequent first, and how often each occurs at least."""
    least, words = (1 << 63) - 1, 0
    for n, alike in sorted(scored.where("n > 0").groupBy("n").agg(F.count("*")).collect(), reverse=True):
        words += alike
        if words > FREQUENT:
            break
        least = n
    return scored.where(F.col("n") >= least).select("word", "n", "base", "cost").toArrow().sort_by([("n", "descending")]), least


class _Codes:
    """Numbers from 1 on for frequent words, in their order. Rare words keep their hash, and 0 stands before a text."""

    def __init__(self, words: pa.Array):
        hashes = _hashes(words)
        order = np.argsort(hashes)
        self.hashes, self.codes = np.append(hashes[order], 0), np.append(order + 1, 0).astype(np.int32)

    def keys(self, words: pa.Array) -> np.ndarray:
        hashes = _hashes(words)
        at = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[at] == hashes, self.codes[at], hashes)


def _packed(keys: np.ndarray) -> bytes:
    """Codes with equal bytes side by side, which compress well, then the hashes of rare words."""
    rare = keys < 0
    codes = np.where(rare, RARE, keys).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    body = np.array([len(keys)]).tobytes() + codes.T.tobytes() + keys[rare].tobytes()
    return np.array([len(body)]).tobytes() + pa.compress(body, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The codes, with RARE for each rare word, and the hashes of the rare words."""
    body = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    size = int.from_bytes(body[:8], "little")
    low, middle, high = np.frombuffer(body, np.uint8, 3 * size, 8).reshape(3, size).astype(np.int32)
    return low | middle << 8 | high << 16, np.frombuffer(body[8 + 3 * size :], np.int64)


def _spread(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.astype(np.uint64) + np.uint64(1)) >> np.uint64(8)).astype(np.int64)


def _places(docs: DataFrame, codes: _Codes, bases: np.ndarray, splits: np.ndarray, parts: int) -> DataFrame:
    """Every token with the CONTEXT words before it, packed: one row for each part and piece of the texts.

    All places after one word are in one part. Only a word with more than one
    of ``splits`` has its places dealt to as many parts, by the word before it;
    each of them then gets the counts ``n`` of all its followers. ``sizes`` says
    how many of the places each text of the piece has, doubled, plus one for a
    learned text. One row of each piece has its ``texts``: ids and what follows
    from the frequencies of frequent words. A repeated task must meet the texts
    in the same order, as it does when they are read from files.
    """

    def place(batches):
        for number, batch in enumerate(pieces(batches, "text", 4 << 20)):
            coded, owner = _tokens(batch.column("text"))
            local, known = coded.indices.to_numpy().astype(np.int64), codes.keys(coded.dictionary)
            places = [local]
            for back in range(1, CONTEXT + 1):
                before = np.full(len(local), len(known))  # stands for no word
                before[back:] = np.where(owner[back:] == owner[:-back], local[:-back], len(known))
                places.append(before)
            words = [np.append(known, 0)[place] for place in places]
            split = splits[np.clip(words[1], 0, len(splits) - 1)]
            spread = _spread(np.append(known, 0))
            part = (spread[places[1]] + spread[places[2]] % split) % parts
            order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")  # small numbers sort faster
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            learned = ~batch.column("held").to_numpy(zero_copy_only=False).astype(bool)
            shared = (split > 1) & learned[owner]
            pairs, n = np.unique(words[1][shared] << 32 | local[shared], return_counts=True)
            after, follower = pairs >> 32, known[pairs & 0xFFFFFFFF]
            frequent = np.maximum(words[0], 0)
            counts = [np.bincount(owner, x, batch.num_rows) for x in (np.ones(len(frequent)), frequent > 0, bases[frequent])]
            texts = [*batch.columns[:2], *(pa.array(x, t) for x, t in zip((*(c.astype(np.int64) for c in counts[:2]), counts[2]), (pa.int64(), pa.int64(), pa.float64())))]
            piece = batch.column("source")[0].as_py() << 32 | number
            for i in range(parts):
                mine = order[ends[i] : ends[i + 1]]
                near = (i - _spread(after)) % parts < splits[after]
                listed = i == number % parts
                if len(mine) or near.any() or listed:
                    sizes = 2 * np.bincount(owner[mine], minlength=batch.num_rows) + learned
                    packed = [_packed(x) for x in (np.concatenate([w[mine] for w in words]), np.concatenate([after[near], follower[near]]))]
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (pa.array(sizes.astype(np.int32)), pa.array(n[near]), *texts)]
                    about = pa.StructArray.from_arrays(lists[2:], TEXTS)
                    cells = [pa.array([i], pa.int32()), pa.array([piece]), *(pa.array([x], pa.binary()) for x in packed), *lists[:2]]
                    yield pa.RecordBatch.from_arrays([*cells, about if listed else pa.nulls(1, about.type)], schema.names)

    types = docs.schema["id"].dataType, BooleanType(), LongType(), LongType(), DoubleType()
    schema = StructType([
        StructField("part", IntegerType()), StructField("piece", LongType()), StructField("words", BinaryType()),
        StructField("followers", BinaryType()), StructField("sizes", ArrayType(IntegerType())), StructField("n", ArrayType(LongType())),
        StructField("texts", StructType([StructField(name, ArrayType(t)) for name, t in zip(TEXTS, types)])),
    ])
    docs = docs.select("id", "held", "text", F.spark_partition_id().alias("source"))
    return docs.mapInArrow(place, schema).repartitionById(parts, F.col("part"))


def _followers(context: np.ndarray, word: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place: how often its word follows its context, how often any does, and how many different ones do."""
    pair = context.astype(np.int64) << 32 | word
    order = np.argsort(pair)
    pair = pair[order]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    n = np.add.reduceat(weight[order], starts)
    owner = pair[starts] >> 32
    groups = np.flatnonzero(np.diff(owner, prepend=-1))
    sizes = np.diff(groups, append=len(starts))
    total, kinds = (np.repeat(np.add.reduceat(x, groups), sizes) for x in (n, (n > 0).astype(np.int64)))
    found = np.empty(len(order), np.int64)
    found[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    return n[found], total[found], kinds[found]


def _word_costs(places: DataFrame, own_costs: np.ndarray, splits: np.ndarray) -> DataFrame:
    """Log10 probabilities of the places, given the words before them. A learned text does not count itself.

    Those of frequent words are added up: ``sums`` has one number for each text
    of the piece, and ``word`` is not negative. Each rare word has a row with
    its text, ``at``; as its own log10 probability is not known here, the result
    is log10(seen + 10 ** (cost + own)).
    """

    def followed(words, learned, followers, n_after):
        """What was seen after the contexts of each place, and the weight of the word's own probability."""
        seen, escape, context = np.zeros(len(learned)), np.ones(len(learned)), words[1]
        for back in range(1, CONTEXT + 1):
            if back == 1:
                weight = np.concatenate([learned & (splits[np.minimum(context, len(splits) - 1)] == 1), n_after])
                counts = _followers(np.append(context, followers[0]), np.append(words[0], followers[1]), weight)
            else:
                context = np.unique(context.astype(np.int64) << 32 | words[back], return_inverse=True)[1]
                counts = _followers(context, words[0], learned.astype(np.int64))
            n, total, kinds = (x[: len(learned)] for x in counts)
            kinds = kinds - (learned & (n == 1))
            n, total = n - learned, total - learned
            known = total > 0
            share = np.where(known, 1 / np.maximum(1, total + kinds), 0)
            seen = n * share + np.where(known, kinds * share, 1) * seen
            escape *= np.where(known, kinds * share, 1)
        return seen, escape

    def cost(batches):
        table = pa.Table.from_batches(batches, pa_schema)
        if not table.num_rows:
            return
        coded = {name: [_unpacked(cell.as_py()) for cell in table[name]] for name in ("words", "followers")}
        names = np.unique(np.concatenate([rare for cells in coded.values() for _, rare in cells]))
        for codes, rare in (cell for cells in coded.values() for cell in cells):
            codes[codes == RARE] = RARE + np.searchsorted(names, rare)
        words, followers = (np.concatenate([codes.reshape(height, -1) for codes, _ in coded.pop(name)], axis=1) for name, height in (("words", CONTEXT + 1), ("followers", 2)))
        ends = np.cumsum(pc.list_value_length(table["sizes"]).to_numpy())
        sizes = table["sizes"].combine_chunks().flatten().to_numpy()
        n_after = table["n"].combine_chunks().flatten().to_numpy()
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes >> 1)
        sums = np.zeros(len(sizes))
        pieces_in = table["piece"].to_numpy()
        steps = 1 + len(owner) // STEP_PLACES
        for step in range(steps):
            mine = np.flatnonzero(words[1] % steps == step)
            if not len(mine):
                continue
            near = followers[0] % steps == step
            text, word = owner[mine], words[0, mine]
            seen, escape = followed(words[:, mine], (sizes[text] & 1).astype(bool), followers[:, near], n_after[near])
            own = word < RARE
            sums += np.bincount(text[own], np.log10(seen[own] + escape[own] * 10 ** own_costs[word[own]]), len(sums))
            text, rare = text[~own], names[word[~own] - RARE]
            row = np.searchsorted(ends, text, side="right")
            at = text - np.append(0, ends)[row]
            cells = map(pa.array, (pieces_in[row], rare, at.astype(np.int32), seen[~own], np.log10(escape[~own])))
            yield pa.RecordBatch.from_arrays([*cells, pa.nulls(len(row), pa.list_(pa.float64())), pa.nulls(len(row), table["texts"].type)], schema.names)
        nothing = (pa.nulls(len(ends), t) for t in (pa.int32(), pa.float64(), pa.float64()))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(sums))
        yield pa.RecordBatch.from_arrays([pa.array(pieces_in), pa.array(pieces_in), *nothing, lists, table["texts"].combine_chunks()], schema.names)

    pa_schema = to_arrow_schema(places.schema)
    schema = StructType([
        StructField("piece", LongType()), StructField("word", LongType()), StructField("at", IntegerType()), StructField("seen", DoubleType()),
        StructField("cost", DoubleType()), StructField("sums", ArrayType(DoubleType())), places.schema["texts"],
    ])
    return places.mapInArrow(cost, schema)


def _by_text(costs: DataFrame) -> DataFrame:
    """(id, held_out, n_tokens, n_known, base_score, score): one row per text, from the sums and rare words of each piece."""

    def add(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                texts, sums, rare = (batch.column(name)[i] for name in ("texts", "sums", "rare"))
                ids, held, n_tokens, n_known, base = (texts[name].values for name in TEXTS)
                at, *later = (rare.values.field(name).to_numpy() for name in ("at", "known", "base", "cost"))
                known, rare_base, score = (np.bincount(at, x, len(ids)) for x in later)
                score = score + sums.values.flatten().to_numpy().reshape(-1, len(ids)).sum(axis=0)
                cells = n_known.to_numpy() + known.astype(np.int64), base.to_numpy() + rare_base, score
                yield pa.RecordBatch.from_arrays([ids, held, n_tokens, *map(pa.array, cells)], names)

    names = ["id", *TEXTS[1:], "score"]
    fields = costs.schema["texts"].dataType
    schema = StructType([*(StructField(name, f.dataType.elementType) for name, f in zip(names, fields)), StructField("score", DoubleType())])
    rare = F.when(F.col("at").isNotNull(), F.struct("at", "known", "base", "cost"))
    pieces_of = costs.groupBy("piece").agg(F.first("texts", True).alias("texts"), F.collect_list("sums").alias("sums"), F.collect_list(rare).alias("rare"))
    return pieces_of.mapInArrow(add, schema)


def _rare_words(scored: DataFrame, least: int) -> DataFrame:
    """(word, known, base, own): the hashes of all other words and their log10 probabilities."""

    def coded(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch.column("word"))), *batch.columns[1:]], ["word", "known", "base", "own"])

    rare = scored.where(F.col("n") < least).select("word", (F.col("n") > 0).cast("long"), "base", "cost")
    return rare.mapInArrow(coded, "word long, known long, base double, own double")


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out: Column, depth: int = 4) -> DataFrame:
    """Log10 probability of every text, learning from the rows for which ``held_out`` is not true.

    Returns ``id_col``, held_out, n_tokens, n_known (tokens that occur in a
    learned text), train_tokens, base_score (a smoothed unigram model over
    whole tokens, for comparison) and score. ``depth`` is the longest context
    in bytes inside a new token, at most 6.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be from 0 to 6: a context and its byte are packed into 63 bits")
    held = F.coalesce(held_out, F.lit(False))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), held.alias("held"))
    vocabulary = _counted_tokens(docs).checkpoint()
    scored, n_train = _scored_tokens(vocabulary, depth)
    frequent, least = _frequent_words(scored)
    n, bases, own_costs = (np.append(0, frequent[c].to_numpy()) for c in ("n", "base", "cost"))
    n_places = vocabulary.agg(F.sum("places")).first()[0] or 0
    parts = 1 + n_places // PART_PLACES
    splits = np.clip(1 + 4 * n // PART_PLACES, 1, parts)
    splits = np.append(splits[: np.count_nonzero(splits > 1) + 1], 1)  # the last number is for all less frequent words
    costs = _word_costs(_places(docs, _Codes(frequent["word"].combine_chunks()), bases, splits, parts), own_costs, splits)
    later = F.col("cost") + F.col("own")
    # Apart, since the probability of a long new word is too small for a double.
    cost = F.when(F.col("seen") > 0, F.log10(F.col("seen") + F.pow(F.lit(10.0), later))).otherwise(later)
    costs = costs.join(_rare_words(scored, least), "word", "left").withColumn("cost", cost)
    return _by_text(costs).groupBy("id").agg(
        F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
    ).withColumnRenamed("id", id_col)
