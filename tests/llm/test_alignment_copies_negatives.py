"""Token alignment, exact duplicates and hard negatives against brute force on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import hard_negatives, queries, token_alignment
from quayside.llm.exact_copies import exact_duplicates
from tests.llm.test_operators import made_up_words

ODD = [
    None, "", " ", "  ", "x", "trail ", " lead", "a \n\n  b\t\tc  ", "<|endoftext|> <s> <unk>", "w" * 5000, "\n" * 300 + "x", "\x00 \x0b x", "漢字 é é",
    "has ▁ sign", "a\xa0 b   c　 d", "it's  he'll' s", "a\r\n b", "\x7f \x85 q", "x", "a b",
]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        first_bytes = {i: token for token, i in token_alignment.byte_level_tokens(file.read()).items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    return (lambda t: first.encode(" " + t, add_special_tokens=False).ids, first_bytes.__getitem__), (second.encode, piece)


def spans(ids, token_bytes):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(token_bytes(i)), i))
        at = out[-1][1]
    return out


def brute_alignment(texts, tokenizers):
    """Whole texts encoded at once by the reference libraries, every pair of tokens compared."""
    rows, counts = [], Counter()
    for text in texts:
        ids = [encode(text) if text else [] for encode, _ in tokenizers]
        if any(b"".join(map(of, own)) != (" " + (text or "")).encode() for own, (_, of) in zip(ids, tokenizers)):
            rows.append(None)
            continue
        a, b = (spans(own, of) for own, (_, of) in zip(ids, tokenizers))
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        group = lambda tokens, start, end: ",".join(str(i) for _, e, i in tokens if start < e <= end)
        groups = [f"{group(a, s, e)}|{group(b, s, e)}" for s, e in zip([0, *ends], ends)]
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    empty = (0, 0, 0, 0, 0, 0, "")
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest()
    return [
        r and (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), digest(r[2])) or empty for r in rows
    ]


def test_alignment_of_odd_texts_equals_brute_force(spark, scratch, tokenizers):
    texts = ODD + [" ".join(made_up_words(i, 60)) for i in range(10)]
    spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, links string").write.parquet(f"{scratch}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in queries.token_alignments(spark, scratch).collect()}
    assert got == dict(enumerate(brute_alignment(texts, tokenizers)))


def test_link_counts_do_not_depend_on_broadcasting(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two two"), (1, "one two two"), (None, "tea")], "doc_id long, text string")
    rated = lambda: sorted(map(str, token_alignment.rate_links(token_alignment.align_tokens(docs, "text", [F.col("doc_id").alias("row")])).collect()))
    once = rated()
    monkeypatch.setattr(token_alignment, "SMALL_TABLE", 0)
    assert rated() == once and len(once) == 3


def test_equal_texts_across_many_sorted_ranges(spark):
    rows = [(i, "x  y" if i % 3 == 1 else "xy" if i % 3 else f"t{i // 6}") for i in range(3000)] + list(enumerate([None, "", " \n", "é", "é"], 5000))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("content", F.lit("clash")).repartition(7)
    groups = {}
    for i, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_duplicates(docs, "doc_id", "text", -F.length(F.coalesce("text", F.lit("")))).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(rows)


def test_one_row_stays_where_ids_are_missing_or_repeated(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (2, "b"), (2, "b"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(docs, "doc_id", "text").collect()
    assert sorted((r.group_size, r.kept, r.keep_id) for r in found if r.kept or r.group_size == 3) == [
        (2, True, None), (3, False, 2), (3, False, 2), (3, True, 2)
    ]
    assert exact_duplicates(docs.limit(0), "doc_id", "text").collect() == []


def brute_negatives(rows, every):
    sound = [(i, np.floor(np.array(v, float) * 256).astype(int), l) for i, v, l in rows if v and l is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for i, anchor, label in sound:
        if i % every:
            continue
        ranked = sorted((-int(v @ anchor), j, l) for j, v, l in sound if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score]
            out |= {(i, positive, k, r[1], -score, -r[0]) for k, r in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("block, leaf", [(1 << 20, 256), (200, 4)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.3, 1) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(40)]  # equal vectors: ties
    rows += [(400, None, 1), (401, [1.0, None] * 3, 1), (402, [float("nan")] * 6, 1), (403, [0.0] * 6, 1), (404, rows[1][1], None), (405, [float("inf")] * 6, 0)]
    table = spark.createDataFrame(rows, "id long, vector array<double>, label int").withColumn("row", F.lit("clash")).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, "id", "vector", "label", F.col("id") % 20 == 0)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == brute_negatives(rows, 20) and len(got) == len(set(got)) > 100
    assert hard_negatives.mine_hard_negatives(table.limit(0), "id", "vector", "label", F.col("id") % 20 == 0).collect() == []
