"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import made_up_words


def test_stages_judge_documents_without_own_ids_by_their_text(spark, scratch):
    a, b, c, passage = (" ".join(made_up_words(seed, 60)) for seed in range(4))
    leak = f"{b} {passage} {c}"
    rows = [(None, a), (None, a), (None, b), (None, leak), (1, c), (1, c), (1, leak + " end"), (2, c), (3, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    listed = lambda found: sorted((r["doc_id"] or 0, r["text"]) for r in found.collect())
    kept = corpus_pipeline.keep_first_copies(spark, docs.where("text not like '% end'"), scratch)
    assert listed(kept) == sorted([(0, a), (3, b), (0, leak), (1, c)])
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert listed(clean) == sorted((i or 0, t) for i, t in rows if passage not in t)


def test_columns_of_any_name_and_type_pass_every_stage(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({
        "row_key": F.lit("own"), "cuts": F.lit("own"), "document": F.lit("own"), "score": F.lit("own"), "a.b": F.lit("own"), "tags": F.create_map(F.lit("k"), F.col("doc_id"))
    })
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small_dir).where("tags['k'] = doc_id and row_key = 'own' and cuts = 'own' and document = 'own' and score = 'own' and `a.b` = 'own'")
        assert kept.count() > 100 and kept.columns[: len(docs.columns)] == docs.columns, name
