"""Exact duplicates by content sort: equal texts become neighbours and are compared in full.

Texts lose their white space and are put in order by Spark: sampled splitters
cut the order into ranges, and each range is sorted on disk where it has to be.
Equal texts then follow one another, so each text is compared with the one
before it only. The order goes on with the rank and id of equal texts, so that
a group of any size may run over several ranges; the two ends of every range
tell which runs belong together.

Defined results: null and empty texts are equal to each other and to texts of
white space; rows without an id come last among equals; rows that repeat an id
each count, and exactly one row of a group stays; an empty table gives none.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD = 32  # characters of a text that the splitters hold, followed by a hash of all of it


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str, prefer: Column | None = None) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Of equal texts the row with the smallest ``prefer`` stays, then that of the
    smallest id. The digest is that of the text without white space, in UTF-8.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.lit(0) if prefer is None else prefer).alias("place"), F.translate(text, WHITE_SPACE, "").alias("content"))
    rows = rows.select("*", F.substring("content", 1, HEAD).alias("head"), F.xxhash64("content").alias("hash"))
    among_equals = [F.col("place"), F.col("id").asc_nulls_last()]
    ordered = rows.repartitionByRange("head", "hash", *among_equals).sortWithinPartitions("head", "hash", "content", *among_equals)

    row_id = StructField("id", rows.schema["id"].dataType)
    run = [StructField("keep_id", row_id.dataType), StructField("group_size", LongType()), StructField("leads", BooleanType())]
    end = [StructField("part", IntegerType()), StructField("end", IntegerType())]
    schema = StructType([row_id, *run, StructField("text_sha256", StringType()), *end])
    found = ordered.select("id", "content").mapInArrow(_runs, schema).checkpoint()

    # Runs at the ends of neighbouring ranges: two rows for each range, whatever its size.
    ends = found.where("leads and end is not null").orderBy("part", "end").collect()
    joined = []
    for _, chain in groupby(ends, key=lambda r: r.text_sha256):
        chain = list(chain)
        size = sum(r.group_size for r in chain)
        joined += [(r.part, r.end, chain[0].keep_id, size, r is chain[0]) for r in chain if len(chain) > 1]
    joined = docs.sparkSession.createDataFrame(joined, StructType([*end, *run]))
    runs = F.struct(*(F.col(f.name) for f in run))
    both = found.select("id", runs.alias("own"), "text_sha256", "part", "end").join(
        F.broadcast(joined.select("part", "end", runs.alias("whole"))), ["part", "end"], "left"
    )
    run = F.coalesce("whole", "own")
    kept = F.col("own.leads") & run["leads"]
    return both.select("id", run["keep_id"].alias("keep_id"), run["group_size"].alias("group_size"), kept.alias("kept"), "text_sha256")


def _runs(batches):
    """Runs of equal neighbours in one sorted range: the first row of each leads it.

    Of the run that a batch ends with, only ids are held until it is complete.
    ``end`` is 0 for the range's first run, 1 for its last and null between.
    """
    part = TaskContext.get().partitionId()
    held, last, digest, first = [], None, None, True

    def rows(ids, starts, digests, end):
        sizes = np.diff(np.append(starts, len(ids)))
        owner, leads = np.repeat(np.arange(len(starts)), sizes), np.zeros(len(ids), bool)
        leads[starts] = True
        columns = [ids, ids.take(pa.array(starts)).take(pa.array(owner)), pa.array(sizes[owner]), pa.array(leads)]
        columns += [pa.array(digests, pa.string()).take(pa.array(owner)), pa.array(np.full(len(ids), part, np.int32))]
        ends = np.full(len(ids), -1 if end is None else end, np.int32)
        return pa.RecordBatch.from_arrays([*columns, pa.array(ends, mask=ends < 0)], ["id", "keep_id", "group_size", "leads", "text_sha256", "part", "end"])

    def complete(end):
        return rows(pa.concat_arrays(held), np.array([0]), [digest], end)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, content = batch.column("id"), batch.column("content")
        changed = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate(([content[0].as_py() != last], changed)))
        last = content[-1].as_py()
        if not len(starts):
            held.append(ids)
            continue
        if held:
            held.append(ids[: starts[0]])
            yield complete(0 if first else None)
            first = False
        digests = [hashlib.sha256(content[int(i)].as_buffer()).hexdigest() for i in starts]
        whole = starts[:-1]
        if len(whole) and first:
            yield rows(ids[whole[0] : starts[1]], np.array([0]), digests[:1], 0)
            whole, digests, first = whole[1:], digests[1:], False
        if len(whole):
            yield rows(ids[whole[0] : starts[-1]], whole - whole[0], digests[:-1], None)
        held, digest = [ids[starts[-1] :]], digests[-1]
    if held:
        yield complete(0 if first else 1)
