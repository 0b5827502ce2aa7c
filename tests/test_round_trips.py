"""Jobs without reference SQL, checked by round trips and brute force."""

import json
import math

from quayside.plans import hosts, tags


def test_profile_json_round_trip(spark, small_dir):
    profile = {(r.tick, r.host): r.asDict() for r in hosts.host_profile(spark, small_dir).collect()}
    lines = hosts.profile_json(hosts.host_profile(spark, small_dir)).collect()
    assert len(lines) == len(profile) > 0
    order = ["tick", "host", "count", "max", "min", "avg", "std", "range",
             "pa25", "pa50", "pa75", "p25", "p50", "p75"]
    for row in lines:
        obj = json.loads(row.value)
        want = profile[(row.tick, row.host)]
        assert list(obj) == [k for k in order if want[k] is not None]
        assert obj["tick"] == row.tick.strftime("%Y-%m-%dT%H:%M:%SZ")
        for key in order[2:]:
            if want[key] is None:
                assert key not in obj
            elif isinstance(want[key], float):
                assert math.isclose(obj[key], want[key], rel_tol=1e-12)
            else:
                assert obj[key] == want[key]


def _kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int" if -(2**63) <= value < 2**63 else "num"
    if isinstance(value, float):
        return "num"
    return "other"


def test_infer_schema_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    texts = [r.json_text for r in spark.read.parquet(f"{folder}/tag_lines.parquet").collect()]
    kinds = {}
    for text in texts:
        try:
            obj = json.loads(text, object_pairs_hook=_no_duplicates)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for key, value in obj.items():
            kinds.setdefault(key, set()).add(_kind(value))
    want = []
    for key in sorted(kinds, key=lambda k: k.encode()):
        found = kinds[key] - {"null"}
        if not found or "other" in found:
            kind = "string"
        elif found == {"int"}:
            kind = "bigint"
        elif found <= {"int", "num"}:
            kind = "double"
        elif found == {"bool"}:
            kind = "boolean"
        else:
            kind = "string"
        want.append((key, kind))
    got = [(r.field_name, r.field_type) for r in tags.infer_tag_schema(spark, folder).orderBy("ordinal").collect()]
    assert got == want


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def test_batch_jobs_write_results_and_quarantine(spark, small_dir, scratch):
    from quayside.plans import deals as deal_plans

    profile = hosts.run_host_profile(spark, small_dir, f"{scratch}/profile", f"{scratch}/bad-hosts")
    assert profile.count() == hosts.host_profile(spark, small_dir).count()
    bad = spark.read.parquet(f"{scratch}/bad-hosts").count()
    assert bad == hosts.quarantine_metrics(spark, small_dir).count() + hosts.quarantine_triggers(spark, small_dir).count()
    summary = deal_plans.run_sales_by_band(
        spark, small_dir, f"{scratch}/sales", f"{scratch}/bad-deals", f"{scratch}/counts"
    )
    assert summary.count() == deal_plans.sales_by_band(spark, small_dir).count()
    counts = spark.read.parquet(f"{scratch}/counts")
    assert counts.agg({"records": "sum"}).first()[0] == deal_plans.classified_deals(spark, small_dir).count()


def test_results_do_not_depend_on_session_zone(spark, small_dir):
    from quayside.plans import sockets

    def snapshot():
        stamps = sorted((r.stamp, r.day) for r in sockets.stamp_lines(spark, small_dir).collect())
        ticks = sorted(json.loads(r.value)["tick"] for r in hosts.profile_json(hosts.host_profile(spark, small_dir)).collect())
        return stamps, ticks

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_capped_tokens_are_rows_of_the_full_explosion(spark, small_dir):
    capped = [tuple(r) for r in tags.tags_capped(spark, small_dir).collect()]
    full = {(r.line_id, r.pos): tuple(r) for r in tags.tags_drop_source(spark, small_dir).collect()}
    assert len(capped) == min(50, len(full))
    assert len({(r[0], r[1]) for r in capped}) == len(capped)
    assert all(full[(r[0], r[1])] == r for r in capped)
