"""The price index against a plain least-squares fit with one column per month and district."""

import re

import numpy as np
import pytest

from quayside.operators.price_index import price_index
from quayside.plans import deals as deal_plans

SCHEMA = "year_month string, reg_cd string, space float, price float, built_year string, floor string"


def _fitted(rows):
    rows = [r for r in rows if re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", r.year_month) and re.fullmatch("[0-9]{4}", r.built_year)
            and re.fullmatch("[+-]?[0-9]{1,3}", r.floor) and r.space > 0 and r.price > 0]
    months, districts = (sorted({r[name] for r in rows}) for name in ("year_month", "reg_cd"))
    design = np.zeros((len(rows), len(months) + len(districts) + 3))
    for line, r in zip(design, rows):
        line[months.index(r.year_month)] = line[len(months) + districts.index(r.reg_cd)] = 1
        line[-3:] = np.log(r.space), int(r.year_month[:4]) - int(r.built_year), int(r.floor)
    fit = np.linalg.lstsq(design, np.log([r.price for r in rows]), rcond=None)[0]
    return {m: (sum(r.year_month == m for r in rows), 100 * np.exp(fit[k] - fit[0])) for k, m in enumerate(months)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_fit(spark, data_root, folder):
    got = {r.year_month: (r.deals, r.price_index) for r in deal_plans.price_index(spark, f"{data_root}/{folder}").collect()}
    want = _fitted(deal_plans.valid_deals(spark, f"{data_root}/{folder}").collect())
    assert got.keys() == want.keys() and len(got) > 5
    for month, (deals, index) in want.items():
        assert got[month] == (deals, pytest.approx(index, rel=1e-8))


def test_months_that_no_district_links_have_no_index(spark):
    rng = np.random.default_rng(3)
    rows = [(month, district, float(rng.uniform(40, 140)), float(rng.uniform(1e4, 9e4)), str(rng.integers(1980, 2020)), str(rng.integers(1, 30)))
            for month, district in [("202501", "a"), ("202502", "a"), ("202503", "b"), ("202504", "b")] for _ in range(9)]
    rows += [("202513", "a", 50.0, 1e4, "2000", "3"), ("202501", "a", 0.0, 1e4, "2000", "3"), ("202501", "a", 50.0, 1e4, "2000", "")]
    got = {r.year_month: (r.deals, r.price_index) for r in price_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {m: (n, x is None) for m, (n, x) in got.items()} == {"202501": (9, False), "202502": (9, False), "202503": (9, True), "202504": (9, True)}
    assert got["202501"][1] == 100
    assert price_index(spark.createDataFrame([], SCHEMA)).collect() == []
