"""Peer benchmarks against a brute-force version; approximate quartiles within their rank error."""

import random

import numpy as np
import pandas as pd
import pytest

from costlens.operators import benchmarks
from costlens.operators.benchmarks import peer_statistics
from costlens.operators.quantiles import quantiles


def made_up_kpis(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        state = rnd.choice(["01", "05", "10", "44"])
        htype = rnd.choice(["Short Term Acute Care", "Critical Access", "Psychiatric"])
        for kpi in ["a", "b"]:
            value = None if rnd.random() < 0.1 else round(rnd.gauss(10, 5), 3)
            rows.append((f"{i:06d}", 2020 + i % 2, kpi, value, state, htype))
    rows.append(("999999", 2022, "a", 1.0, "12", "Other"))
    return rows, spark.createDataFrame(rows, "provider_ccn string, fiscal_year int, kpi_name string, "
                                             "value double, state_code string, hospital_type string")


def brute(rows):
    df = pd.DataFrame(rows, columns=["ccn", "fy", "kpi", "v", "state", "type"]).dropna(subset=["v"])
    out = {}
    levels = {"National": [], "State": ["state"], "Hospital_Type": ["type"], "State_Hospital_Type": ["state", "type"]}
    for level, cols in levels.items():
        for key, g in df.groupby(["kpi", "fy"] + cols):
            v = g["v"].to_numpy()
            full = dict(zip(["kpi", "fy"] + cols, key))
            k = (full["kpi"], full["fy"], level, full.get("state"), full.get("type"))
            out[k] = (len(v), *np.quantile(v, [0.25, 0.5, 0.75]), v.mean())
    return out


@pytest.mark.parametrize("one_task", [1_000_000, 0], ids=["in one task", "distributed"])
def test_exact_benchmarks_match_brute_force(spark, monkeypatch, one_task):
    monkeypatch.setattr(benchmarks, "ONE_TASK", one_task)
    rows, df = made_up_kpis(spark)
    got = {(r.kpi_name, r.fiscal_year, r.benchmark_level, r.state_code, r.hospital_type):
           (r.provider_count, r.p25, r.median, r.p75, r.mean) for r in peer_statistics(df).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0]
        assert np.allclose(got[k][1:], v[1:])


def test_min_peers_drops_small_groups(spark):
    _, df = made_up_kpis(spark)
    small = peer_statistics(df, min_peers=3).filter("provider_count < 3").count()
    assert small == 0


def test_approximate_quartiles_within_rank_error(spark):
    rows, df = made_up_kpis(spark, n=3000)
    values = pd.DataFrame(rows, columns=["ccn", "fy", "kpi", "v", "state", "type"]).dropna(subset=["v"])
    got = peer_statistics(df, approximate=True, accuracy=1000).filter("benchmark_level = 'National'").collect()
    for r in got:
        v = values[(values.kpi == r.kpi_name) & (values.fy == r.fiscal_year)]["v"].to_numpy()
        for q, est in [(0.25, r.p25), (0.5, r.median), (0.75, r.p75)]:
            assert est in set(v)
            assert abs((v <= est).mean() - q) <= 0.01 + 1 / len(v)


def test_quantiles_of_ties_single_rows_and_skew(spark):
    rnd = random.Random(5)
    groups = {"ties": [1.0] * 3000 + [2.0] * 10, "one": [7.5], "two": [-3.0, 9.0], "narrow": [1 + i * 1e-12 for i in range(999)],
              "wide": [rnd.choice([-1, 1]) * 10 ** rnd.uniform(-300, 300) for _ in range(2000)], "few": [rnd.choice([0.0, -0.0, 5.0]) for _ in range(500)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None)], "g string, value double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    found = {r.g: r["quantiles"] for r in quantiles(rows, ["g"], shares=shares).collect()}
    assert found.keys() == groups.keys()
    for group, values in groups.items():
        assert np.allclose(found[group], np.quantile(values, shares), rtol=1e-12), group
