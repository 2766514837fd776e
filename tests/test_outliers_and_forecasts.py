"""Station outliers and forecast errors against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from dataclasses import replace
from statistics import median

import pytest

from aqpanel.config import MEASURES
from aqpanel.plans import catalog


def test_naive_errors_equal_plain_differences(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = {(r.split, r.station_id): r for r in catalog.forecast_evaluation(spark, tables).collect()}
    targets = {(r.file_name, r.line_no): r.VN_AQI_lead_1 for r in catalog.forecast_targets(spark, tables).collect()}
    split = {(r.file_name, r.line_no): (r.split, r.station_id) for r in catalog.temporal_split(spark, tables).collect()}
    own = catalog._coerced(spark, tables, ("VN_AQI",)).collect()
    errors = defaultdict(list)
    for r in own:
        key = (r.file_name, r.line_no)
        if key in split and r.VN_AQI is not None and targets[key] is not None:
            for group in (split[key], (split[key][0], None)):
                errors[group].append(r.VN_AQI - targets[key])
    assert set(got) == set(errors)
    for group, e in errors.items():
        r = got[group]
        assert r.n == len(e) and r.naive_mae == pytest.approx(sum(map(abs, e)) / len(e))
        assert r.naive_rmse == pytest.approx(math.sqrt(sum(x * x for x in e) / len(e)))
        assert r.skill is None if r.naive_rmse == 0 else r.skill == pytest.approx(1 - r.model_rmse / r.naive_rmse)
    assert got["train", None].skill > 0  # a least-squares fit can't lose to the naive forecast on its own rows
