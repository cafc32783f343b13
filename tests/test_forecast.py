"""Section forecast against a brute-force least-squares fit."""

from __future__ import annotations

import numpy as np

from workforce.operators.forecast import section_rate_forecast


def test_forecast_matches_numpy_least_squares(spark):
    rows = []
    rng = np.random.default_rng(3)
    months = [f"{2023 + (i // 12)}-{i % 12 + 1:02d}" for i in range(18)]  # 2023-01 .. 2024-06
    for i, ym in enumerate(months):
        rows.append(("Solda", ym, 1.0, 1.0, 5.0 + 0.25 * i + rng.normal(0, 0.1)))
        if i >= 15:
            rows.append(("Pintura", ym, 1.0, 1.0, 3.0))  # flat, three recent months only
    rows.append(("Antiga", "2021-05", 1.0, 1.0, 9.0))  # no recent lines: its last level goes on
    rows.append(("Solda", "2042-06", 0.01, 0.01, 100.0))  # a mistyped year
    monthly = spark.createDataFrame(rows, "section string, year_month string, absent_hours double, base_hours double, absence_pct double")
    out = {(r.section, r.year_month): r for r in section_rate_forecast(monthly, window=12, horizon=3).collect()}
    assert set(out) == {(s, m) for s in ("Solda", "Pintura", "Antiga") for m in ("2024-07", "2024-08", "2024-09")}

    solda = [r[4] for r in rows if r[0] == "Solda" and r[1] < "2025"]
    x = np.arange(6, 18, dtype=float) - 17  # the trailing twelve months, latest month at 0
    y = np.array(solda[6:18])
    slope, intercept = np.polyfit(x, y, 1)
    for h, ym in enumerate(("2024-07", "2024-08", "2024-09"), start=1):
        assert abs(out[("Solda", ym)].forecast_pct - (intercept + slope * h)) < 1e-9
        assert abs(out[("Pintura", ym)].forecast_pct - 3.0) < 1e-12
        assert abs(out[("Antiga", ym)].forecast_pct - 9.0) < 1e-12
    assert out[("Solda", "2024-07")].months_fitted == 12 and out[("Pintura", "2024-07")].months_fitted == 3
