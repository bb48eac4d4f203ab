"""Every panel of the dashboard against figures computed from its rows by pandas."""

import pytest

from pricelake.plans import exploration


def test_panels(spark, sf0001):
    rows = exploration.slice_prices(spark, sf0001).toPandas()
    rows["price_month"] = rows["price_month"].astype(str)
    prices = rows["price_value"]
    out = exploration.dashboard_exploration(spark, sf0001).toPandas()
    panels = dict(list(out.groupby("panel")))

    def figures(panel, code=None):
        own = panels[panel]
        own = own[own["commodity_code"].isna() if code is None else own["commodity_code"] == code]
        return dict(zip(own["item"], own["value"]))

    month = rows["price_month"].str[:7]
    assert figures("metrics") == {"row_count": len(rows), "first_month": float(month.min().replace("-", "")),
                                  "last_month": float(month.max().replace("-", ""))}
    assert figures("stats") == pytest.approx({"count": len(rows), "mean": prices.mean(), "median": prices.median(),
                                              "std": prices.std(), "min": prices.min(), "max": prices.max()})
    beyond = 0
    for code, own in rows.groupby("commodity_code"):
        own_prices = own["price_value"]
        assert figures("series", code) == pytest.approx(own_prices.groupby(month[own.index]).mean().to_dict())
        assert figures("mean_price", code)["mean_price"] == pytest.approx(own_prices.mean())
        assert figures("stats", code)["median"] == pytest.approx(own_prices.median())
        q1, q3 = own_prices.quantile(0.25), own_prices.quantile(0.75)
        box = figures("box", code)
        assert (box["q1"], box["q3"]) == pytest.approx((q1, q3))
        outside = (own_prices < q1 - 1.5 * (q3 - q1)) | (own_prices > q3 + 1.5 * (q3 - q1))
        assert box["n_beyond"] == outside.sum()
        beyond += outside.sum() if q3 > q1 else 0
    assert sorted(panels["scatter"]["value"]) == sorted(prices)
    histogram = panels["histogram"]
    assert histogram[histogram["item"] == "count"]["value"].sum() == len(rows)
    assert len(panels["outlier"]) == min(beyond, 200)
    totals = panels["outliers"]
    assert set(totals[totals["item"] == "total_flagged"]["value"]) == {beyond}
