"""Regression by formula against least squares on dummy columns."""

import numpy as np
import pandas as pd
import pytest

from ridgeline.plans import retail


def by_hand(rows: pd.DataFrame, outcome: str, columns: list[str]) -> dict[str, tuple[float, float]]:
    rows = rows.dropna(subset=[outcome, *columns])
    x = {"intercept": np.ones(len(rows))}
    for c in columns:
        if pd.api.types.is_numeric_dtype(rows[c]):
            x[c] = rows[c].to_numpy(float)
        else:
            x |= {f"{c}[T.{v}]": (rows[c] == v).to_numpy(float) for v in sorted(set(rows[c]), key=str.encode)[1:]}
    m, y = np.column_stack(list(x.values())), rows[outcome].to_numpy(float)
    inverse = np.linalg.inv(m.T @ m)
    b = inverse @ m.T @ y
    sigma = ((y - m @ b) ** 2).sum() / (len(y) - len(b))
    return {name: (b[i], np.sqrt(sigma * inverse[i, i])) for i, name in enumerate(x)}


@pytest.mark.parametrize("columns", [["sales", "discount", "sub_category"], ["city", "quantity"], ["quantity"]])
def test_formula_equals_dummy_columns(spark, data_dir, columns):
    rows = pd.read_parquet(f"{data_dir}/store_orders.parquet").drop_duplicates("row_id")
    want = by_hand(rows, "profit", columns)
    found = retail.profit_formula_regression(spark, data_dir, f"profit ~ {' + '.join(columns[::-1])}").collect()
    assert {r.term for r in found} == set(want)
    for r in found:
        assert (r.coefficient, r.std_error) == pytest.approx(want[r.term], rel=1e-6, abs=1e-9)
        assert r.ci_low < r.coefficient < r.ci_high and 0 <= r.p_value <= 1


def test_formula_with_odd_values(spark, tmp_path):
    kinds = ["b_x41", "é ~ +", "\U0001F600", "�", "a"]
    rows = pd.DataFrame({"row_id": range(60), "profit": [float(i % 7) for i in range(60)], "kind": [kinds[i % 5] for i in range(60)], "same": "one"})
    rows.loc[3, "kind"] = None
    rows.to_parquet(f"{tmp_path}/store_orders.parquet")
    found = {r.term: r.coefficient for r in retail.profit_formula_regression(spark, str(tmp_path), "profit ~ kind + same").collect()}
    want = by_hand(rows, "profit", ["kind"])
    assert found == pytest.approx({t: b for t, (b, _) in want.items()})
