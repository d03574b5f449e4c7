"""Jobs without a SQL statement of their result, checked against brute-force computations."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from featureline.plans import jobs
from featureline.plans import reference_sql as sql


def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("passengers", "scoring_requests", "outcomes"):
        con.execute(f"CREATE VIEW {name}_table AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def _newton(cells: list[tuple]) -> np.ndarray:
    x = np.array([[1.0, *c[:3]] for c in cells])
    y = np.array([c[3] for c in cells], dtype=float)
    w = np.array([c[4] for c in cells], dtype=float)
    b = np.zeros(4)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x, x.T @ (w * (y - p)))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


def _estimates(df) -> np.ndarray:
    got = {r.term: r.estimate for r in df.collect()}
    return np.array([got["intercept"], got["Age_replace_missings_discretized"], got["Fare_discretized"], got["Sex_indexed"]])


def test_current_manifest_fit(spark, sf001):
    con = _connect(sf001)
    current = sql.CURRENT_MANIFEST_UPSERT.replace("FROM passengers)", "FROM passengers_table)")
    con.execute(f"CREATE VIEW passengers AS {current}")
    expected = _newton(con.execute(sql.FEATURE_LABEL_COUNTS).fetchall())
    got = _estimates(jobs.train_on_current_manifest(spark, sf001))
    assert np.max(np.abs(got - expected) / np.abs(expected)) < 1e-3


def test_fit_with_reported_outcomes(spark, sf001):
    con = _connect(sf001)
    con.execute(
        """
        CREATE VIEW passengers AS
        SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
        FROM passengers_table
        UNION ALL
        SELECT r.PassengerId, o.Survived, r.Pclass, r.Name, r.Sex, r.Age, r.SibSp, r.Parch, r.Ticket, r.Fare,
               r.Cabin, r.Embarked
        FROM (SELECT DISTINCT * EXCLUDE (requested_at) FROM scoring_requests_table) r
        JOIN (SELECT PassengerId, arg_max(Survived, reported_at) AS Survived FROM outcomes_table GROUP BY 1) o
          USING (PassengerId)
        WHERE o.Survived IN (0, 1)
        """
    )
    expected = _newton(con.execute(sql.FEATURE_LABEL_COUNTS).fetchall())
    got = _estimates(jobs.retrain_with_outcomes(spark, sf001))
    assert np.max(np.abs(got - expected) / np.abs(expected)) < 1e-3


def test_distinct_ticket_estimate(spark, sf001):
    exact = _connect(sf001).execute("SELECT count(DISTINCT Ticket), count(*) FROM passengers_table").fetchone()
    r = jobs.approx_ticket_cardinality(spark, sf001).collect()[0]
    assert abs(r.distinct_tickets - exact[0]) <= 0.05 * exact[0]
    assert r.rows == exact[1]


def test_age_quantiles_are_stored_values_of_the_right_rank(spark, sf001):
    con = _connect(sf001)
    ages = {}
    for split, age in con.execute(
        f"SELECT {sql.SPLIT_OF_PASSENGER} AS split, Age FROM passengers_table WHERE Age IS NOT NULL AND NOT isnan(Age)"
    ).fetchall():
        ages.setdefault(split, []).append(age)
    for r in jobs.approx_age_quantiles(spark, sf001).collect():
        values = sorted(ages[r.split])
        n = len(values)
        assert r.age in values
        lo = sum(v < r.age for v in values)
        hi = sum(v <= r.age for v in values)
        # Some rank held by this value lies within 0.01 n of q n.
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n, (r, lo, hi, n)


@pytest.mark.parametrize("bands", [10])
def test_calibration_rows_match_scored_rows(spark, sf001, bands):
    out = jobs.holdout_calibration(spark, sf001, bands).collect()
    assert sum(r.rows for r in out) == jobs.score_holdout(spark, sf001).where("probability IS NOT NULL").count()
