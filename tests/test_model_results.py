"""Model jobs against a separate calculation in pandas and numpy."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from featureline.plans import comparisons, jobs, stored_model
from featureline.sources import tables
from featureline.spec import MANIFEST, MANIFEST_COLUMNS

TERMS = ["intercept", *MANIFEST.features]


def _valid(p):
    return p[p.Survived.isin([0, 1]) & p.Sex.notna() & p.Fare.notna() & ~p.nan_age].copy()


def _design(p, sexes, mean):
    age = p.Age.where(p.Age.notna() & (p.Age != 26), mean)
    bands = [np.searchsorted(edges, v, side="right") for edges, v in ((MANIFEST.age_edges, age), (MANIFEST.fare_edges, p.Fare))]
    return np.column_stack([np.ones(len(p)), *bands, p.Sex.map(sexes)]).astype(float)


def _solve(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return b


def _auc(y, p):
    ranks = pd.Series(p).rank().to_numpy()
    pos = y == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def _read(df):
    """To pandas, telling a NaN age from a missing one."""
    return df.selectExpr("*", "coalesce(isnan(Age), false) as nan_age").toPandas()


class Model:
    def __init__(self, rows):
        rows = _valid(rows)
        counts = rows.Sex.value_counts()
        self.sexes = {s: i for i, s in enumerate(sorted(counts.index, key=lambda s: (-counts[s], s)))}
        train = rows.PassengerId.map(lambda k: int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) % 10000 < 7000)
        self.train, self.test = rows[train], rows[~train]
        self.mean, self.test_mean = (r.Age[r.Age != 26].mean() for r in (self.train, self.test))
        self.x, self.y = _design(self.train, self.sexes, self.mean), self.train.Survived.to_numpy(float)
        self.b = _solve(self.x, self.y)

    def score(self, rows, mean):
        return 1 / (1 + np.exp(-_design(rows, self.sexes, mean) @ self.b))


@pytest.fixture(scope="module")
def model(spark, sf001):
    return Model(_read(tables.passengers(spark, sf001)))


def _check_report(row, y, p):
    assert (row.tn, row.fp, row.fn, row.tp) == tuple(int(((y == a) & ((p > 0.5) == b)).sum()) for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)))
    assert row.roc_auc == pytest.approx(_auc(y, p), abs=1e-9)


def test_fit_summary(spark, sf001, model):
    row = jobs.logistic_fit_summary(spark, sf001).first()
    p = model.score(model.train, model.mean)
    assert (row.train_rows, row.positives) == (len(model.y), model.y.sum())
    assert row.log_loss == pytest.approx(-np.log(np.where(model.y == 1, p, 1 - p)).mean(), rel=1e-8)


def test_holdout_evaluation(spark, sf001, model):
    p = model.score(model.test, model.test_mean)
    _check_report(jobs.holdout_evaluation_run(spark, sf001).first(), model.test.Survived.to_numpy(), p)
    binned = jobs.approx_holdout_auc(spark, sf001).first()
    assert binned.rows == len(p) and binned.roc_auc == pytest.approx(_auc(model.test.Survived.to_numpy(), p), abs=0.005)


def test_request_scores_and_their_evaluation(spark, sf001, model):
    requests = _read(tables.scoring_requests(spark, sf001)).drop_duplicates("request_id")
    usable = requests.Sex.isin(list(model.sexes)) & requests.Fare.notna() & ~requests.nan_age
    want = pd.Series(np.nan, requests.request_id)
    want[usable.to_numpy()] = model.score(requests[usable], model.mean)
    got = jobs.score_requests_batch(spark, sf001).toPandas().set_index("request_id").probability
    np.testing.assert_allclose(got.reindex(want.index), want, rtol=1e-5)

    reports = tables.outcomes(spark, sf001).toPandas().sort_values("reported_at").groupby("PassengerId").tail(1)
    known = requests.assign(p=want.to_numpy()).merge(reports[["PassengerId", "Survived"]], on="PassengerId")
    known = known[known.p.notna() & known.Survived.notna()]
    _check_report(jobs.evaluate_on_outcomes(spark, sf001).first(), known.Survived.to_numpy(), known.p.to_numpy())


def test_errors_allow_for_tickets(spark, sf001, model):
    p = model.score(model.train, model.mean)
    scores = pd.DataFrame((model.y - p)[:, None] * model.x)
    alone = pd.Series([f"row {i}" for i in range(len(p))])
    ticket = model.train.Ticket.reset_index(drop=True)
    s = scores.groupby([ticket.fillna(""), alone.where(ticket.isna(), "")]).sum().to_numpy()
    inverse = np.linalg.inv((model.x * (p * (1 - p))[:, None]).T @ model.x)
    want = dict(zip(TERMS, np.sqrt(np.diag(inverse @ s.T @ s @ inverse))))
    assert {r.term: r.std_error for r in jobs.coefficient_errors(spark, sf001).collect()} == pytest.approx(want, rel=1e-5)


def test_run_from_landed_lines(spark, sf001):
    lines = Model(_read(jobs.parse_manifest_lines(spark, sf001)))
    got = {r.term: r.estimate for r in jobs.full_run_from_landed_lines(spark, sf001).collect()}
    assert got == pytest.approx(dict(zip(TERMS, lines.b)), rel=1e-4)


def test_training_from_a_file(spark, scratch):
    # Passengers made up for the test, one with a tab and a quote in the name.
    rows = [(i, i % 3 % 2, 3, 'Roe,\t"Al"', ("male", "female")[i % 2], 20.0 + i % 30, 0, 0, "7", 5.0 + i % 40, None, "S") for i in range(400)]
    with open(f"{scratch}/in.tsv", "w") as out:
        out.write("\t".join(MANIFEST_COLUMNS) + "\n")
        for r in rows:
            out.write("\t".join('"' + str(v).replace('"', '""') + '"' if v is not None else "" for v in r) + "\n")
    want = Model(pd.DataFrame(rows, columns=MANIFEST_COLUMNS).assign(nan_age=False)).b
    got = {r.term: r.estimate for r in jobs.train_from_file(spark, f"{scratch}/in.tsv", f"{scratch}/run").collect()}
    assert got == pytest.approx(dict(zip(TERMS, want)), rel=1e-3, abs=1e-6)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.train_from_file(spark, f"{scratch}/absent.tsv", f"{scratch}/run2")


@pytest.mark.parametrize("values", [3, 100])
@pytest.mark.parametrize("held", [1, 1000])
def test_an_index_is_the_same_however_it_is_held(spark, values, held):
    from featureline.operators.vocabulary import fit_vocabulary

    df = spark.createDataFrame([(f"v{i:03}",) for i in range(values) for _ in range(1 + i % 3)], "c string")
    order = sorted(range(values), key=lambda i: (-(1 + i % 3), i))
    got = {r.c: r.c_indexed for r in fit_vocabulary(df, "c", max_local=held).index(df).collect()}
    assert got == {f"v{v:03}": float(i) for i, v in enumerate(order)}


def _loss(y, p):
    return -np.log(np.where(y == 1, p, 1 - p)).mean()


def _requests(spark, folder):
    """Distinct requests with their latest reported outcome, NaN without one."""
    reports = tables.outcomes(spark, folder).toPandas().sort_values("reported_at").groupby("PassengerId").tail(1)
    requests = _read(tables.scoring_requests(spark, folder)).drop_duplicates("request_id")
    return requests.merge(reports[["PassengerId", "Survived"]], on="PassengerId", how="left")


def test_release_gate(spark, sf001, model, scratch):
    requests = _requests(spark, sf001)
    both = pd.concat([_read(tables.passengers(spark, sf001)), requests[requests.Survived.isin([0, 1])]])
    candidate = Model(both)
    rows = candidate.test[candidate.test.Sex.isin(list(model.sexes))]
    got = {r.model: r for r in comparisons.release_gate(spark, sf001, scratch).collect()}
    for name, m in (("current", model), ("candidate", candidate)):
        p = m.score(rows, m.mean)
        assert got[name].rows == len(rows)
        assert got[name].log_loss == pytest.approx(_loss(rows.Survived, p), rel=1e-6)
        assert got[name].roc_auc == pytest.approx(_auc(rows.Survived.to_numpy(), p), abs=1e-6)
    assert got["candidate"].released == (got["candidate"].log_loss < got["current"].log_loss) != got["current"].released
    assert stored_model.load(spark, stored_model.released(spark, f"{scratch}/released")).fit.intercept == pytest.approx(
        (candidate if got["candidate"].released else model).b[0], rel=1e-4
    )


def test_monthly_backtest(spark, sf001):
    passengers, requests = _read(tables.passengers(spark, sf001)), _requests(spark, sf001)
    months = requests.requested_at.dt.to_period("M")
    got = {pd.Period(r.month, "M"): r for r in comparisons.monthly_retraining_backtest(spark, sf001).collect()}
    assert set(got) == set(months)
    month = max(got)
    m = Model(passengers[passengers.loaded_at < month.start_time])
    asked = requests[months == month]
    rows = asked[asked.Survived.isin([0, 1]) & asked.Sex.isin(list(m.sexes)) & asked.Fare.notna() & ~asked.nan_age]
    p = m.score(rows, m.mean)
    assert (got[month].train_rows, got[month].requests, got[month].evaluated) == (len(m.train), len(asked), len(rows))
    assert got[month].log_loss == pytest.approx(_loss(rows.Survived, p), rel=1e-5)


def test_feature_sets(spark, sf001, model):
    rows = model.train
    ports = pd.concat([model.train, model.test]).Embarked.value_counts()
    ports = {s: i for i, s in enumerate(sorted(ports.index, key=lambda s: (-ports[s], s)))}
    keep = rows[["Pclass", "SibSp", "Parch", "Embarked"]].notna().all(axis=1).to_numpy()
    rows, y = rows[keep], model.y[keep]
    x = np.column_stack([model.x[keep], rows[["Pclass", "SibSp", "Parch"]], rows.Embarked.map(ports)]).astype(float)
    fold = rows.PassengerId.map(lambda k: int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) % 5).to_numpy()
    got = {r.added: r for r in comparisons.compare_feature_sets(spark, sf001).collect()}
    for name, columns in {"none": 4, "all": 8}.items():
        p = np.empty(len(y))
        for k in range(5):
            p[fold == k] = 1 / (1 + np.exp(-x[fold == k, :columns] @ _solve(x[fold != k, :columns], y[fold != k])))
        assert got[name].rows == len(y) and got[name].log_loss == pytest.approx(_loss(y, p), rel=1e-7)
        assert got[name].roc_auc == pytest.approx(_auc(y, p.round(12)), abs=1e-5)
    assert len(got) == 6


def test_daily_run_twice(spark, sf001, scratch):
    requests = _requests(spark, sf001)
    waiting = requests[~requests.Survived.isin([0, 1])]
    m = Model(_read(jobs.merge_landed_lines(spark, sf001)))
    usable = waiting.Sex.isin(list(m.sexes)) & waiting.Fare.notna() & ~waiting.nan_age
    want = pd.Series(np.nan, waiting.request_id)
    want[usable.to_numpy()] = m.score(waiting[usable], m.mean)
    for _ in range(2):
        got = comparisons.daily_run(spark, sf001, scratch).toPandas().set_index("request_id").probability
        assert len(got) == len(want)
        np.testing.assert_allclose(got.reindex(want.index), want, rtol=1e-4)
