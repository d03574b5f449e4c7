"""Frozen settings of the survival-model job.

Every column name, constant and limit the jobs use lives here, so that one
object describes a run.  ``MANIFEST`` is the preset for passenger manifests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The twelve columns of a landed manifest file, in file order.
MANIFEST_COLUMNS = (
    "PassengerId",
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
)

# Spark type of each manifest column.
MANIFEST_TYPES = {
    "PassengerId": T.LongType(),
    "Survived": T.IntegerType(),
    "Pclass": T.IntegerType(),
    "Name": T.StringType(),
    "Sex": T.StringType(),
    "Age": T.DoubleType(),
    "SibSp": T.IntegerType(),
    "Parch": T.IntegerType(),
    "Ticket": T.StringType(),
    "Fare": T.DoubleType(),
    "Cabin": T.StringType(),
    "Embarked": T.StringType(),
}

MANIFEST_SCHEMA = T.StructType([T.StructField(c, MANIFEST_TYPES[c], True) for c in MANIFEST_COLUMNS])

# A stored manifest row carries the file that delivered it and its load time.
PASSENGERS_SCHEMA = T.StructType(
    list(MANIFEST_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Tokens of a numeric field in a landed file that stand for a missing value.
MISSING_TOKENS = ("", "NA", "nan", "null")


@dataclass(frozen=True)
class ModelSpec:
    """Column roles, constants and fit settings of one survival-model run."""

    key: str = "PassengerId"
    label: str = "Survived"
    category: str = "Sex"
    age: str = "Age"
    fare: str = "Fare"
    loaded_at: str = "loaded_at"
    # Age value treated as missing, like NULL, when imputing.
    sentinel: float | None = 26.0
    # Lower edges of age bands 1..5 and fare bands 1..4; band 0 lies below the first edge.
    age_edges: tuple[float, ...] = (0.83, 21.0, 26.0, 33.0, 71.0)
    fare_edges: tuple[float, ...] = (7.225, 8.122, 26.0, 83.475)
    # Keyed split: 'train' when int(first 8 hex digits of md5('<seed>:<key>')) mod 10000 < threshold.
    seed: int = 12345
    train_share: float = 0.7
    # Logistic fit settings: unpenalised, with intercept, solved to convergence.
    max_iter: int = 100
    tol: float = 1e-10
    threshold: float = 0.5
    # Vocabularies up to this size are held as fitted state on the driver,
    # like a StringIndexer model; larger ones stay distributed.
    max_local_vocabulary: int = 10_000
    features: tuple[str, ...] = field(
        default=(
            "Age_replace_missings_discretized",
            "Fare_discretized",
            "Sex_indexed",
        )
    )

    @property
    def category_indexed(self) -> str:
        return f"{self.category}_indexed"

    @property
    def age_imputed(self) -> str:
        return f"{self.age}_replace_missings"

    @property
    def age_band(self) -> str:
        return f"{self.age_imputed}_discretized"

    @property
    def fare_band(self) -> str:
        return f"{self.fare}_discretized"

    @property
    def split_threshold(self) -> int:
        return int(round(self.train_share * 10000))


MANIFEST = ModelSpec()

# Iteration cap of the fit trace: the survival model's classic 10-iteration fit.
TRACE_MAX_ITER = 10
