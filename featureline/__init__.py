"""featureline: a survival-model feature and training pipeline on Spark.

Reads passenger manifests (Parquet tables or landed tab-delimited lines),
validates and de-duplicates them, indexes categories by frequency, splits
rows reproducibly by key, imputes and bands numeric columns, fits and
evaluates a logistic regression, and stores each stage as comma-delimited
folders that a stopped run can resume from.  Every step is a DataFrame
operation that runs on the cluster; only bounded fitted state (vocabularies,
means, coefficients) reaches the driver.
"""

from featureline.spec import MANIFEST, ModelSpec

__all__ = ["MANIFEST", "ModelSpec"]
