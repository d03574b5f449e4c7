"""DataFrame operators: vocabularies, validation, imputation, versions, model, metrics, sketches."""
