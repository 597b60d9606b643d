"""Feature vectors for the linear models."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column
from pyspark.sql import functions as F


def with_encoded_features(
    model: Estimator, categories: Sequence[str], numbers: Sequence[str] = ()
) -> Pipeline:
    """One-hot encode ``categories`` and append ``numbers``. A value unseen in training has no effect."""
    codes, flags = (
        [f"{name}_{suffix}" for name in categories] for suffix in ("code", "flags")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categories), outputCols=codes, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=[*flags, *numbers], outputCol="features"),
            model,
        ]
    )


def get_category_coefficients(fitted: PipelineModel) -> dict[str, dict[str, float]]:
    """The coefficient of every value of every category in a fitted :func:`with_encoded_features`."""
    indexer, encoder, _, model = fitted.stages
    coefficients = model.coefficients.toArray().tolist()
    effects = {}
    for name, values, size in zip(
        indexer.getInputCols(), indexer.labelsArray, encoder.categorySizes
    ):
        effects[name], coefficients = (
            dict(zip(values, coefficients)),
            coefficients[size:],
        )
    return effects


def sum_category_coefficients(effects: Mapping[str, Mapping[str, float]]) -> Column:
    """The sum of a row's :func:`category_effects`, as a native expression."""
    tables = {
        name: F.from_json(F.lit(json.dumps(values)), "map<string, double>")
        for name, values in effects.items()
    }
    zero = F.lit(0.0)
    return sum(
        (
            F.coalesce(table[F.col(name).cast("string")], zero)
            for name, table in tables.items()
        ),
        zero,
    )
