"""A model that gives a number's median and the range around it, rather than a class.

A ridge regression orders rows by how large their number tends to be. The training rows are cut into bands of
that order, and a row is given the quantiles of its band. So ranges widen and lean as the data does.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.operators.encoding import Encoding
from gatecast.operators.tally import COPIES_COLUMN
from gatecast.session import checkpoint

_MAX_BANDS = 100
# The regression sees numbers and targets cut off at these quantiles, so that wild values cannot steer it.
_TERM_TAILS = [0.01, 0.99]
_TARGET_TAILS = [0.05, 0.95]
_PENALTY = 0.1


def fit_quantile_model(
    rows: DataFrame, formula: Formula, quantiles: Mapping[str, float]
) -> PipelineModel:
    """A pipeline of stock stages that adds, for each name in ``quantiles``, that quantile of the formula's label.

    ``rows`` must have every term and the label. Estimates are finite, also for unseen strings, and never cross.
    """
    target = formula.label
    strings = formula.string_terms(rows)
    tails = {term: _TERM_TAILS for term in formula.terms if term not in strings} | {
        target: _TARGET_TAILS
    }
    count, *limits = rows.agg(
        F.count("*"), *(F.percentile_approx(name, ends) for name, ends in tails.items())
    ).first()
    if count == 0:
        raise ValueError(f"cannot train: no row has every term and {target}")
    clipped = {
        name: f"greatest(least(`{name}`, {high}), {low})"
        for name, (low, high) in zip(tails, limits)
    }
    clipped_target = F.expr(clipped.pop(target))
    clip = _build_column_transformer(
        {f"{term}_clipped": value for term, value in clipped.items()}
    )
    terms = tuple(
        f"{term}_clipped" if term in clipped else term for term in formula.terms
    )

    means = (
        clip.transform(rows)
        .groupBy(*terms)
        .agg(F.avg(clipped_target).alias(target), F.count("*").alias(COPIES_COLUMN))
    )
    means = checkpoint(means)
    encode = Encoding.learn(means, Formula(target, terms)).stages(rows.sparkSession)
    regression = LinearRegression(
        labelCol=target,
        weightCol=COPIES_COLUMN,
        predictionCol="tendency",
        regParam=_PENALTY,
    )
    stages = [clip, *encode, regression.fit(PipelineModel(encode).transform(means))]

    ordered = checkpoint(
        PipelineModel(stages).transform(rows).select("tendency", target)
    )
    bands = min(math.ceil(math.sqrt(count) / 10), _MAX_BANDS)
    shares = [band / bands for band in range(bands)]
    starts = ordered.agg(F.percentile_approx(F.round("tendency", 1), shares)).first()[0]
    # Each band starts at the tendency of some training row, so none is empty.
    band = " + ".join(
        [
            "0",
            *(
                f"int(round(tendency, 1) >= {start!r}D)"
                for start in sorted(set(starts))[1:]
            ),
        ]
    )
    by_band = ordered.groupBy(F.expr(band)).agg(
        F.percentile_approx(target, list(quantiles.values()))
    )
    per_quantile = zip(*(values for _, values in sorted(by_band.collect())))
    tables = [", ".join(f"{value!r}D" for value in values) for values in per_quantile]
    look_up = _build_column_transformer(
        {name: f"array({table})[{band}]" for name, table in zip(quantiles, tables)}
    )
    return PipelineModel([*stages, look_up])


def pinball_loss(actual: Column, estimate: Column, quantile: float) -> Column:
    """An estimate loses ``quantile`` for each unit that it is too low, and the rest of 1 for each too high."""
    return F.greatest(
        quantile * (actual - estimate), (1 - quantile) * (estimate - actual)
    )


def _build_column_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    added = (f"{value} AS `{name}`" for name, value in columns.items())
    return SQLTransformer(statement=f"SELECT {', '.join(['*', *added])} FROM __THIS__")
