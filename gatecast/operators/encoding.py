"""Feature encoding stored with a model, which converts raw columns into an MLlib feature vector."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.operators.bounded import collect_bounded
from gatecast.operators.tally import COPIES_COLUMN
from gatecast.operators.vocabulary import count_categories

# A model holds its vocabulary in memory and ships it to every task.
MAX_MODEL_CATEGORIES = 1_000_000

SCORED = "scored"
MISSING_FEATURE = "missing_feature"
UNSEEN_CATEGORY = "unseen_category"

_INDEX = "__index"
_LEVEL = "__level"
_INDICATORS = "__indicators"


class NoUsableRowsError(ValueError):
    def __init__(self, formula: Formula):
        super().__init__(
            f"cannot train: no row has every term and a 0 or 1 in {formula.label}"
        )


class FeatureSlot(NamedTuple):
    """The feature and category at one index of the feature vector; ``category`` is None for numeric features."""

    feature: str
    category: str | None


def count_values(
    df: DataFrame, columns: Sequence[str], weight: str | None = COPIES_COLUMN
) -> dict[str, dict[str, int]]:
    """Return each column's value counts, keyed by string value: most frequent first, ties broken by code point."""
    value_counts: dict[str, dict[str, int]] = defaultdict(dict)
    if columns:
        counts_df = count_categories(df, columns, weight)
        rows = collect_bounded(
            counts_df, MAX_MODEL_CATEGORIES, f"distinct values in {', '.join(columns)}"
        )
        for row in sorted(rows, key=lambda row: (-row.row_count, row.category)):
            value_counts[row.feature][row.category] = row.row_count
    return {name: value_counts[name] for name in columns}


@dataclass(frozen=True)
class Encoding:
    """A formula and the vocabulary of each string term, ordered by descending frequency."""

    formula: Formula
    vocabulary: Mapping[str, Sequence[str]]

    @classmethod
    def learn(cls, df: DataFrame, formula: Formula) -> Encoding:
        """Fit the vocabulary on the rows of ``df`` with no missing terms, regardless of their label."""
        counts = count_values(
            df.filter(formula.is_complete()), formula.string_terms(df), weight=None
        )
        return cls(formula, {term: list(values) for term, values in counts.items()})

    def apply(self, df: DataFrame) -> DataFrame:
        """Set the ``features`` vector and double ``label`` columns that MLlib estimators expect, plus ``status``."""
        df = df.drop("status", "features")
        encoded_df = PipelineModel(self.stages(df.sparkSession)).transform(df)
        label = F.col(self.formula.label).cast("double")
        return encoded_df.select(*df.columns, "status", "features").withColumn(
            "label", label
        )

    @cached_property
    def all_slots(self) -> list[FeatureSlot]:
        """All slots in term order: one per numeric term and one per known category."""
        return [
            FeatureSlot(term, value)
            for term in self.formula.terms
            for value in self.vocabulary.get(term, [None])
        ]

    @cached_property
    def baselines(self) -> set[FeatureSlot]:
        """Each string term's rarest category. It has no indicator, as the others and the intercept imply it."""
        return {
            FeatureSlot(term, values[-1])
            for term, values in self.vocabulary.items()
            if values
        }

    @cached_property
    def slots(self) -> list[FeatureSlot]:
        """The slots of the feature vector, which exclude the baseline categories."""
        return [slot for slot in self.all_slots if slot not in self.baselines]

    @staticmethod
    def index_column(term: str) -> str:
        return term + _INDEX

    def indexer(self) -> StringIndexerModel:
        """Build an indexer that adds each string term's ``index_column``; unseen values index past the vocabulary."""
        return StringIndexerModel.from_arrays_of_labels(
            [list(values) for values in self.vocabulary.values()],
            inputCols=list(self.vocabulary),
            outputCols=[self.index_column(term) for term in self.vocabulary],
            handleInvalid="keep",
        )

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Build standard MLlib stages that add ``features`` and ``status``, without reading any data.

        The stages never fail on a row. ``status`` flags null terms and unseen categories. Null or unseen strings
        are encoded as the baseline category, and null numeric values become NaN.
        """
        sizes = {term: len(values) for term, values in self.vocabulary.items()}
        one_hot = [term for term, size in sizes.items() if size > 1]
        has_missing = " OR ".join(f"`{term}` IS NULL" for term in self.formula.terms)
        has_unseen = (
            " OR ".join(f"`{term}{_INDEX}` >= {size}" for term, size in sizes.items())
            or "false"
        )
        select_exprs = [
            f"CASE WHEN {has_missing} THEN '{MISSING_FEATURE}' WHEN {has_unseen} THEN '{UNSEEN_CATEGORY}' "
            f"ELSE '{SCORED}' END AS status",
            *(
                f"least(`{term}{_INDEX}`, {sizes[term] - 1}) AS `{term}{_LEVEL}`"
                for term in one_hot
            ),
        ]
        stages = [self.indexer()] if sizes else []
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            )
        )
        if one_hot:
            # The encoder reads cardinality from column metadata, so it can be fitted on an empty DataFrame.
            levels = [
                F.lit(0.0).alias(term + _LEVEL, metadata=nominal_metadata(sizes[term]))
                for term in one_hot
            ]
            encoder = OneHotEncoder(
                inputCols=[term + _LEVEL for term in one_hot],
                outputCols=[term + _INDICATORS for term in one_hot],
            )
            stages.append(encoder.fit(spark.range(0).select(*levels)))
        input_columns = [
            term + _INDICATORS if term in sizes else term
            for term in self._terms_with_slots()
        ]
        return [
            *stages,
            VectorAssembler(
                inputCols=input_columns, outputCol="features", handleInvalid="keep"
            ),
        ]

    @classmethod
    def from_stages(cls, label: str, stages: Sequence[Transformer]) -> Encoding:
        """Reconstruct the encoding that built ``stages``."""
        first_stage, assembler = stages[0], stages[-1]
        vocabulary = {}
        if isinstance(first_stage, StringIndexerModel):
            # PySpark pads the shorter lists of a multi-column indexer with nulls.
            for term, padded_values in zip(
                first_stage.getInputCols(), first_stage.labelsArray
            ):
                vocabulary[term] = [
                    value for value in padded_values if value is not None
                ]
        terms = [name.removesuffix(_INDICATORS) for name in assembler.getInputCols()]
        return cls(
            Formula(label, tuple(dict.fromkeys([*terms, *vocabulary]))), vocabulary
        )

    def _terms_with_slots(self) -> list[str]:
        return list(dict.fromkeys(slot.feature for slot in self.slots))


def nominal_metadata(num_values: int) -> dict:
    """Return MLlib metadata that marks a column as nominal, with values from 0 to ``num_values - 1``."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


@dataclass(frozen=True)
class TrainingProfile:
    """The encoding and per-label row counts, computed in one pass over a frequency table of usable rows."""

    encoding: Encoding
    label_rows: Mapping[int, int]

    @classmethod
    def of(cls, usable_df: DataFrame, formula: Formula) -> TrainingProfile:
        string_terms = formula.string_terms(usable_df)
        labelled_df = usable_df.withColumn(
            formula.label, F.col(formula.label).cast("int")
        )
        counts = count_values(labelled_df, [*string_terms, formula.label])
        if not counts[formula.label]:
            raise NoUsableRowsError(formula)
        return cls(
            Encoding(formula, {term: list(counts[term]) for term in string_terms}),
            {
                int(label): row_count
                for label, row_count in counts[formula.label].items()
            },
        )

    @property
    def rows(self) -> int:
        return sum(self.label_rows.values())

    def require_trainable(self) -> None:
        """Raise a ValueError naming the columns if the label or a string term has fewer than two distinct values."""
        values_by_column = {
            self.encoding.formula.label: self.label_rows,
            **self.encoding.vocabulary,
        }
        constant_columns = [
            name for name, values in values_by_column.items() if len(values) < 2
        ]
        if constant_columns:
            raise ValueError(
                f"cannot train: fewer than two usable values in {', '.join(constant_columns)}"
            )
