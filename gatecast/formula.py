"""R-style model formulas that specify the label and feature columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from gatecast.functions.classes import is_binary
from gatecast.functions.columns import all_not_null


@dataclass(frozen=True)
class Formula:
    """A label column and the feature columns (terms) that predict it, in feature vector order."""

    label: str
    terms: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> Formula:
        """Parse ``label ~ a + b + ...``, dropping duplicate terms."""
        label, _, rhs = (side.strip() for side in text.partition("~"))
        terms = tuple(dict.fromkeys(term.strip() for term in rhs.split("+")))
        if not all(name.isidentifier() for name in (label, *terms)):
            raise ValueError(f"expected a formula like 'label ~ a + b', got {text!r}")
        if label in terms:
            raise ValueError(f"the label {label!r} cannot also be a term")
        return cls(label, terms)

    def __str__(self) -> str:
        return f"{self.label} ~ {' + '.join(self.terms)}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.terms, self.label)

    def is_complete(self) -> Column:
        """True for rows where every term is non-null."""
        return all_not_null(self.terms)

    def is_usable(self) -> Column:
        """True for valid training rows: all terms non-null and a label of 0 or 1."""
        return self.is_complete() & is_binary(self.label)

    def string_terms(self, df: DataFrame) -> list[str]:
        """Return the categorical (string) terms in ``df``. All other terms must be numeric or boolean."""
        types = {
            term: field.dataType
            for term, field in zip(self.terms, df.select(*self.terms).schema)
        }
        for term, data_type in types.items():
            if not isinstance(data_type, (StringType, NumericType, BooleanType)):
                raise TypeError(
                    f"term {term!r} is {data_type.simpleString()}, not a string or a number"
                )
        return [
            term
            for term, data_type in types.items()
            if isinstance(data_type, StringType)
        ]
