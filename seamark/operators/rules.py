"""Declarative table schemas and constraints, enforced by `seamark.operators.validation`."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column and its constraints: `required`, `type` (unparseable or outside `domain`), `range` and `length`.

    Bounds are inclusive. A `lenient` field treats an unparseable value as missing instead of failing the `type` check.
    """

    name: str
    type: str = "string"
    required: bool = False
    low: float | None = None
    high: float | None = None
    domain: tuple[str, ...] = ()
    max_chars: int | None = None
    lenient: bool = False


@dataclass(frozen=True)
class Rule:
    """A SQL check constraint on a row's typed values, reported under `column` if set. A null result passes."""

    name: str
    holds: str
    column: str | None = None


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. All rows with a duplicate key fail; keys containing a null are never duplicates.

    `taken` holds existing keys from outside the table, such as those from a stream's earlier batches.
    """

    name: str
    keys: tuple[str, ...]
    column: str | None = None
    taken: DataFrame | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null key exists in `parent`, which must have one row per key.

    `keys` maps child columns to parent columns. The parent's other columns can be used in the schema's rules.
    """

    name: str
    parent: DataFrame
    keys: Mapping[str, str]
    column: str | None = None


@dataclass(frozen=True)
class TableSchema:
    """The fields and validation rules of a table.

    `prepare` preprocesses raw strings before validation, for example to clean them. `on_missing` controls how missing
    declared columns are handled: log them and fill with null, reject every row, or raise an error. Undeclared columns
    pass through unvalidated unless the schema is `closed`.
    """

    fields: tuple[Field, ...]
    rules: tuple[Rule | Unique | ForeignKey, ...] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None
    on_missing: Literal["null", "reject", "raise"] = "null"
    closed: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Mapping of field names to data types, in declaration order."""
        return {field.name: field.type for field in self.fields}

    def missing_from(self, df: DataFrame) -> list[str]:
        """Return the declared columns missing from the DataFrame."""
        present = set(df.columns)
        return [field.name for field in self.fields if field.name not in present]

    def present_in(self, df: DataFrame) -> list[str]:
        """Return the declared columns present in the DataFrame."""
        present = set(df.columns)
        return [field.name for field in self.fields if field.name in present]

    def only(self, names: Iterable[str]) -> "TableSchema":
        """Return a schema with only the named fields and the rules reported under them."""
        names = set(names)
        fields = tuple(field for field in self.fields if field.name in names)
        return replace(
            self,
            fields=fields,
            rules=tuple(rule for rule in self.rules if rule.column in names),
        )

    def row_by_row(self) -> "TableSchema":
        """Return a schema with only row-level rules, dropping uniqueness and foreign key constraints."""
        return replace(
            self, rules=tuple(rule for rule in self.rules if isinstance(rule, Rule))
        )

    def with_taken_keys(self, existing_keys: DataFrame) -> "TableSchema":
        """Return a schema whose `Unique` rules also check against `existing_keys`."""
        rules = (
            replace(rule, taken=existing_keys) if isinstance(rule, Unique) else rule
            for rule in self.rules
        )
        return replace(self, rules=tuple(rules))

    def decisive(self) -> "TableSchema":
        """Return a schema without the fields that cannot affect validity, for jobs that only need the status."""
        rule_text = " ".join(
            rule.holds if isinstance(rule, Rule) else " ".join(rule.keys)
            for rule in self.rules
        ).lower()

        def affects_validity(field: Field) -> bool:
            is_unconstrained = field in (
                Field(field.name),
                Field(field.name, field.type, lenient=True),
            )
            return not is_unconstrained or field.name.lower() in rule_text

        return replace(self, fields=tuple(filter(affects_validity, self.fields)))
