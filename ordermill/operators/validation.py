"""Generic validation for all Bronze entities, driven by a declarative entity spec."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import record_key
from ordermill.operators.ordered import add_row_numbers, get_top_n_per_group


@dataclass(frozen=True)
class ValidationRule:
    """A rejection reason and the SQL condition that triggers it.

    ``needs_other_rows`` marks conditions that depend on a row's rank or on a lookup. They cannot be used to
    choose among duplicates, because they can only be evaluated after ranking.
    """

    reason: str
    condition: str
    needs_other_rows: bool = False


@dataclass(frozen=True)
class ParsedColumn:
    """A typed column, defined by its source string column and its parser."""

    source: str
    parser: Callable[[Column], Column]


def first_failure_reason(rules: Iterable[ValidationRule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it passes all rules."""
    first_rule, *remaining_rules = rules
    reason = F.when(F.expr(first_rule.condition), first_rule.reason)
    for rule in remaining_rules:
        reason = reason.when(F.expr(rule.condition), rule.reason)
    return reason


@dataclass(frozen=True)
class EntitySpec:
    """Defines how an entity's Bronze rows are parsed, deduplicated and validated.

    Rows are duplicates when they share a business date and ``key``, which may include parsed columns so
    that "01" matches "1". Duplicates that pass the row-level rules rank first. Remaining ties are broken by
    the raw values of ``tie_breakers``, so the result never depends on input order.
    """

    name: str
    parsed: Mapping[str, ParsedColumn]
    key: tuple[str, ...]
    tie_breakers: tuple[str, ...]
    rules: tuple[ValidationRule, ...]
    output: Mapping[str, str]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Add the parsed columns to the raw rows."""
        return raw_df.withColumns(
            {
                name: column.parser(F.col(column.source))
                for name, column in self.parsed.items()
            }
        )

    def own_failure(self) -> Column:
        """Return a parsed row's first failure reason among the row-level rules, or null."""
        return first_failure_reason(
            rule for rule in self.rules if not rule.needs_other_rows
        )

    def first_copies(self, raw_df: DataFrame) -> DataFrame:
        """Parse and deduplicate to the top-ranked row per key. Cheaper than ``all_copies`` if rejects are not needed."""
        keyed_df = self.typed(raw_df).filter(self._has_key())
        return get_top_n_per_group(
            keyed_df, [*self.key, "_business_date"], self._preference(), 1, "occurrence"
        )

    def all_copies(self, raw_df: DataFrame) -> DataFrame:
        """Parse all rows and add ``occurrence``, the rank among duplicates, or null if any key column is null."""
        # Rows with null keys are not duplicates of each other, so salt them to avoid sending them all to one task.
        salted_df = self.typed(raw_df).withColumn(
            "_spread", F.when(~self._has_key(), F.xxhash64(*raw_df.columns))
        )
        keyed_df = (
            self.typed(raw_df)
            .filter(self._has_key())
            .withColumn("_spread", F.lit(None).cast("long"))
        )
        group_keys = [*self.key, "_business_date", "_spread"]
        ranked_df = add_row_numbers(
            salted_df, group_keys, self._preference(), "occurrence", probe=keyed_df
        )
        return ranked_df.withColumn(
            "occurrence", F.when(self._has_key(), F.col("occurrence"))
        ).drop("_spread")

    def judge(self, ranked_df: DataFrame) -> DataFrame:
        """Add ``failure_reason`` to ranked rows, which must already include their lookup columns."""
        return ranked_df.withColumn("failure_reason", first_failure_reason(self.rules))

    def without_spare_text(self, validated_df: DataFrame) -> DataFrame:
        """Drop the raw tie-breaker columns that neither Silver nor the quarantine table needs."""
        required_cols = {*self.output.values(), *self._raw_key()}
        return validated_df.drop(
            *[name for name in self.tie_breakers if name not in required_cols]
        )

    def output_columns(self) -> list[Column]:
        """Return the columns that project a parsed row to the Silver schema."""
        return [F.col(source).alias(name) for name, source in self.output.items()]

    def accepted(self, validated_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the valid rows with their Silver columns, followed by any ``extra_cols``."""
        return validated_df.filter(F.col("failure_reason").isNull()).select(
            *self.output_columns(), *extra_cols
        )

    def rejected(self, validated_df: DataFrame) -> DataFrame:
        """Return a quarantine entry for each invalid row. The full record stays in Bronze."""
        return validated_df.filter(F.col("failure_reason").isNotNull()).select(
            F.col("_business_date").alias("business_date"),
            F.lit(self.name).alias("entity"),
            self.record_key().alias("record_key"),
            "failure_reason",
            F.col("_loaded_at").alias("loaded_at"),
        )

    def record_key(self) -> Column:
        """Return the key that links a quarantine entry back to its Bronze row."""
        return record_key(*self._raw_key())

    def _raw_key(self) -> list[str]:
        return [
            self.parsed[key_col].source if key_col in self.parsed else key_col
            for key_col in self.key
        ]

    def _has_key(self) -> Column:
        return F.expr(" AND ".join(f"{key_col} IS NOT NULL" for key_col in self.key))

    def _preference(self) -> list[Column]:
        return [
            self.own_failure().isNotNull().asc(),
            *[F.col(name).asc_nulls_last() for name in self.tie_breakers],
        ]
