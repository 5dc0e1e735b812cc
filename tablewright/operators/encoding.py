"""Encode labels and categorical columns as numeric model features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    col,
    cols,
    numeric_columns,
    quoted,
    sql_text,
    stack_columns,
    text_columns,
)
from tablewright.functions.numbers import count_true, pairwise_sum
from tablewright.functions.text import lookup
from tablewright.operators.joins import join_groups
from tablewright.operators.ordering import with_rank
from tablewright.runtime import run_concurrently, materialize_with_size
from tablewright.sources.tables import literal_table

INTERCEPT = "const"
# More indicators than this in dense model input usually signals a mistake, such as an ID treated as categorical.
MAX_INDICATORS = 2_000


def ordinal_encode(
    rows: DataFrame, rank_mappings: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Replace ordinal labels with their ranks. Unmapped labels become null and are counted in ``n_unmapped``."""
    code_exprs = {
        name: lookup(name, mapping) for name, mapping in rank_mappings.items()
    }
    unmapped_count = count_true(
        *[col(name).isNotNull() & code.isNull() for name, code in code_exprs.items()]
    )
    return rows.withColumns({**code_exprs, "n_unmapped": unmapped_count})


def category_levels(
    rows: DataFrame, columns: Sequence[str], max_levels: int | None = MAX_INDICATORS
) -> dict[str, list[str]]:
    """Return each column's non-null levels as strings in code point order. Raise if the total exceeds ``max_levels``."""
    if not columns:
        return {}
    levels_df = (
        stack_columns(rows, columns, data_type="string")
        .where("value is not null")
        .distinct()
        .orderBy("value")
    )
    level_rows = (
        levels_df.collect() if max_levels is None else levels_df.take(max_levels + 1)
    )
    if max_levels is not None and len(level_rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)} have more than {max_levels} levels between them"
        )
    return {
        name: [level for column_name, level in level_rows if column_name == name]
        for name in columns
    }


def with_category_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``, the zero-based index into the column's sorted levels. Nulls stay null.

    The lookup tables stay distributed, so columns may have any cardinality.
    """
    encoded_df = rows
    for name in columns:
        encoded_df = join_groups(
            encoded_df,
            _build_code_lookup(rows, name, f"{name}_code"),
            [name],
            size="_rows",
        ).drop("_rows")
    return encoded_df


def _build_code_lookup(rows: DataFrame, column: str, code_col: str) -> DataFrame:
    levels_df = (
        rows.where(col(column).isNotNull())
        .groupBy(col(column))
        .agg(F.count("*").alias("_rows"))
    )
    ranked_df = with_rank(
        levels_df.withColumn("_column", F.lit(column)), [column], code_col, ["_column"]
    )
    return ranked_df.withColumn(code_col, col(code_col) - 1).drop("_column")


def one_hot_encode(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    drop_first: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the input with a ``features`` array, and a table of feature names by ``position``.

    The array has the layout of a :class:`Design` with an intercept. It is built from distributed lookup tables
    rather than one expression per level, so columns may have any cardinality.
    """
    base_design = Design((Term(), *map(Term, numeric_cols)))
    encoded_df = rows
    feature_arrays = [base_design.array()]
    names_df = base_design.name_table(rows.sparkSession)
    num_features = len(base_design.terms)
    lookup_builders = {
        name: lambda name=name: materialize_with_size(
            _build_code_lookup(rows, name, "_code")
        )
        for name in categorical_cols
    }
    for i, (name, code_lookup) in enumerate(
        run_concurrently(rows.sparkSession, lookup_builders).items()
    ):
        indicator_index = F.col("_code") - int(drop_first)
        num_indicators = max(code_lookup.rows.count() - drop_first, 0)
        encoded_df = (
            join_groups(encoded_df, code_lookup, [name], size="_rows")
            .withColumn(f"_at{i}", indicator_index)
            .drop("_code", "_rows")
        )
        feature_arrays.append(
            F.expr(
                f"transform(array_repeat(0, {num_indicators}), (zero, at) -> double(at <=> _at{i}))"
            )
        )
        position_and_name = (indicator_index + num_features).cast("int"), F.concat(
            F.lit(f"{name}_"), col(name)
        )
        names_df = names_df.union(
            code_lookup.rows.where(indicator_index >= 0).select(*position_and_name)
        )
        num_features = num_features + num_indicators
    return (
        encoded_df.select(
            *cols(rows.columns), F.concat(*feature_arrays).alias("features")
        ),
        names_df,
    )


@dataclass(frozen=True)
class Term:
    """A single model feature: the intercept, a numeric ``column``, or the indicator for one ``level`` of a column."""

    column: str | None = None
    level: str | None = None

    @property
    def name(self) -> str:
        """The feature name: ``const``, ``<column>`` or ``<column>_<level>``."""
        if self.column is None:
            return INTERCEPT
        return self.column if self.level is None else f"{self.column}_{self.level}"

    @property
    def sql(self) -> str:
        """The term as a SQL expression of type double. Null and unseen levels give 0 in every indicator."""
        if self.column is None:
            return "1D"
        quoted_col = quoted(self.column)
        return (
            f"double({quoted_col})"
            if self.level is None
            else f"double(string({quoted_col}) <=> {sql_text(self.level)})"
        )


@dataclass(frozen=True)
class Design:
    """The ordered terms of a design matrix, fitted on one DataFrame and applicable to any with the same columns."""

    terms: tuple[Term, ...]

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        constant: bool = False,
        drop_first: bool = True,
        max_levels: int | None = MAX_INDICATORS,
    ) -> Design:
        """Fit a design: optional intercept, numeric terms, then indicators. ``drop_first`` omits each lowest level."""
        terms = [Term()] if constant else []
        terms += [Term(name) for name in numeric_cols]
        for name, levels in category_levels(rows, categorical_cols, max_levels).items():
            terms += [Term(name, level) for level in levels[int(drop_first) :]]
        return cls(tuple(terms))

    @classmethod
    def of_all_columns(
        cls, rows: DataFrame, exclude: Sequence[str], **options: bool
    ) -> Design:
        """Call :meth:`learn` on all numeric and string columns not in ``exclude``."""
        return cls.learn(
            rows, numeric_columns(rows, exclude), text_columns(rows, exclude), **options
        )

    @property
    def names(self) -> list[str]:
        """The names of all terms."""
        return [term.name for term in self.terms]

    @property
    def numbers(self) -> list[str]:
        """The names of the numeric terms, excluding the intercept and indicators."""
        return [
            term.name
            for term in self.terms
            if term.column is not None and term.level is None
        ]

    def without(self, *names: str) -> Design:
        """Return a copy without the named terms. Naming a categorical column removes all its indicators."""
        return replace(
            self,
            terms=tuple(
                t for t in self.terms if t.name not in names and t.column not in names
            ),
        )

    def columns(self) -> dict[str, Column]:
        """Return each term's column expression, keyed by name."""
        return {term.name: F.expr(term.sql) for term in self.terms}

    def array(self) -> Column:
        """Assemble all terms into one array column."""
        return F.expr(f"array({', '.join(term.sql for term in self.terms)})").cast(
            "array<double>"
        )

    def weighted_sum(self, weights: Mapping[str, float]) -> Column:
        """Return the weighted sum of the terms named in ``weights``."""
        return pairwise_sum(
            [
                F.expr(term.sql) * weights[term.name]
                for term in self.terms
                if term.name in weights
            ]
        )

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return a table mapping each zero-based position in :meth:`array` to its feature name."""
        return literal_table(
            spark, enumerate(self.names), "position int, feature string"
        )
