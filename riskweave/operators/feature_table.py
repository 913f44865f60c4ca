"""A table of named numeric features.

The credit pipeline produces about 800 features, whose names contain raw category values and may differ only in
case. They are stored in a single array column, with the names tracked separately. This keeps query plans narrow
and fast to optimise, avoids quoting names, and gives Python tasks a ready-to-use feature matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskweave import runtime
from riskweave.functions.arrays import double_array_sql, lookup
from riskweave.functions.names import (
    sanitize_name,
    collisions,
    disambiguate_names,
    quoted,
)
from riskweave.functions.numeric import round_half_even

FEATURES = "features"

# Column metadata key that stores the original feature name when its column had to be renamed.
_FEATURE_NAME_METADATA_KEY = "feature"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame ``rows`` with an ``array<double>`` column ``features``, whose elements correspond to ``names``.

    Other columns, such as the applicant ID and the label, pass through every operation.
    """

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def from_sql(
        cls,
        df: DataFrame,
        feature_exprs: Mapping[str, str],
        passthrough_cols: Sequence[str],
    ) -> FeatureTable:
        """Compute each feature from a numeric SQL expression."""
        array_expr = f"{double_array_sql(feature_exprs.values())} AS {FEATURES}"
        return cls(
            df.selectExpr(*map(quoted, passthrough_cols), array_expr),
            tuple(feature_exprs),
        )

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str], passthrough_cols: Sequence[str]
    ) -> FeatureTable:
        """Build a feature table from the numeric columns in ``names``."""
        return cls.from_sql(
            df, {name: quoted(name) for name in names}, passthrough_cols
        )

    @classmethod
    def from_wide(
        cls, df: DataFrame, include: Collection[str] | None = None
    ) -> FeatureTable:
        """Build a feature table from all double columns, or only those in ``include``. Inverse of :meth:`wide`."""
        columns = []
        feature_exprs = {}
        passthrough_cols = []
        for position, field in enumerate(df.schema):
            # Rename features by position, because Spark SQL would apply variable substitution to "${...}" in a name.
            is_feature = isinstance(field.dataType, DoubleType)
            columns.append(f"_{position}" if is_feature else field.name)
            name = field.metadata.get(_FEATURE_NAME_METADATA_KEY, field.name)
            if not is_feature:
                passthrough_cols.append(field.name)
            elif include is None or name in include:
                feature_exprs[name] = columns[-1]
        return cls.from_sql(df.toDF(*columns), feature_exprs, passthrough_cols)

    @property
    def carried(self) -> list[str]:
        """The names of the passthrough (non-feature) columns."""
        return [column for column in self.rows.columns if column != FEATURES]

    def value(self, name: str) -> Column:
        """Return a single feature as a column, or a null column if the feature is missing."""
        return (
            F.col(FEATURES)[self.names.index(name)]
            if name in self.names
            else F.lit(None).cast("double")
        )

    def vector(self, names: Sequence[str]) -> Column:
        """Return the features as an array column in the given order, with nulls for missing features."""
        if tuple(names) == self.names:
            return F.col(FEATURES)
        feature_exprs = {
            name: f"{FEATURES}[{index}]" for index, name in enumerate(self.names)
        }
        return F.expr(
            double_array_sql(feature_exprs.get(name, "double(NULL)") for name in names)
        )

    def select(self, names: Sequence[str]) -> FeatureTable:
        """Select and reorder features by exact name. Unknown names become null features."""
        return FeatureTable(
            self.rows.withColumn(FEATURES, self.vector(names)), tuple(names)
        )

    def only(self, names: Collection[str]) -> FeatureTable:
        """Select the named features in table order, slicing contiguous runs to keep the generated code small."""
        indexed_names = enumerate(self.names, start=1)
        runs = [
            list(run)
            for is_selected, run in groupby(
                indexed_names, lambda feature: feature[1] in names
            )
            if is_selected
        ]
        slices = [F.slice(FEATURES, run[0][0], len(run)) for run in runs] or [
            F.slice(FEATURES, 1, 0)
        ]
        selected_names = tuple(name for name in self.names if name in names)
        return FeatureTable(
            self.rows.withColumn(FEATURES, F.concat(*slices)), selected_names
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> FeatureTable:
        """Apply a DataFrame transformation, which must preserve the feature order."""
        return FeatureTable(transform(self.rows), self.names)

    def where(self, condition: Column | str) -> FeatureTable:
        return FeatureTable(self.rows.where(condition), self.names)

    def with_column(self, name: str, value: Column) -> FeatureTable:
        return FeatureTable(self.rows.withColumn(name, value), self.names)

    def rounded(self, decimals: int) -> FeatureTable:
        return self.with_column(
            FEATURES,
            F.transform(FEATURES, lambda value: round_half_even(value, decimals)),
        )

    def checkpoint(self) -> FeatureTable:
        """Materialise the table to avoid recomputation when it is read repeatedly."""
        return self.apply(runtime.checkpoint)

    def cells(self) -> DataFrame:
        """Explode to one row per record and feature, with the feature's ``position`` and ``value``."""
        return self.rows.select(
            *self.carried, F.posexplode(FEATURES).alias("position", "value")
        )

    def long(self, name_column: str = "feature") -> DataFrame:
        """Unpivot to one row per record and feature, with the feature's name and ``value``. Nulls are preserved."""
        return self.cells().select(
            *self.carried, lookup(self.names, "position").alias(name_column), "value"
        )

    def long_with_clean_names(self) -> DataFrame:
        """Like :meth:`long`, but add each feature's sanitized ASCII ``clean_name`` and a ``collides`` flag for duplicates."""
        sanitized_names = [sanitize_name(name) for name in self.names]
        return self.cells().select(
            *self.carried,
            lookup(self.names, "position").alias("feature"),
            lookup(sanitized_names, "position").alias("clean_name"),
            lookup(collisions(sanitized_names), "position", "boolean").alias(
                "collides"
            ),
            "value",
        )

    def wide(self) -> DataFrame:
        """Return one column per feature, with the key (the first passthrough column) first and the rest sorted by name.

        Features whose names differ only in case get a numeric suffix, so that any Spark session can read
        the table. The original name is stored in the column's metadata.
        """
        passthrough_exprs = [(column, quoted(column)) for column in self.carried]
        feature_exprs = [
            (name, f"{FEATURES}[{index}]") for index, name in enumerate(self.names)
        ]
        projection = passthrough_exprs[:1] + sorted(
            passthrough_exprs[1:] + feature_exprs
        )
        names = [name for name, _ in projection]
        columns = disambiguate_names(names)
        df = self.rows.selectExpr(*(expr for _, expr in projection)).toDF(*columns)
        for column, name in zip(columns, names):
            if column != name:
                df = df.withColumn(
                    column,
                    F.col(quoted(column)).alias(
                        column, metadata={_FEATURE_NAME_METADATA_KEY: name}
                    ),
                )
        return df
