"""Class balancing by synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.randomness import DEFAULT_SEED, random_hash, random_uniform
from riskweave.operators.feature_table import FEATURES, FeatureTable
from riskweave.operators.neighbors import find_nearest_neighbors
from riskweave.operators.sampling import build_sample_condition
from riskweave.sources.schemas import APPLICANT_ID, LABEL

DEFAULT_NEIGHBORS = 5


@dataclass(frozen=True)
class ClassSizes:
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassSizes:
        return cls(
            *df.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def majority_label(self) -> int:
        """The more frequent label, or 0 on a tie."""
        return int(self.positives > self.negatives)

    @property
    def minority(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def synthetic(self) -> int:
        """The number of rows that oversampling adds. Interpolation requires at least two minority rows."""
        return abs(self.negatives - self.positives) if self.minority >= 2 else 0


def get_minority_rows(table: FeatureTable, sizes: ClassSizes) -> FeatureTable:
    """Return the minority class rows, checkpointed for the neighbour search."""
    return table.where(F.col(LABEL) != sizes.majority_label).checkpoint()


def find_applicant_neighbors(
    table: FeatureTable, k: int, reach: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find each applicant's ``k`` nearest neighbours in the table; see :func:`find_nearest_neighbors`."""
    points = table.rows.select(
        F.col(APPLICANT_ID).alias("id"), F.col(FEATURES).alias("vector")
    )
    return find_nearest_neighbors(points, k, reach, seed=seed).withColumnRenamed(
        "id", APPLICANT_ID
    )


def oversample(
    table: FeatureTable,
    neighbors: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    reach: float = 1.0,
    sizes: ClassSizes | None = None,
    nearest: DataFrame | None = None,
) -> FeatureTable:
    """Add synthetic minority rows until the classes are balanced. All features must be finite.

    Each synthetic row is interpolated, by a random fraction ``gap``, from a source row towards ``neighbor_id``,
    one of its nearest minority neighbours. It keeps the source's key and has a ``copy_no`` starting at 1; original
    rows have 0. The number of synthetic rows per source differs by at most one. Pass ``sizes`` to reuse class
    counts, and ``nearest`` to reuse the result of :func:`find_applicant_neighbors` for the minority class.
    """
    sizes = sizes or ClassSizes.of(table.rows)
    lineage_cols = {
        "copy_no": F.lit(0),
        "neighbor_id": F.lit(None).cast("bigint"),
        "gap": F.lit(None).cast("double"),
    }
    original = table.rows.withColumns(lineage_cols)
    if not sizes.synthetic:
        return FeatureTable(original, table.names)

    minority = get_minority_rows(table, sizes)
    k = min(neighbors, sizes.minority - 1)
    sampling_plan = _plan_synthetic_rows(
        minority.rows.select(APPLICANT_ID), sizes, k, seed
    )
    nearest = (
        find_applicant_neighbors(minority, k, reach, seed)
        if nearest is None
        else nearest
    )
    pairs = sampling_plan.join(nearest, [APPLICANT_ID, "neighbor_rank"])
    # Duplicate vectors share the same few neighbours. Join them to their own row instead to avoid a hot key.
    pairs = pairs.withColumn(
        "end_id",
        F.when(F.col("distance") == 0, F.col(APPLICANT_ID)).otherwise(
            F.col("neighbor_id")
        ),
    )
    endpoints = minority.rows.select(
        F.col(APPLICANT_ID).alias("end_id"), F.col(FEATURES).alias("end")
    )
    joined = pairs.join(endpoints.hint("merge"), "end_id").join(
        minority.rows.hint("merge"), APPLICANT_ID
    )
    interpolated = F.zip_with(
        FEATURES, "end", lambda start, end: start + F.col("gap") * (end - start)
    )
    return FeatureTable(
        original.unionByName(
            joined.withColumn(FEATURES, interpolated).select(original.columns)
        ),
        table.names,
    )


def _plan_synthetic_rows(
    sources: DataFrame, sizes: ClassSizes, k: int, seed: int
) -> DataFrame:
    """Return the source key, ``copy_no``, ``neighbor_rank`` and ``gap`` of each synthetic row to generate."""
    base_copies, remainder = divmod(sizes.synthetic, sizes.minority)
    has_extra_copy = build_sample_condition(
        sources, random_hash("copies", seed, APPLICANT_ID), lambda n: F.lit(remainder)
    )
    copy_counts = sources.withColumn(
        "copies", base_copies + has_extra_copy.cast("int")
    ).where("copies > 0")
    copies = copy_counts.select(
        APPLICANT_ID, F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )
    return copies.withColumns(
        {
            "neighbor_rank": (
                F.pmod(random_hash("neighbor", seed, APPLICANT_ID, "copy_no"), k) + 1
            ).cast("int"),
            "gap": random_uniform("gap", seed, APPLICANT_ID, "copy_no"),
        }
    )
