"""Ordinal and target encodings for categorical features.

Each encoding is a lookup table joined to the input. MLlib's built-in encoders hold all categories in a list in one
process, and the number of cities grows with the data. Like them, an encoding can be saved as a ``PipelineModel`` stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.joins import join_groups
from rentlens.operators.selection import with_global_row_number
from rentlens.runtime import SizedCheckpoint, measure

# Smoothing weight: each category's mean is shrunk as if it had this many extra rows at the global mean.
PRIOR_ROWS = 1


class Encoding(Model, MLReadable, MLWritable):
    """Maps each value of ``column`` seen in training to a number, and any other value to ``unseen``.

    ``is_code`` marks the numbers as unordered category codes from 0 to ``unseen``. As a pipeline stage, the encoding
    adds the column named by ``feature``.
    """

    def __init__(
        self, column: str, table: SizedCheckpoint, unseen: float | None, is_code: bool
    ) -> None:
        super().__init__()
        self.column = column
        self.table = table
        self.unseen = unseen
        self.is_code = is_code
        self.feature = f"{column}_encoded"

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the encoded value as ``output_col``."""
        joined = join_groups(
            df,
            self.table.join_side().withColumnRenamed("encoded", output_col),
            [self.column],
        )
        return joined.withColumn(output_col, F.coalesce(output_col, F.lit(self.unseen)))

    def write(self) -> MLWriter:
        """Return a writer that saves the lookup table as Parquet."""
        return _EncodingWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for encodings saved by :meth:`write`."""
        return _EncodingReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the encoded feature and mark category codes as nominal. MLlib only reads this metadata on doubles."""
        ml_attr = (
            {"type": "nominal", "num_vals": self.unseen}
            if self.is_code
            else {"type": "numeric"}
        )
        encoded = self.apply(dataset, self.feature).withColumn(
            self.feature, F.col(self.feature).cast("double")
        )
        return encoded.withMetadata(self.feature, {"ml_attr": ml_attr})


class _EncodingWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        settings = {
            name: getattr(self.instance, name)
            for name in ("column", "unseen", "is_code")
        }
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"settings": settings}
        )
        self.instance.table.frame.write.parquet(f"{path}/table")


class _EncodingReader(MLReader):
    def load(self, path: str) -> Encoding:
        settings = DefaultParamsReader.loadMetadata(path, self.sparkSession)["settings"]
        return Encoding(
            table=measure(self.sparkSession.read.parquet(f"{path}/table")), **settings
        )


def fit_ordinal_encoding(df: DataFrame, column: str) -> Encoding:
    """Assign zero-based codes to the distinct values in code point order. Unseen values share the next unused code."""
    codes = measure(
        with_global_row_number(
            df.select(column).dropna().distinct(), [column], "encoded"
        )
    )
    return Encoding(column, codes, codes.n_rows, is_code=True)


@dataclass(frozen=True)
class TargetStatistics:
    """Per-fold target ``sums`` and ``counts`` for target encoding, both overall and per category (``tables``).

    A category is encoded as its mean target, smoothed towards the prior (the global mean). Both are computed from the
    other folds for a row with a ``fold``, and from all folds for a row without one. The other folds are summed rather
    than subtracting the row's fold from the total, which prevents target leakage even through rounding errors.
    """

    sums: Sequence[float]
    counts: Sequence[int]
    tables: Mapping[str, SizedCheckpoint]
    prior_rows: float = PRIOR_ROWS

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], target: str
    ) -> TargetStatistics:
        """Aggregate the target for all columns in one pass. ``train`` must have a zero-based ``fold`` column."""
        aggregated = measure(
            train.groupBy(*columns, "fold").agg(
                F.sum(target).alias("sum"), F.count(target).alias("count")
            )
        )
        folds = range(aggregated.frame.agg(F.zeroifnull(F.max("fold"))).first()[0] + 1)

        def sum_by_fold(name: str) -> Column:
            totals = (
                F.zeroifnull(F.sum(F.when(F.col("fold") == fold, F.col(name))))
                for fold in folds
            )
            return F.array(*totals).alias(f"{name}s")

        totals = sum_by_fold("sum"), sum_by_fold("count")
        tables = {
            column: measure(aggregated.frame.groupBy(column).agg(*totals))
            for column in columns
        }
        return cls(*aggregated.frame.agg(*totals).first(), tables)

    def prior(self, fold: Column) -> Column:
        """Return the mean target over all folds except ``fold``, or null if they are empty."""
        return F.try_divide(
            self._of_donors(F.lit(self.sums), fold),
            self._of_donors(F.lit(self.counts), fold),
        )

    def out_of_fold(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add target encodings that exclude each row's own ``fold``. ``output_cols`` maps input to output columns."""
        for column, output_col in output_cols.items():
            joined = join_groups(df, self.tables[column].join_side(), [column])
            df = joined.withColumn(output_col, self._statistic(F.col("fold"))).drop(
                "sums", "counts"
            )
        return df

    def encoding(self, column: str) -> Encoding:
        """Build an encoding from all folds, for rows outside the training set. Unseen values get the prior."""
        table = self.tables[column]
        prior = sum(self.sums) / sum(self.counts) if any(self.counts) else None
        statistics = table.frame.select(
            column, self._statistic(F.lit(None)).alias("encoded")
        )
        return Encoding(column, table._replace(frame=statistics), prior, is_code=False)

    def _statistic(self, fold: Column) -> Column:
        total, count = (
            F.zeroifnull(self._of_donors(F.col(name), fold))
            for name in ("sums", "counts")
        )
        return (total + self.prior(fold) * self.prior_rows) / (count + self.prior_rows)

    def _of_donors(self, fold_totals: Column, fold: Column) -> Column:
        return sum(
            F.when(fold.eqNullSafe(i), 0).otherwise(fold_totals[i])
            for i in range(len(self.counts))
        )
