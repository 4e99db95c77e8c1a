"""Index encoding for high-cardinality features with too many values to store inline in a model."""

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join


class TableIndexer(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Transformer that joins a ``name`` to ``index`` lookup table, which is saved with the model.

    Known values have indexes in ``[0, size)``. Unseen values map to ``size``.
    """

    names: DataFrame
    size: int

    @classmethod
    def of(
        cls, lookup_df: DataFrame, input_column: str, output_column: str
    ) -> "TableIndexer":
        return (
            cls()
            ._set(inputCol=input_column, outputCol=output_column)
            .holding(lookup_df)
        )

    def holding(self, lookup_df: DataFrame) -> "TableIndexer":
        self.names, self.size = lookup_df, lookup_df.count()
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_column = self.getInputCol()
        output_column = self.getOutputCol()
        indexed_df = lookup_join(
            dataset,
            self.names.toDF(input_column, output_column),
            [input_column],
            "left",
        )
        return indexed_df.fillna(self.size, [output_column])

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.names.write.parquet(f"{path}/names")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TableIndexer:
        return (
            super().load(path).holding(self.sparkSession.read.parquet(f"{path}/names"))
        )
