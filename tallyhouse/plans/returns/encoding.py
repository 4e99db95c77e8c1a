"""Encode orders as a ``features`` vector: one-hot indicators followed by numeric features."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.returns.indexing import TableIndexer
from tallyhouse.plans.returns.orders import (
    CATEGORICALS,
    NUMERICS,
    count_feature_values,
    value_index,
)
from tallyhouse.storage.warehouse import materialize

# Maximum number of feature values to inline in a model. Above this, lookup tables are joined.
MAX_LISTED_VALUES = 10_000

Indexer = StringIndexerModel | TableIndexer


@dataclass(frozen=True)
class EncodingConfig:
    """Categorical features to one-hot encode, and whether to centre and scale the vector."""

    categoricals: tuple[str, ...] = CATEGORICALS
    centre: bool = True
    scale: bool = True


STANDARDISED = EncodingConfig()
# Tree models split on thresholds, so they do not need feature scaling.
UNSCALED = EncodingConfig(centre=False, scale=False)
# Centring would make the sparse one-hot product vectors dense.
SPARSE_WITH_PRODUCT = EncodingConfig((*CATEGORICALS, "product"), centre=False)


def fit_encoder(
    orders: DataFrame, encoding: EncodingConfig = STANDARDISED
) -> PipelineModel:
    """Fit the one-hot encoding and scaling pipeline on the given orders only.

    Each feature's least frequent value has no indicator. It and unseen values encode as all zeros.
    """
    indexers = _fit_indexers(orders, encoding.categoricals)
    index_cols = [f"{feature}_index" for feature in indexers]
    vector_cols = [f"{feature}_vector" for feature in indexers]
    stages = []
    if indexers:
        # The ``feature=value`` format gives valid slot names even for nulls and empty strings.
        name_exprs = ", ".join(
            f"concat_ws('=', '{f}', {f}) AS {f}_name" for f in indexers
        )
        stages.append(SQLTransformer(statement=f"SELECT *, {name_exprs} FROM __THIS__"))
        stages += [
            *indexers.values(),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        ]
    use_scaler = encoding.centre or encoding.scale
    assembled_col = "raw_features" if use_scaler else "features"
    inputs = [*vector_cols, *NUMERICS]
    stages.append(
        VectorAssembler(inputCols=inputs, outputCol=assembled_col, handleInvalid="keep")
    )
    if use_scaler:
        scaler = StandardScaler(withMean=encoding.centre, withStd=encoding.scale)
        stages.append(scaler.setInputCol(assembled_col).setOutputCol("features"))
    return Pipeline(stages=stages).fit(orders)


def iter_indicator_slots(model: PipelineModel) -> Iterator[tuple[Indexer, range]]:
    """Yield each one-hot encoded feature's indexer and its index range in the feature vector."""
    start = 0
    for stage in model.stages:
        if isinstance(stage, Indexer):
            yield stage, range(start, start + _size(stage))
            start += _size(stage)


def with_slots(encoder: PipelineModel, orders: DataFrame) -> DataFrame:
    """Encode orders and add ``<feature>_slot``: the active indicator's vector index, or null."""
    columns = {f"{feature}_slot": F.lit(None).cast("int") for feature in CATEGORICALS}
    for indexer, slots in iter_indicator_slots(encoder):
        index = F.col(indexer.getOutputCol()).cast("int")
        feature = indexer.getOutputCol().removesuffix("_index")
        columns[f"{feature}_slot"] = F.when(index < len(slots), index + slots.start)
    return encoder.transform(orders).withColumns(columns)


def describe_vectors(encoded: DataFrame) -> DataFrame:
    """Return each order's vector size, indicator slots, two scaled numeric features and L2 norm."""
    vector = F.col("vector")
    sum_of_squares = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
    return encoded.withColumn("vector", vector_to_array(F.col("features"))).select(
        "order_id",
        F.size(vector).alias("vector_size"),
        "category_slot",
        F.col("customer_tier_slot").alias("tier_slot"),
        F.element_at(vector, -2).alias("amount_scaled"),
        F.element_at(vector, -1).alias("prior_returns_scaled"),
        F.sqrt(sum_of_squares).alias("vector_norm"),
    )


def _fit_indexers(orders: DataFrame, features: tuple[str, ...]) -> dict[str, Indexer]:
    """Fit an indexer for each non-constant feature, omitting its least frequent value."""
    name = F.concat_ws("=", "feature", "feature_value").alias("name")
    ranked = count_feature_values(orders, features).orderBy(
        F.desc("order_count"), "feature_value"
    )
    top_values = ranked.select("feature", name).take(MAX_LISTED_VALUES + 1)
    if not top_values:
        raise ValueError("there are no orders to learn from")
    index_table = (
        value_index(orders, features) if len(top_values) > MAX_LISTED_VALUES else None
    )
    indexers = {}
    for feature in features:
        columns = f"{feature}_name", f"{feature}_index"
        if index_table is None:
            labels = [row.name for row in top_values if row.feature == feature][:-1]
            indexers[feature] = StringIndexerModel.from_labels(labels, *columns, "keep")
        else:
            vocabulary = index_table.filter(
                (F.col("feature") == feature) & F.col("has_indicator")
            )
            lookup = materialize(
                vocabulary.select(name, F.col("value_index").alias("index"))
            )
            indexers[feature] = TableIndexer.of(lookup, *columns)
    return {feature: indexer for feature, indexer in indexers.items() if _size(indexer)}


def _size(indexer: Indexer) -> int:
    return indexer.size if isinstance(indexer, TableIndexer) else len(indexer.labels)
