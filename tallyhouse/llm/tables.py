"""Text corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.storage import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Tables in this size range are too large for one core but too small for Spark to split.
_REPARTITION_BYTES_RANGE = (4 * 2**20, 256 * 2**20)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to the declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.names)
        .to(schema)
    )


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files before work that costs far more than the shuffle."""
    spark = df.sparkSession
    input_files = df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(input_files) >= num_cores:
        return df
    exceeds_min, exceeds_max = (
        files.exceed(spark, input_files, limit) for limit in _REPARTITION_BYTES_RANGE
    )
    return df.repartition(num_cores) if exceeds_min and not exceeds_max else df
