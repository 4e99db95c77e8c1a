"""Streaming model inference on incoming orders."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.returns.models import score
from tallyhouse.plans.returns.registry import load_model
from tallyhouse.storage.loads import Table
from tallyhouse.streaming.dedupe import start_deduplicated_append
from tallyhouse.streaming.runtime import StreamConfig

SCORES = Table(
    "order_scores",
    "order_id string, scored boolean, probability double, prediction int",
    found_by=("order_id",),
    unique=True,
    large=True,
)


def start_scoring(setup: StreamConfig, model_dir: str) -> StreamingQuery:
    """Score each incoming order once with the model published in ``model_dir``.

    Orders have no timestamp, so the file modification time is used as the arrival time.
    """
    arrival_time = F.col("_metadata.file_modification_time")
    orders_df = setup.read("new_orders").withColumn("arrived_at", arrival_time)
    return start_deduplicated_append(
        setup, SCORES, score(load_model(model_dir), orders_df), F.col("arrived_at")
    )
