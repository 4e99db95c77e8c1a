"""File-based model registry with a single published version.

Each model is saved under a unique name and never overwritten. A ledger records every promotion
decision and points to the published model, which stays usable if a run fails or is interrupted.
"""

import uuid
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallyhouse.storage.ledger import Ledger


class Candidate(NamedTuple):
    """A fitted model, its name in the registry and the copy reloaded from storage."""

    fitted: PipelineModel
    name: str
    reloaded: PipelineModel


class ModelRegistry:
    """Registry of the models stored under ``<base_dir>/return_model``."""

    def __init__(self, base_dir: str):
        self._folder = f"{base_dir}/return_model"
        self.ledger = Ledger(SparkSession.active(), f"{self._folder}/decisions")

    def stage(self, model: PipelineModel) -> Candidate:
        """Save a model with its encoding and scaling, without publishing it."""
        name = uuid.uuid4().hex
        model.write().save(f"{self._folder}/{name}")
        return Candidate(model, name, self.load(name))

    def decide(
        self, candidate: Candidate, promoted: bool = True, **figures: Any
    ) -> None:
        """Record a promotion decision. A ``promoted`` candidate replaces the published model."""
        published_name = (
            candidate.name if promoted else self.ledger.latest.get("published")
        )
        self.ledger.add(
            candidate=candidate.name,
            promoted=promoted,
            published=published_name,
            **figures,
        )

    def published(self) -> PipelineModel | None:
        """Load the published model from storage, or return ``None`` if there is none."""
        name = self.ledger.latest.get("published")
        return self.load(name) if name else None

    def load(self, name: str) -> PipelineModel:
        """Load a saved model by the name recorded in the ledger."""
        return PipelineModel.load(f"{self._folder}/{name}")


def load_model(base_dir: str) -> PipelineModel:
    """Load the published model from the registry in ``base_dir``."""
    if model := ModelRegistry(base_dir).published():
        return model
    raise FileNotFoundError(f"no model is published in {base_dir}")
