"""Fault injection for simulating a process crash at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.storage import files


@contextmanager
def stopped_at_load(number: int, *, recorded: bool = False) -> Iterator[None]:
    """Inject a failure after load ``number`` writes its tables, and expect the block to raise.

    ``recorded`` controls whether the load is committed before the failure. In either case, a
    streaming query has not yet checkpointed its progress and will replay the batch.
    """
    original_publish = files.publish_text

    def publish_or_fail(spark, path: str, text: str) -> None:
        should_fail = path.endswith(f"{number:010d}.json")
        if recorded or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise InterruptedError("planned stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_text", publish_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="planned stop"
        ):
            yield
