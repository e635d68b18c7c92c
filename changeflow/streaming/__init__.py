"""Checkpointed streaming jobs built from the batch operators.

Each job runs its micro-batches through ``foreachBatch``: the output of a
batch is written into that batch's own partition with dynamic overwrite, and
the consumer positions go to the offset ledger last. A restart resumes from
the checkpoint; a batch that was cut short is run again and replaces its
partial output, so records are neither lost nor repeated.
"""

import hashlib


def run_tag(checkpoint: str) -> str:
    """A name for one stream's batches, stable across restarts of the stream."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def start_options(trigger: str | None) -> dict:
    """``DataStreamWriter.trigger`` arguments: process what is there and stop
    (None), or run a batch at a fixed interval such as ``"5 seconds"``."""
    return {"availableNow": True} if trigger is None else {"processingTime": trigger}
