"""Deduplication of feed messages, so that redelivered messages are processed only once."""

from pyspark.sql import DataFrame


def deduplicate_new_messages(
    messages: DataFrame, applied: DataFrame | None
) -> DataFrame:
    """Return one row for each message whose id is not already in ``applied``.

    Redeliveries are exact duplicates, so select the required columns first: only those are
    shuffled, and even a heavily duplicated message is deduplicated within each task beforehand.
    """
    if applied is None or "message_id" not in applied.columns:
        return messages.distinct()
    return messages.distinct().join(
        applied.select("message_id"), "message_id", "left_anti"
    )
