"""Replay recorded events through a streaming job, unchanged and in arrival order.

Events are delivered in batches. After each one the job starts, catches up from its checkpoint and
stops. The topics and queues are temporary and exist only during the replay.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.uploads import get_first_uploads, get_latest_uploads
from marketbars.runtime import (
    materialize,
    new_folder,
    scratch_space,
    repartition_if_small,
)
from marketbars.sources.buckets import Buckets
from marketbars.sources.dataset import (
    NOTIFICATION_SCHEMA,
    REQUEST_SCHEMA,
    UPLOAD_LOG_SCHEMA,
)
from marketbars.sources.inbox import Inbox, OrderedInbox
from marketbars.sources.topics import FolderTopic

NUM_BATCHES = 3

StreamJob = Callable[..., StreamingQuery]


def compute_batch_boundaries(
    df: DataFrame, time_column: str, waves: int = NUM_BATCHES
) -> list[int]:
    """Return boundaries, in epoch microseconds, for up to ``waves`` batches of similar size."""
    quantiles = [i / waves for i in range(1, waves)]
    (cuts,) = df.agg(
        F.percentile_approx(F.unix_micros(time_column), quantiles, 100)
    ).first()
    return sorted(set(cuts or ()))


def split_into_batches(
    df: DataFrame, time_column: str, cuts: Sequence[int]
) -> Iterator[DataFrame]:
    """Split rows into consecutive, non-overlapping batches at the time boundaries in ``cuts``."""
    remaining_df = df
    for boundary in cuts:
        is_before_boundary = F.col(time_column) < F.timestamp_micros(F.lit(boundary))
        yield remaining_df.filter(is_before_boundary)
        remaining_df = df.filter(~is_before_boundary)
    yield remaining_df


def replay_messages(
    messages: DataFrame, job: StreamJob, cuts: Sequence[int] | None = None
) -> None:
    """Publish messages to a topic in batches, running ``job(messages)`` after each one."""
    spark = messages.sparkSession
    cuts = compute_batch_boundaries(messages, "published_at") if cuts is None else cuts
    with scratch_space(spark):
        topic = FolderTopic(spark, new_folder(spark, "topic"))
        for batch in split_into_batches(messages, "published_at", cuts):
            topic.publish(batch)
            job(topic.subscribe()).awaitTermination()


def replay_messages_with_requests(
    messages: DataFrame, requests: DataFrame, job: StreamJob
) -> None:
    """Replay both inputs through ``job(messages, requests)`` with shared batch boundaries."""
    spark = messages.sparkSession
    cuts = compute_batch_boundaries(messages, "published_at")
    order = ("requested_at", "request_id")
    message_batches = split_into_batches(messages, "published_at", cuts)
    with scratch_space(spark):
        topic = FolderTopic(spark, new_folder(spark, "topic"))
        request_inbox = OrderedInbox(
            spark, new_folder(spark, "requests"), REQUEST_SCHEMA, order
        )
        for message_batch, request_batch in zip(
            message_batches, split_into_batches(requests, "requested_at", cuts)
        ):
            topic.publish(message_batch)
            request_inbox.deliver(request_batch)
            job(topic.subscribe(), request_inbox.stream()).awaitTermination()


def replay_notifications(notifications: DataFrame, job: StreamJob) -> None:
    """Enqueue notifications in batches, running ``job(notifications)`` after each one."""
    spark = notifications.sparkSession
    with scratch_space(spark):
        queue = Inbox(spark, new_folder(spark, "queue"), NOTIFICATION_SCHEMA)
        for batch in split_into_batches(
            repartition_if_small(notifications, NUM_BATCHES),
            "sent_at",
            compute_batch_boundaries(notifications, "sent_at"),
        ):
            queue.deliver(batch)
            job(queue.stream()).awaitTermination()


def replay_uploads_with_notifications(
    uploads: DataFrame, notifications: DataFrame, job: StreamJob
) -> None:
    """Replay both inputs through ``job(uploads, notifications)`` with shared batch boundaries."""
    spark = uploads.sparkSession
    cuts = compute_batch_boundaries(uploads, "uploaded_at")
    upload_batches = split_into_batches(
        uploads.select("version_id", "uploaded_at"), "uploaded_at", cuts
    )
    with scratch_space(spark):
        upload_log = OrderedInbox(
            spark, new_folder(spark, "uploads"), UPLOAD_LOG_SCHEMA, ["uploaded_at"]
        )
        queue = OrderedInbox(
            spark, new_folder(spark, "queue"), NOTIFICATION_SCHEMA, ["sent_at"]
        )
        for upload_batch, notification_batch in zip(
            upload_batches, split_into_batches(notifications, "sent_at", cuts)
        ):
            upload_log.deliver(upload_batch)
            queue.deliver(notification_batch)
            job(upload_log.stream(), queue.stream()).awaitTermination()


def replay_uploads(objects: DataFrame, buckets: Buckets, job: StreamJob) -> None:
    """For each batch, upload new objects, run ``job()``, then apply the batch's overwrites."""
    first_uploads = get_first_uploads(objects)
    overwrites = objects.join(first_uploads.select("version_id"), "version_id", "anti")
    cuts = compute_batch_boundaries(objects, "uploaded_at")
    batches = (
        split_into_batches(materialize(df), "uploaded_at", cuts)
        for df in (first_uploads, overwrites)
    )
    with scratch_space(objects.sparkSession):
        for upload_batch, overwrite_batch in zip(*batches):
            buckets.upload(upload_batch)
            job().awaitTermination()
            buckets.upload(get_latest_uploads(overwrite_batch))
