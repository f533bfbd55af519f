"""Number of buckets that texts are dealt into when a task holds a bucket in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 64 << 20


def bucket_count(documents: DataFrame, per_partition: int, text_column: str = "text") -> int:
    """An odd number of buckets, enough for tasks and for buckets of about 64 MB of text.

    Small inputs get ``per_partition`` buckets for each shuffle partition; beyond that the
    number follows the size of the texts. It is odd so that ids with a regular step are
    dealt over all buckets.
    """
    least = per_partition * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return max(least, size // BUCKET_BYTES) | 1
