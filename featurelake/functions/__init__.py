"""Column expressions built from Spark's own functions (they stay in generated code)."""

from featurelake.functions.dates import strict_date, strict_timestamp
from featurelake.functions.buckets import bucket_index, bucket_label

__all__ = ["strict_date", "strict_timestamp", "bucket_index", "bucket_label"]
