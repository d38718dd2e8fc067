"""Key salting to distribute the rows of a skewed key across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from remanso.functions.text import quoted


def compute_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in `[0, num_buckets)` that varies across a key's rows and is stable across task retries.

    The hash includes the input partition id so that identical rows are also distributed.
    """
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_cols), F.lit(num_buckets)
    ).cast("int")
