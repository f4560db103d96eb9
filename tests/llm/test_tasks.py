"""Test the size of the Arrow batches passed to Python workers."""

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_batches


@pytest.mark.parametrize(("own_bound", "most_texts"), [(None, 4), ("2m", 2)])
def test_map_batches_limits_bytes_per_batch(spark, own_bound, most_texts):
    session = spark.newSession()
    if own_bound:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_bound)
    texts = session.range(20, numPartitions=1).select(F.repeat(F.lit("a"), 1 << 20))
    batch_sizes = map_batches(
        texts, lambda batches: [[[len(batch) for batch in batches]]], "texts long"
    )
    assert tuple(batch_sizes.agg(F.sum("texts"), F.max("texts")).first()) == (
        20,
        most_texts,
    )
