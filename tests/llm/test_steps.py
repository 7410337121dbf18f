import pyarrow as pa

from tallyhouse.llm.steps import STEP_SETTINGS, materialize
from tests.support import rows


def test_materialize_limits_arrow_batch_size_and_restores_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes], "texts": [len(batch)]})

    original_config = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    texts = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    batch_stats = rows(
        materialize(texts.mapInArrow(measure_batches, "bytes bigint, texts bigint"))
    )
    assert max(size for size, _ in batch_stats) < 5_000_000
    assert sum(count for _, count in batch_stats) == 200
    assert {name: spark.conf.get(name) for name in STEP_SETTINGS} == original_config
