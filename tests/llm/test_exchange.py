"""Test aggregation by key across shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quotelake.llm.arrays import mix
from quotelake.llm.exchange import Inbox, combine_by_key, scatter


@pytest.mark.parametrize("buckets", [1, 7, 1_000_000])
def test_each_shard_receives_global_totals_in_key_order(spark, buckets):
    rng = np.random.default_rng(1)
    shards = [
        np.unique(mix(rng.zipf(1.5, size).astype(np.uint64)), return_counts=True)
        for size in (900, 1, 400, 0)
    ]
    totals = sum(
        (Counter(dict(zip(*shard, strict=True))) for shard in shards), Counter()
    )
    messages = pa.concat_tables(
        scatter(shard_id, buckets, *shard) for shard_id, shard in enumerate(shards)
    )

    responses = combine_by_key(spark.createDataFrame(messages), np.add).toArrow()
    for shard_id, (keys, _) in enumerate(shards[:-1]):
        assert Inbox(responses.filter(pc.field("recipient") == shard_id)).arrays[
            0
        ].tolist() == [totals[key] for key in keys]
