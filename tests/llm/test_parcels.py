"""Tests that shuffle blocks route every pair to its bucket in a single shuffle, regardless of the bucket count."""

from collections import Counter

import numpy as np

from skyledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketRouter,
    iter_buckets,
    decode_shuffle_blocks,
)
from skyledger.llm.tasks import map_batches


def sent(spark, routes: BucketRouter, n_pairs: int, senders: int):
    """Build shuffle blocks of ``(n, -n)`` pairs, each with bucket ``7_919 * n % routes.buckets`` and kind ``n % 2``."""

    def encode_partition(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        for kind in (0, 1):
            keys = ids[ids % 2 == kind]
            yield from routes.send(
                np.column_stack([keys, -keys]),
                (7_919 * keys % routes.buckets).astype(np.uint64),
                kind,
            )

    return map_batches(
        spark.range(n_pairs, numPartitions=senders),
        encode_partition,
        SHUFFLE_BLOCK_SCHEMA,
    )


def test_routes_each_pair_to_its_bucket_exactly_once(spark):
    router = BucketRouter(11)
    shuffled_batches = (
        router.gather(sent(spark, router, 500, senders=5)).toArrow().to_batches()
    )
    actual = Counter(
        (bucket, kind, *pair)
        for bucket, runs in enumerate(iter_buckets(shuffled_batches))
        for kind, blocks in runs
        for pair in decode_shuffle_blocks(blocks).tolist()
    )
    assert actual == Counter((7_919 * n % 11, n % 2, n, -n) for n in range(500))


def test_blocks_have_final_bucket_id_with_millions_of_buckets(spark):
    router = BucketRouter(4_000**2)
    blocks = sent(spark, router, 5_000, senders=3).toArrow()
    actual = Counter(
        (bucket, *pair)
        for index, bucket in enumerate(blocks["bucket"].to_pylist())
        for pair in decode_shuffle_blocks(blocks[index : index + 1]).tolist()
    )
    assert actual == Counter((7_919 * n % router.buckets, n, -n) for n in range(5_000))
