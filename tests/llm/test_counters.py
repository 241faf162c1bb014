"""Test tree aggregation of sparse counters at various depths against direct sums."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpus import TEXT_SCHEMA, table, text, collect_tuples
from tickledger.llm import counters
from tickledger.llm.counters import Tier, unpack_levels
from tickledger.llm.jaccard import jaccard_components
from tickledger.llm.substrings import remove_repeated_passages


@pytest.mark.parametrize(
    ("width", "tier"),
    [
        (2**10, Tier(8, 8, 2)),
        (2**11, Tier(9, 8, 2)),
        (2**14, Tier(12, 8, 2)),
        (2**47, None),
    ],
    ids=["one tier", "two tiers", "three tiers", "as wide as for 100 TB"],
)
def test_each_sender_receives_levels_for_counters_it_updated(spread, width, tier):
    tier, rng = tier or Tier.first(width), np.random.default_rng(0)
    counter_ids = np.unique([0, width - 1, *rng.integers(width, size=60)])
    counts = rng.choice(
        [0, 1, 2, 255], p=[0.85, 0.1, 0.02, 0.03], size=(21, len(counter_ids))
    )
    counts[:, 0], counts[7] = 200, 0
    updates = (
        tier.rows(sender, counter_ids[deltas > 0], deltas[deltas > 0])
        for sender, deltas in enumerate(counts)
    )
    updates_df = spread.createDataFrame(
        pa.concat_tables(updates).combine_chunks(), tier.schema
    )
    responses = tier.answers(updates_df).toArrow()
    for sender, deltas in enumerate(counts):
        expected = np.ceil(np.log2(counts.sum(axis=0)[deltas > 0]))
        assert (
            unpack_levels(responses.filter(pc.field("sender") == sender)).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize("width", [10**9, 10**12, 10**14])
def test_rows_per_sender_are_bounded_for_any_sketch_width(width):
    counter_ids = np.unique(np.random.default_rng(1).integers(width, size=10**6))
    assert (
        len(Tier.first(width).rows(0, counter_ids, np.ones_like(counter_ids)))
        <= 2**counters.FAN_BITS
    )


def test_deduplication_is_independent_of_merge_depth(spread, monkeypatch):
    texts = [f"{text(i % 9, 90)} {text(100 + i, i % 4)}" for i in range(30)] + [
        None,
        "",
        "ka",
    ]
    docs = table(spread, TEXT_SCHEMA, list(enumerate(texts)))

    def deduplicate():
        deduped_df = remove_repeated_passages(docs, block_bytes=1000)
        components_df = jaccard_components(docs, block_bytes=1000)
        return sorted(collect_tuples(deduped_df, "doc_id", "text")), sorted(
            collect_tuples(components_df, *components_df.columns)
        )

    single_tier_results = deduplicate()
    monkeypatch.setattr(counters, "SLAB_BITS", 9)
    monkeypatch.setattr(counters, "FAN_BITS", 2)
    assert deduplicate() == single_tier_results
