from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from mixfacts.llm.arrays import concat_binary_ranges
from mixfacts.llm.chunks import ChunkCache, build_word_split_table

BATCHES = st.lists(st.lists(st.text("ab \n.é", max_size=30), max_size=5), max_size=6)


def capitals(chunks):
    return pc.utf8_upper(chunks).cast(pa.binary())


@settings(deadline=None, database=None)
@given(BATCHES, st.sampled_from([0, 64, 2**16]), st.sampled_from([1, 7, 2**10]))
def test_cache_handles_slot_collisions_and_eviction(batches, cache_bytes, slots):
    with patch.multiple(
        "mixfacts.llm.chunks", CACHE_BYTES=cache_bytes, CACHE_SLOTS=slots
    ):
        cache = ChunkCache(capitals, pa.binary(), build_word_split_table())
        for texts in batches:
            actual = concat_binary_ranges(*cache.look_up(pa.array(texts, pa.string())))
            assert actual.to_pylist() == [text.upper().encode() for text in texts]
