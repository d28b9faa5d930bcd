"""Tests that tasks decode replies in chunks, so memory stays bounded at any batch size. The replies are synthetic."""

import json
import tracemalloc

import pyarrow as pa

from orderloom.functions import json_text

KEYS = list("abcdefg")


def test_decoding_peak_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(batch_size):
        replies = pa.array([json.dumps([{"a": "cabbage", "b": 12}] * 50)] * batch_size)
        tracemalloc.start()
        try:
            assert (
                sum(
                    len(chunk) for chunk in json_text._decode_in_chunks([replies], KEYS)
                )
                == batch_size
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1500) < min(1.5 * measure_peak_memory(300), 8e6)
