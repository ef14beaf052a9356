"""What one Python task holds while it reads many texts."""

import tracemalloc

import pyarrow as pa

from ledgerline.llm.words import SPACE_SEPARATED, hash_words, text_blocks


def test_words_of_many_texts_take_little_memory():
    texts = pa.record_batch({"text": [" ".join(f"w{i}x{n}" for n in range(300)) for i in range(3000)]})
    tracemalloc.start()
    try:
        n_words = sum(len(hash_words(data, offsets, SPACE_SEPARATED).hash) for _, data, offsets in text_blocks([texts]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_words == 3000 * 300
    assert peak < 60_000_000
