"""Word vectors are sums of their neighbours' index vectors."""

import numpy as np

from eventkeep.llm import quality


def test_adding_entries_equals_adding_whole_index_vectors():
    random = np.random.default_rng(3)
    words, beside = random.integers(0, 5, 400), random.integers(1, 1 << 62, 400)
    beside[::7] = 0  # Borders add nothing.
    wanted = np.zeros((5, quality.DIMENSIONS))
    for word, code in zip(words.tolist(), beside.tolist()):
        if code:
            wanted[word] += sum(part[code >> i * 12 & 4095] for i, part in enumerate(quality._INDEX))
    sums = np.zeros_like(wanted)
    quality.add_neighbours(sums, words, beside)
    np.testing.assert_array_equal(sums, wanted)
