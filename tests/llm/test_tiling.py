"""Greedy string tiling against marking the longest common run again and again."""

import random
import time

import numpy as np

from ledgerspark.llm.decontamination import string_tiles


def plain_tiles(item, text, least):
    """Lengths of the tiles: the longest run that both have unmarked, leftmost in the text and then in the item."""
    free_a, free_b, lengths = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for j in range(len(text)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return lengths
        free_a[i : i + n] = free_b[j : j + n] = [False] * n
        lengths.append(n)


def test_tiles_equal_marking_the_longest_run():
    rng = random.Random(6)
    for _ in range(150):
        item = [rng.randint(1, 6) for _ in range(rng.randint(0, 30))]
        text = [rng.randint(1, 6) for _ in range(rng.randint(0, 20))] + item[10:25] + item[:8]
        tiles = string_tiles(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert [t[2] for t in tiles] == plain_tiles(item, text, 3)
        assert all(item[i : i + n] == text[j : j + n] for i, j, n in tiles)


def test_long_edited_items_are_tiled_quickly():
    item = np.random.default_rng(1).integers(0, 2**60, 2000).astype(np.uint64)
    text = item.copy()
    text[::40] = 1
    start = time.process_time()
    assert sum(t[2] for t in string_tiles(item, text, 5)) == 1950
    assert time.process_time() - start < 3
