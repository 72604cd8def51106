"""Word shingles against plain Python on made-up texts."""

import numpy as np
import pytest

from tallyhouse.llm.shingles import BLOCK, Shingler


def plain(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


LONG = " ".join(str(i * 7919 % 100003) for i in range(100_000))


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "a", "A b", "a b c d e\n", "x\x1cy z", "\u00e9 \u00c9 " * 9, "w " * 200_000,
    "z" * (2 * BLOCK) + " a b c d e f", LONG])
def test_as_many_hashes_as_distinct_shingles(text):
    assert len(Shingler().hashes(text)) == len(plain(text))


def test_case_white_space_and_place_do_not_matter():
    shingler = Shingler()
    assert (shingler.hashes("One two  THREE\nfour five") == shingler.hashes(" one TWO three four\tfive ")).all()
    across_blocks = LONG[BLOCK - 500:BLOCK + 500].split(" ", 1)[1].rsplit(" ", 1)[0]
    assert np.isin(shingler.hashes(across_blocks), shingler.hashes(LONG)).all()
