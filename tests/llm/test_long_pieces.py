"""Token counts of texts with very long stretches in which no piece begins."""

from __future__ import annotations

import random
import time

import pytest
from tokenizers import Tokenizer

from tabsift.llm import token_counts


@pytest.fixture(scope="module")
def counters():
    path = token_counts.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        return token_counts.Transducer(file.read()), Tokenizer.from_file(path)


def test_long_stretches_equal_the_library(counters):
    transducer, library = counters
    rng = random.Random(1)
    texts = ["a" * 5000, "ab" * 3001, "=" * 4097, "-" * 129, " " * 3000 + "x", "\n" * 2000, "日本語" * 900, "0" * 3000]
    texts += ["".join(rng.choices("etaoinshr", k=n)) for n in (127, 128, 129, 256, 257, 5000)]
    texts += ["".join(rng.choices("abAB", k=3000)), "the" * 2000 + " end", "é" * 2500, ""]
    assert transducer.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_one_endless_piece_takes_little_time(counters):
    begun = time.monotonic()
    counters[0].count(["ab" * 1_000_000])
    assert time.monotonic() - begun < 30
