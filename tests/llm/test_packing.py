"""Token ids of texts with unusual characters between words."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tabsift.llm import packing


def test_ids_equal_the_library_whatever_stands_between_words():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition), packing.WordTokens(definition)
    between = [*map(chr, range(0x100)), *" ᠎  ​    ⁠　﻿"]
    for text in [f"a{c}b {c} c{c}" for c in between]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
