"""Token ids and counts equal the library's for every character, alone and before an ending."""

import sys

import numpy as np
import pytest

from flightdeck.llm.shared import tokenizer_file
from flightdeck.llm.token_counts import PrefixCounter
from flightdeck.llm.token_files import ByteLevelEncoder

CHARACTERS = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]


def _texts(ending):
    """All characters in texts of 500 words, so that a text differs where one of its words does."""
    words = [c + ending for c in CHARACTERS]
    return [" ".join(words[n : n + 500]) for n in range(0, len(words), 500)]


@pytest.mark.parametrize("ending", ["", "'t"])
def test_every_character(ending):
    encoder, counter = ByteLevelEncoder(tokenizer_file("byte_bpe_50k.json")), PrefixCounter(tokenizer_file("word_bpe_49k.json"))
    texts = _texts(ending)
    ids, words = (x.library.encode_batch(texts, add_special_tokens=False) for x in (encoder, counter))
    assert [t[:3] for t, e in zip(texts, ids) if np.frombuffer(encoder.encode(t), np.int32).tolist() != e.ids] == []
    assert [t[:3] for t, e in zip(texts, words) if counter.total(t) != len(e.ids)] == []
