"""Piece ids equal the library's, and decoding gives its text."""

import hashlib
import random

import pytest
import sentencepiece

from flightdeck.llm import pieces
from flightdeck.llm.shared import tokenizer_file

MODEL = "piece_bpe_32k.model"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_are_encoded_and_decoded_as_the_library_does(odd_documents, odd_texts, no_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    encode = lambda docs: pieces.encode_and_decode(docs, tokenizer_file(MODEL))
    expected = []
    for n, text in odd_texts:
        ids = library.encode(text or "", add_eos=True)
        expected.append((n, len(ids), _sha(" ".join(map(str, ids))), _sha(library.decode(ids))))
    assert sorted(map(tuple, encode(odd_documents).collect())) == expected
    assert encode(no_documents).count() == 0


@pytest.mark.parametrize("alphabet", ["ab ", "aeinrst", "the and  ", "0123 ,.", "éèß日本 a"])
def test_random_texts_backtrack_to_the_merged_result(alphabet):
    encoder, draw = pieces.PieceEncoder(tokenizer_file(MODEL)), random.Random(3)
    for size in [*range(1, 60), 400]:
        text = "".join(draw.choices(alphabet, k=size))
        assert encoder.encode(text) == encoder.library.encode(text, add_eos=True)
