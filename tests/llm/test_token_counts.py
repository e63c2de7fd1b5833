"""Token counts equal the library's, for whole texts and for every prefix."""

import tokenizers

from flightdeck.llm import token_counts
from flightdeck.llm.shared import tokenizer_file

VOCABULARY = "word_bpe_49k.json"


def _library():
    library = tokenizers.Tokenizer.from_file(tokenizer_file(VOCABULARY))
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_whole_texts_are_counted_as_the_library_does(odd_documents, odd_texts, no_documents):
    count = _library()
    found = token_counts.count_tokens(odd_documents, tokenizer_file(VOCABULARY))
    expected = [(n, len((t or "").encode()), count(t or ""), count(t or "") > 2048) for n, t in odd_texts]
    assert sorted(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(no_documents, tokenizer_file(VOCABULARY)).count() == 0


def test_every_prefix_has_its_exact_count_and_answers_budgets(spark):
    count = _library()
    texts = ["unbelievable antidisestablishmentarianism", "don't we're  x", "", "a<|endoftext|>b", "ΟΔΟΣ straße 12 ab", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = token_counts.prefix_counts(docs, tokenizer_file(VOCABULARY))
    assert {r.doc_id: r.counts for r in counts.collect()} == {
        n: [count(t[:i]) for i in range(1, len(t) + 1)] for n, t in enumerate(texts)
    }
    for budget in (0, 1, 3):
        expected = {n: max([i for i in range(1, len(t) + 1) if count(t[:i]) <= budget], default=0) for n, t in enumerate(texts)}
        assert {r.doc_id: r.n_chars for r in token_counts.longest_prefix(counts, budget).collect()} == expected
