import pytest

LONG = "The quick brown fox jumps over the lazy dog again. " * 4000
#: Names that operators use for columns of their own.
CLASHES = ["id", "content", "hash", "slice", "row", "bits", "component_id", "leaf", "part", "tokens", "found", "score", "keep_id", "text_"]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Made-up documents with null, empty, very long, repeated and mixed-script texts."""
    texts = [None, "", " ", LONG, LONG, "same text", "same text", "same text", "Same text", "x" * 5000]
    texts += ["日本語 текст 😀 é é", "a  b\t c \n d", "<|endoftext|> inside", "don't we're ▁▁a ▁", "123 4567\r\n\r\n a", "ΣΑΣ ΟΔΟΣ İstanbul", "\x00 a\x85b \x1c"]
    return [(n, text) for n, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as a table with extra columns whose names clash with the operators' own."""
    rows = [(n, text, None if n % 5 == 0 else "en", f"src{n % 2}", len(text or ""), *["x"] * len(CLASHES)) for n, text in odd_texts]
    columns = ", ".join(f"{c} string" for c in CLASHES)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {columns}")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
