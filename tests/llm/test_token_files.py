"""Token files hold what the library gives, in document order, and can be read selectively."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from flightdeck.llm import token_files
from flightdeck.llm.shared import tokenizer_file

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def written(odd_documents, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "ids")
    token_files.write_token_files(odd_documents, path, tokenizer_file(VOCABULARY))
    return path


def _expected(texts):
    library = tokenizers.Tokenizer.from_file(tokenizer_file(VOCABULARY))
    return [(n, np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")) for n, text in texts]


def test_files_hold_every_text_in_order(spark, written, odd_texts):
    start, expected = 0, []
    for n, ids in _expected(odd_texts):
        expected.append((n, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_digests(spark, written).collect())) == expected
    starts = token_files.document_starts(spark, written)
    assert sorted(map(tuple, starts.collect())) == [row[:3] for row in expected]


def test_selected_documents_are_read_alone(spark, written, odd_texts):
    chosen = token_files.read_tokens(spark, written, 5, 6)
    assert {r.doc_id: r.tokens for r in chosen.collect()} == {n: ids.tolist() for n, ids in _expected(odd_texts)[5:7]}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,5)" in plan and "n_tokens" not in plan


def test_files_have_page_indexes_and_encoded_ids(written):
    groups = [pq.ParquetFile(f.path).metadata for f in pq.ParquetDataset(written).fragments]
    columns = [m.row_group(0).column(i) for m in groups if m.num_row_groups for i in range(m.num_columns)]
    assert columns and all(c.has_offset_index for c in columns)
    ids = [c for c in columns if c.path_in_schema.startswith("tokens")]
    assert all({"RLE_DICTIONARY", "DELTA_BINARY_PACKED"} & set(c.encodings) for c in ids)


def test_repeated_and_null_ids_and_empty_tables(spark, no_documents, work_dir):
    rows = spark.createDataFrame([(1, "b"), (1, "b"), (1, "a"), (None, "first")], "doc_id long, text string")
    token_files.write_token_files(rows, f"{work_dir}/odd", tokenizer_file(VOCABULARY))
    found = sorted(token_files.token_digests(spark, f"{work_dir}/odd").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (1, 2, 2), (1, 4, 2), (1, 6, 2)]
    token_files.write_token_files(no_documents, f"{work_dir}/none", tokenizer_file(VOCABULARY))
    assert token_files.token_digests(spark, f"{work_dir}/none").count() == 0
