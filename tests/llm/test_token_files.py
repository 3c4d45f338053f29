"""Round-trip tests checking that token files exactly match the reference tokenizer's output."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickflow.llm import tokenizing
from clickflow.llm.token_files import read_token_files, write_token_files
from clickflow.llm.tokenizing import Encoder
from tests.llm.corpora import (
    documents,
    in_any_order,
    generate_text,
    generate_corpus_rows,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0.,'!<|>7ΣİÉßJ̌́\0",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(get_tokenizer_path(BY_WORD)).read_text(encoding="utf-8"))


def assert_encoding_matches_reference(encoder: Encoder, texts: list[str]) -> None:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_word_level_encoding_matches_reference(encoder, texts):
    assert encoder.is_by_word
    assert_encoding_matches_reference(encoder, texts)


def test_word_cache_overflow_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 200)
    small_cache_encoder = Encoder(encoder.definition)
    rng = random.Random(0)
    for num_words in (5, 5, 300, 10, 10, 40):
        assert_encoding_matches_reference(
            small_cache_encoder, [generate_text(rng, num_words).title()]
        )


@pytest.mark.parametrize(
    "name, end_id, dtype", [(BY_WORD, 1, "<u2"), (BY_BYTE, 70_000, "<u4")]
)
def test_round_trip_returns_all_rows_in_order(spark, tmp_path, name, end_id, dtype):
    rows = [
        *generate_corpus_rows(seed=1, count=40),
        (77, generate_text(random.Random(1), 120_000)),
    ]
    output_dir = tmp_path / "my tokens"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        get_tokenizer_path(name),
        end_id,
        shards=5,
    )
    # Simulate an orphaned file left by a task that lost its executor.
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"cut off")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert in_any_order((row.doc_id, row.ids) for row in stored_rows) == in_any_order(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)

    shards = spark.read.parquet(str(output_dir / "manifest")).orderBy("shard").collect()
    token_ids = np.concatenate(
        [np.memmap(output_dir / f"{s.name}.tokens", dtype, "r") for s in shards]
    )
    assert len(shards) == 5 and len(token_ids) == sum(
        row.n_tokens for row in stored_rows
    )
    for row in stored_rows:
        assert token_ids[row.start : row.start + row.n_tokens].tolist() == row.ids
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    for shard in shards:
        offsets = np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")
        shard_rows = stored_rows[
            shard.first_document : shard.first_document + shard.documents
        ]
        assert (shard.first_token + offsets[:-1]).tolist() == [
            row.start for row in shard_rows
        ]


def test_empty_table_writes_empty_manifest_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_tokenizer_path(BY_WORD), 1
    write_token_files(*args)
    assert not read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
