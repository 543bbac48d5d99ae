import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkmeter.llm import bpe
from inkmeter.llm.queries import VOCABULARY_FILE, load_vocabulary, token_digests
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    stored_rows,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's  THE café's 123 dogs!!!\r\n\tAnd e\u0301 \u0301x",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß 中文没有空格 👩\u200d👧 \xa0 \u2003 \x1c\x00 \x85 ½",
    "a" * 20_001,
    "ab" * 5_000 + " " * 300 + "=" * 999,
]


def load_reference_tokenizer(filename: str = VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def both(request):
    vocabulary = bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], request.param))
    return bpe.TextEncoder(vocabulary), load_reference_tokenizer(request.param)


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("aaeehnst '\n\n .,!1é\u0301AÉßªİ"), min_size=1, max_size=5
    )
)
def test_encoding_matches_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    assert encoder(pa.array(["skipped", *texts])[1:])[
        0
    ].to_pylist() == encode_with_reference(tokenizer, texts)


def test_cache_eviction_does_not_change_encoding(both, monkeypatch):
    encoder, tokenizer = both
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 10)
    for text in (generate_text(1, 500), "<|endoftext|>", generate_text(1, 600)):
        assert encoder(pa.array([text]))[0].to_pylist() == encode_with_reference(
            tokenizer, [text]
        )


def test_round_trip_on_edge_case_rows(spark, both):
    encoder, tokenizer = both
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (10 + i, text, "a")
            for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(2, 200_000)])
        ),
    ]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), encoder.vocabulary
    )
    expected_ids = encode_with_reference(tokenizer, [text for _, text, _ in rows])
    expected = [
        (row[0], ids, tokenizer.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(bpe.decode(encoded, encoder.vocabulary), expected)
    assert_rows_equal(
        bpe.round_trip(documents(spark, rows), encoder.vocabulary), expected
    )


def test_decoding_skips_null_and_unknown_ids(spark, both):
    encoder, tokenizer = both
    rows = [(None, "x"), ([], "x"), ([320, None, -1, 10**6, 127], "x")]
    encoded = table(spark, rows, "token_ids array<int>, decoded string")
    decoded = bpe.decode(encoded, encoder.vocabulary).select("decoded")
    assert_rows_equal(decoded, [("",), ("",), (tokenizer.decode([320, 127]),)])


def test_empty_table(spark):
    vocabulary = load_vocabulary()
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_reordered_merges(tmp_path):
    config = json.loads(load_reference_tokenizer().to_str())
    config["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="order of their merges"):
        bpe.Vocabulary.load(tmp_path / "reordered.json")


def test_token_digests_match_reference_on_sample_data(spark, small_data):
    tokenizer = load_reference_tokenizer()
    rows = stored_rows(small_data, "documents")
    expected = []
    for row, ids in zip(
        rows, encode_with_reference(tokenizer, [row["text"] for row in rows])
    ):
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_rows_equal(token_digests(spark, small_data), expected)
