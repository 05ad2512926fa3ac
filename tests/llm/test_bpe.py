import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from stocktide.llm import queries
from stocktide.llm.bpe import (
    SHORT_WORD_BYTES,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    write_corpus,
)

TEXT_FRAGMENTS = strategies.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\x85",
        "é",
        "'s",
        "'",
        "a",
        "the",
        "7",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def assert_same_token_ids(tokenizer, reference, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in tokenizer.encode_batch(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(TEXT_FRAGMENTS | strategies.text()).map("".join), min_size=1
    )
)
def test_token_ids_match_reference_for_arbitrary_text(tokenizer, library, texts):
    assert_same_token_ids(tokenizer, library, texts)


def test_pretokenization_matches_reference_for_bmp_characters(tokenizer, library):
    code_points = [
        cp
        for cp in range(0x10000)
        if not 0xD800 <= cp < 0xF900 and not 0x3400 <= cp < 0x9F00
    ]
    assert_same_token_ids(
        tokenizer, library, [f"a{chr(cp)}'s  {chr(cp)} " for cp in code_points]
    )


def test_merges_match_reference_for_short_and_long_words(tokenizer, library):
    rng = random.Random(7)
    lengths = (SHORT_WORD_BYTES - 1, SHORT_WORD_BYTES, SHORT_WORD_BYTES + 1, 20_000)
    alphabets = ("a", " ", "=-", "etaoin", "01", "é語")
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    assert_same_token_ids(tokenizer, library, words)


def test_round_trip_query_digests_match_reference(spark, library, small_shop, tmp_path):
    texts = pq.read_table(f"{small_shop}/documents.parquet")["text"].to_pylist()
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a <|endoftext|> b", " ".join(texts)]),
        (None, "x"),
        (None, "x"),
    ]

    def compute_expected(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    actual = collect_sorted_rows(
        queries.token_round_trip(spark, write_corpus(tmp_path, documents=rows))
    )
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *compute_expected(text)) for doc_id, text in rows), key=repr
    )


def test_decoding_matches_reference_for_arbitrary_token_ids(spark, tokenizer, library):
    rng = random.Random(8)
    id_lists = [
        [],
        [50256, 10**6],
        *([rng.randrange(300) for _ in range(20)] for _ in range(100)),
    ]
    rows = [(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(id_lists)] + [
        (-1, None)
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "number int, token_ids binary").coalesce(1),
        tokenizer,
    )
    expected = dict(
        enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    ) | {-1: ""}
    assert dict(decoded_df.drop("token_ids").collect()) == expected


def test_output_columns_overwrite_conflicting_input_columns(spark, tokenizer):
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", [(1, "Hello world")]), "token_ids N_TOKENS decoded"
    )
    assert decode_documents(encode_documents(docs_df, tokenizer), tokenizer).first()[
        4:
    ] == (2, "Hello world")


def test_rejects_tokenizer_with_normalizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "lower.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="normalisation"):
        Tokenizer(str(tmp_path / "lower.json"))
