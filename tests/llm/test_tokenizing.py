"""Test that token ids match those from the `tokenizers` library."""

import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from feedtally.llm.recipe import TOKENIZER_FILE
from feedtally.llm.tokenizing import load_tokenizer, token_count

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u180e\u2028\u3000'sa1é.",
    "'ll",
    "<|endoftext|>",
    "  ",
    "the",
]


def load_reference_tokenizer(filename=TOKENIZER_FILE):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


@pytest.fixture(scope="module")
def agree():
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    reference = load_reference_tokenizer()
    return (
        lambda text: list(tokenizer.encode(text))
        == reference.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
    ).map("".join)
)
def test_token_ids_match_reference_for_arbitrary_text(agree, text):
    assert agree(text)


def test_pretokenization_matches_reference_across_unicode_planes(agree):
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000]
    assert agree("".join(f"{chr(cp)}'s \n\n{chr(cp)}" for cp in code_points))


@pytest.mark.parametrize("ending", ["", "x", "<|endoftext|>"])
def test_handles_whitespace_run_over_a_million_characters(agree, ending):
    assert agree("a" + "\n" * 1_100_000 + ending)


def test_malformed_bytes_count_as_replacement_characters(spark):
    # Simulate corruption: the byte 0xFF never occurs in valid UTF-8.
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    malformed_text = expr("CAST(x'61FF62' AS STRING)")
    num_tokens = (
        spark.range(1).select(token_count(malformed_text, tokenizer)).first()[0]
    )
    assert num_tokens == len(tokenizer.encode("a\ufffdb"))


def test_tiktoken_rank_file_matches_reference():
    text = "Größe isn't  everything\n\n42"
    token_ids = load_tokenizer("byte_bpe_50k.tiktoken").encode(text)
    assert list(token_ids) == load_reference_tokenizer().encode(text).ids


def test_other_tokenizer_types_match_reference():
    filename = "word_bpe_49k.json"
    text = "Lower  CASE, no spaces"
    assert (
        list(load_tokenizer(filename).encode(text))
        == load_reference_tokenizer(filename).encode(text).ids
    )
