import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import words as module
from offerlake.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    TokenizedTexts,
    iter_text_chunks,
)
from tests.llm.corpora import tokenize

TEXT_FRAGMENTS = ["a", "B", "é", "😀", "\0", " ", " ", "\n", "\v", "-", "abcdefgh"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TEXTS, st.sampled_from([ALPHANUMERIC, NON_WHITESPACE]), st.integers(1, 4))
def test_shingle_hashes_match_iff_tokens_match(texts, pattern, width):
    tokenized = TokenizedTexts([text.encode() for text in texts], pattern, lower=True)
    expected = [tokenize(text, pattern) for text in texts]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    assert [
        tokenized.data[a:b].decode() for a, b in zip(tokenized.starts, tokenized.ends)
    ] == sum(expected, [])

    shingles = [
        tuple(tokens[i : i + width]) for tokens in expected for i in range(len(tokens))
    ]
    hashes = tokenized.shingles(width).tolist()
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_long_tokens_differing_at_any_position_have_distinct_hashes():
    variants = [
        b"a" * position + b"b" + b"a" * (2999 - position) for position in range(3000)
    ]
    assert len(np.unique(TokenizedTexts(variants, NON_WHITESPACE).hashes)) == len(
        variants
    )


def test_chunking_preserves_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(module, "CHUNK_BYTES", 4)
    chunks = list(
        iter_text_chunks(pa.array(["x", "ab", None, "cdefghi", "j"]).slice(1))
    )
    assert chunks == [[b"ab", b"", b"cdefghi"], [b"j"]]
