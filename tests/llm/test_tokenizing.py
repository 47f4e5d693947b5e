"""Tests for per-word encoding against the reference tokenizer's encoding of full texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import tokenizing
from quayside.llm.tokenizing import CachingTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, get_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000.,'!#/|<0aZÉßÿ×İΣ\u0301映😀",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def assert_same_ids(tokenizer, reference_tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return CachingTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_matches_reference_tokenizer_on_arbitrary_text(pair, texts):
    assert pair[0].by_word
    assert_same_ids(*pair, texts)


def test_matches_reference_tokenizer_when_cache_is_full(pair, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 0)
    latin1_text = " ".join(f"a{chr(code_point)}b" for code_point in range(256))
    assert_same_ids(*pair, [*EDGE_CASE_TEXTS[1:], latin1_text, generate_text(1, 5000)])


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = CachingTokenizer(json.dumps(config))
    assert not tokenizer.by_word
    assert_same_ids(
        tokenizer, Tokenizer.from_str(json.dumps(config)), EDGE_CASE_TEXTS[1:]
    )
