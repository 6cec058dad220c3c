"""Encoding over the trie against the library's own encoding and decoding."""

import hashlib
import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import byte_pairs as bp
from eventide.llm import sentence_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
if not os.path.exists(VOCABULARY):
    pytest.skip("TOKENIZER_DIR holds no vocabulary", allow_module_level=True)
LIBRARY = Tokenizer.from_file(VOCABULARY)
with open(VOCABULARY, "rb") as file:
    SPEC = file.read()
CODEC = bp.Codec(SPEC)

odd = ["  ", "'s", "'re", "the", "ing", "aaaa", "----", "é", "½", "中文", "\n", "\t", "\x1c", "\x85", "\xa0", "\u202f", "\u3000", "ಠ", "😀", "\0", "<|endoftext|>", "<|endof"]
texts = st.lists(st.sampled_from([" ", *odd]) | st.sampled_from("abest-=. ") | st.characters(exclude_categories=["Cs"]), max_size=30).map("".join)


def library_ids(text: str) -> list[int]:
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(texts)
def test_ids_and_decoded_text_equal_the_library(text):
    (ids,) = CODEC.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == library_ids(text)
    assert CODEC.decode(ids) == LIBRARY.decode(library_ids(text), skip_special_tokens=False) == text


def test_common_characters_split_like_the_library():
    for first, last in bp.COMMON:
        text = "".join(f"a{chr(i)}1{chr(i)} {chr(i)}!" for i in range(first, last + 1))
        assert CODEC.words.findall(text) == [text[a:b] for _, (a, b) in CODEC.splitter.pre_tokenize_str(text)]


def test_a_full_trie_or_cache_changes_nothing(monkeypatch):
    monkeypatch.setattr(bp, "TRIE_NODES", 5)
    monkeypatch.setattr(bp, "CACHED_WORDS", 3)
    codec = bp.Codec(SPEC)
    for text in ("one two three four", "two threes", "one fourth"):
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == library_ids(text)
        assert len(codec.known) <= 3


def test_vocabularies_with_other_rules_are_refused():
    spec = json.loads(SPEC)
    for change in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": None}, {"added_tokens": [spec["added_tokens"][0] | {"lstrip": True}]}):
        with pytest.raises(ValueError):
            bp.Codec(json.dumps(spec | change).encode())


def test_documents(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello  wörld \n", None), (3, "Hello  wörld \n", None), (4, "word " * 30000, "x"), (5, "a" * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    found = {r.doc_id: r for r in bp.token_digests(docs, sentence_pieces.read_model(spark, VOCABULARY)).collect()}
    for doc_id, text, _ in rows:
        ids = np.array(library_ids(text or ""), "<u4")
        row = found[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bp.encode(docs, SPEC).columns == ["doc_id", "text", "tokens"]
    assert bp.token_digests(docs.limit(0), SPEC).collect() == []
