import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptide.llm import bpe, queries
from shoptide.llm.automaton import compile_merges
from shoptide.llm.tables import TOKENIZER_VERSION, load_corpus_tokenizer
from shoptide.llm.texts import Texts
from tests.llm.support import make_documents, executed_plan, random_text
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"'stmdS a1²!\n\t\x1c\x85\xa0　é語😀́",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / f"{TOKENIZER_VERSION}.json")
    )


def assert_encoding_matches(library, tokenizer, texts):
    ids = tokenizer.encode(Texts.of([text.encode() for text in texts]))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, tokenizer, texts):
    assert_encoding_matches(library, tokenizer, texts)


def test_encoding_matches_reference_for_token_pairs(library, tokenizer):
    rng = random.Random(1)
    texts = [library.decode([token, rng.randrange(50_256)]) for token in range(50_256)]
    assert_encoding_matches(library, tokenizer, texts)


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    alphabet = b"abc"[: 1 + seed % 3]
    for _ in range(25):
        left, right = rng.choices([*alphabet * 2, *range(256, len(vocab))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word):
        text = word.decode()
        for left, right, merged in merges:
            text = text.replace(chr(left) + chr(right), chr(merged))
        return list(map(ord, text))

    words = Texts.of(
        [bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(300)]
    )
    tokens, bounds = compile_merges(vocab, merges).encode(
        np.frombuffer(words.data, np.uint8), words.bounds
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(apply_merges, words)
    )


def test_corpus_round_trip_matches_reference(spark, corpus, corpus_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(corpus.select("doc_id", "text")):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    result = queries.token_round_trip(spark, corpus_dir)
    assert collect_sorted_rows(result) == expected
    assert "Exchange" not in executed_plan(result)


def test_encodes_edge_case_documents(spark, library, tokenizer):
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "a" * 50_001),
        (5, random_text(1, 300_000)),
    ]
    rows += [(6, " " * 5000), (7, "<|endoftext|>")]
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    df = make_documents(spark, rows)
    assert (
        collect_sorted_rows(
            bpe.encode_documents(df.coalesce(1), tokenizer, decode_again=True)
        )
        == expected
    )
    assert collect_sorted_rows(df.select("doc_id", bpe.token_count(tokenizer))) == [
        (row[0], len(row[1])) for row in expected
    ]
    assert (
        collect_sorted_rows(bpe.encode_documents(make_documents(spark, []), tokenizer))
        == []
    )


def test_decoding_matches_reference_for_arbitrary_ids(spark, library, tokenizer):
    rng = random.Random(1)
    id_lists = [
        [],
        [50_256, 15_496, 99_999],
        *(rng.choices(range(300), k=12) for _ in range(200)),
    ]
    df = spark.createDataFrame(
        [(-2, None), (-1, [None, -5, 64]), *enumerate(id_lists)],
        "n int, token_ids array<int>",
    )
    expected = [
        None,
        "a",
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
    ]
    assert [
        text
        for _, text in collect_sorted_rows(df.select("n", bpe.decode_tokens(tokenizer)))
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.from_file(
            Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
        )
