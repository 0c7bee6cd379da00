import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmill.llm.batches import bounded
from promptmill.llm.words import split_words, rolling_hashes
from tests.llm.texts import plain_words, generate_text

TEXTS = st.lists(st.text("abAB1éÉж .,_\n 😀", max_size=30), max_size=6)


def word_strings(texts, words):
    return [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.owners(), words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_hashes_match_only_for_equal_words(texts, verbatim):
    words = split_words(texts, verbatim)
    expected = [text.split() if verbatim else plain_words(text) for text in texts]
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    assert [
        word if verbatim else word.lower() for word in word_strings(texts, words)
    ] == flat_words
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_hashes_are_independent_of_position_in_batch():
    long_text = generate_text(1, 60_000)
    batch_words = split_words([generate_text(2, 30_000), "", long_text, "end"])
    long_text_slice = slice(*batch_words.bounds[2:4])
    assert np.array_equal(
        batch_words.hashes[long_text_slice], split_words([long_text]).hashes
    )


def test_cjk_characters_are_tokenized_individually():
    texts = ["ab漢字かなcd"]
    assert word_strings(texts, split_words(texts)) == [
        "ab",
        "漢",
        "字",
        "か",
        "な",
        "cd",
    ]


def test_rolling_hashes_depend_on_word_order_but_not_position():
    hashes = rolling_hashes(split_words(["a b c a b c b a c"]).hashes, 3)
    assert hashes[0] == hashes[3] and len(set(hashes)) == 6


def test_splits_batches_by_byte_limit_without_losing_rows():
    batch = pa.record_batch({"text": ["x" * 10] * 50 + ["y" * 500] + ["z"] * 3})
    chunks = list(bounded([batch[:0], batch], 100))
    assert all(chunk.nbytes <= 100 or chunk.num_rows == 1 for chunk in chunks)
    assert pa.Table.from_batches(chunks).to_pydict() == batch.to_pydict()
