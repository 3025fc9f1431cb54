import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwise.llm.words import Words, iter_chunks
from tests.llm.corpus import words

TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x0c\r\x00\x1c\x85\xa0aAbé字🙂", "abcdefgh", "q" * 60]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_words_match_reference_and_map_one_to_one_to_hashes(texts, fold_case):
    actual = Words(pa.array(["cut off", *texts], pa.string())[1:], fold_case)
    expected = [word for text in texts for word in words(text, fold_case)]
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert actual.spelled(slice(None)) == expected
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_windows_do_not_cross_document_boundaries(texts, width):
    _, hashes = Words(pa.array(texts, pa.string())).windows(width)
    tokenized_texts = [words(text) for text in texts]
    expected = [
        tuple(tokens[i : i + width])
        for tokens in tokenized_texts
        for i in range(len(tokens) - width + 1)
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_chunking_does_not_split_documents():
    texts = ["a" * 30, None, "b" * 500, "", "c" * 60, "d" * 60]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], size=100))
    assert (
        len(chunks) > 2
        and [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    )
