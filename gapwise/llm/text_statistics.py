"""Per-document text statistics used as features by the quality rules and classifiers."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gapwise.llm.arrays import GOLDEN_GAMMA, interval_mask, row_sums, find_run_bounds
from gapwise.llm.words import Words, iter_chunks

REPEAT_WINDOW = 5
STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_exclamations": "exclamation and question marks",
    "n_short_words": "words of up to three bytes that start with a letter, as function words are",
    "n_plain_words": "words that start with a letter and end in a small one, but for a stop",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_repeat_words": "words in a five-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
}


def _byte_mask(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    byte_values = np.arange(256)
    return (
        np.isin(byte_values, list(characters.encode()))
        | (byte_values > 127) & beyond_ascii
    )


_CHARACTER_CLASSES = {
    # In UTF-8, every code point has exactly one non-continuation byte.
    "word_chars": ~_byte_mask(string.whitespace) & (np.arange(256) >> 6 != 0b10),
    "n_symbols": _byte_mask("#*$%&|<>"),
    "n_capitals": _byte_mask(string.ascii_uppercase),
    "n_digits": _byte_mask(string.digits),
    "n_exclamations": _byte_mask("!?"),
}
# Treat non-ASCII characters as lowercase letters to avoid penalizing other scripts.
_LETTER_MASK = _byte_mask(string.ascii_letters, beyond_ascii=True)
_LOWERCASE_MASK = _byte_mask(string.ascii_lowercase, beyond_ascii=True)
_PUNCTUATION_MASK = _byte_mask(".,;:!?")


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the counts in ``STATISTICS``. All are 0 for null or empty text."""
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return arrow_udf(_compute_statistics, f"struct<{fields}>")(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    batches = []
    for chunk in iter_chunks([pa.record_batch({"text": texts})]):
        words = Words(chunk["text"])
        counts = (
            _compute_character_statistics(words)
            | _compute_word_statistics(words)
            | _compute_repeat_statistics(words)
            | _compute_line_statistics(words)
        )
        batches.append(pa.record_batch({name: counts[name] for name in STATISTICS}))
    return pa.concat_batches(batches).to_struct_array()


def _compute_character_statistics(words: Words) -> dict[str, np.ndarray]:
    texts = np.split(words.data, words.text_bounds[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in texts])
    return {
        name: histograms[:, mask].sum(axis=1)
        for name, mask in _CHARACTER_CLASSES.items()
    }


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    starts_with_letter = _LETTER_MASK[words.data[words.starts]]
    last_byte_indices = words.ends - 1 - _PUNCTUATION_MASK[words.data[words.ends - 1]]
    return {
        "n_words": words.counts,
        "n_short_words": row_sums(
            starts_with_letter & (words.ends - words.starts <= 3), words.bounds
        ),
        "n_plain_words": row_sums(
            starts_with_letter & _LOWERCASE_MASK[words.data[last_byte_indices]],
            words.bounds,
        ),
    }


def _compute_repeat_statistics(words: Words) -> dict[str, np.ndarray]:
    row_indices = words.owners.view(np.uint64)
    word_keys = row_indices << 40 | words.hashes >> 24
    window_starts, window_keys = words.windows(REPEAT_WINDOW)
    window_keys += row_indices[window_starts] * GOLDEN_GAMMA
    order = np.argsort(window_keys)
    frequencies = np.diff(find_run_bounds(window_keys[order]))
    repeat_starts = window_starts[order[np.repeat(frequencies > 1, frequencies)]]
    in_repeat = interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))

    def count_runs_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(find_run_bounds(values), words.bounds))

    return {
        "n_distinct_words": count_runs_per_text(np.sort(word_keys)),
        "n_stutters": words.counts - count_runs_per_text(word_keys),
        "n_repeat_words": row_sums(in_repeat, words.bounds),
    }


def _compute_line_statistics(words: Words) -> dict[str, np.ndarray]:
    line_offsets = np.concatenate(([0], np.flatnonzero(words.data == ord("\n")) + 1))
    buffers = [None, pa.py_buffer(line_offsets), pa.py_buffer(words.data)]
    lines = pa.Array.from_buffers(pa.large_binary(), len(line_offsets) - 1, buffers)
    nonblank_lines = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, line_offsets))
    )
    row_indices = (
        np.searchsorted(words.text_bounds, line_offsets[nonblank_lines], side="right")
        - 1
    )
    distinct_keys = np.unique(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()[nonblank_lines]
    )
    n_lines = np.bincount(row_indices, minlength=len(words.counts))
    n_distinct = np.bincount(distinct_keys >> 32, minlength=len(words.counts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
