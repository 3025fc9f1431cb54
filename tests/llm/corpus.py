"""Small synthetic corpora of edge-case documents for the tests."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key size count score kept node bucket shard block cut spans start end length place"
    " n_words quality votes statistics draw rank offset copies"
).split()

_SHORT_WORDS = "the of and to in is a it was on as at by".split()
_SYLLABLES = "ba ko mi ter on ül ré sen dor ach ing ma pel vi".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if fold else {}),
    )


def generate_prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(generate_word() + separator for separator in separators)
        .strip()
        .capitalize()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def generate_low_quality_text(rng: random.Random, variant: int) -> str:
    tokens = words(generate_prose(rng, rng.randint(40, 200)))
    return [
        " ".join(word + rng.choice("#$%&*") * 3 for word in tokens),
        " | ".join(word for word in tokens if len(word) > 3),
        " ".join([word.upper() + "!!" for word in tokens[:20]] * 4),
        " ".join(word for word in tokens[:3] for _ in range(40)),
    ][variant % 4]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(7)
    base = generate_prose(rng, 300)
    passage = generate_prose(rng, 60)
    return [
        *(None, "", " \t\r\n\x0b\x0c ", None),
        *("one", "ONE", "one two", "two one", "a b c", "A b\nC"),
        *("é É ß İ 字 🙂 é ́x", "no break em\x85next\x00nul\x1cfile", "x" * 5000),
        *("y" * 63 + suffix for suffix in ("", "a", "b", "aa", "ab")),
        *(
            "same line\nsame line\nsame line \n\n \n \nsame line\r\nsame line",
            "ha " * 40,
        ),
        "<|endoftext|> it's <b>#1</b> & 100% ΟΔΟΣ",
        *(base, base, base.upper(), "  " + base.replace(" ", "\t ") + "\n"),
        *(
            apply_random_edits(rng, base, n_edits)
            for n_edits in (1, 3, 5, 7, 8, 9, 10, 12, 30)
        ),
        *(
            f"{generate_prose(rng, n_prefix_words)} {passage} {generate_prose(rng, 80)}"
            for n_prefix_words in range(1, 16)
        ),
        *(passage, f"{passage} {passage}", f"{generate_prose(rng, 30)} {passage}"),
        *(generate_low_quality_text(rng, variant) for variant in range(24)),
        *(generate_prose(rng, rng.randint(5, 400)) for _ in range(120)),
        generate_prose(rng, 12_000),
    ]


def make_edge_case_documents() -> list[dict]:
    """Build edge-case documents with shuffled, sparse IDs (some negative) and skewed sources."""
    rng = random.Random(8)
    texts = make_edge_case_texts()
    doc_ids = rng.sample(range(-50, 1000), len(texts) - 1) + [2**62]
    sources = rng.choices(
        ["web", "Wiki", "é", "", None, "z"], [9, 2, 2, 1, 2, 1], k=len(texts)
    )
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": source,
            "n_chars": len(text or ""),
        }
        for doc_id, text, source in zip(doc_ids, texts, sources)
    ]
