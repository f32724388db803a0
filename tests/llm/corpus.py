"""Synthetic text and edge-case documents for tests. Contains no real data."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ri",
    "so",
    "ta",
    "vu",
    "zé",
    "bro",
    "sta",
    "qui",
)
_STOP_WORDS = ("the", "of", "and", "a", "to", "in")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id size draw pattern _pattern _stretches _taken_for _row _id _hash fingerprint component_id "
    "features label score words seed start item_id text_hash spans n_tokens host own vector count"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading,and trailing.  \n\n",
    "it's they'll 'S we'd've ''re",
    "no\u00a0break \u00a0  wide\u3000 \u2003 line\u2028 next\u0085  field\x1c  end\u180e  x",
    "e\u0301 \u0301mark İSTANBUL ΟΔΟΣ. Straße ǅ ﬁ 한글 \u1112\u1161\u11ab",
    "emoji 👩‍👩‍👧 𝔘𝔫𝔦 日本語のテキスト、句点。 مرحبا",
    "a<|endoftext|>b  <|endoftext|>  <|startoftext|>. <|ENDOFTEXT|> <|endof",
    "nul\x00byte \x00 \x00\x00 12,345.67!? x:y;z...",
    "x" * 30_000,
)


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng, tokens = random.Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        tokens.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, a very long text, and duplicate rows and ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        prose(0),
        prose(1).upper(),
        prose(99, 330_000),
    ]
    rows = [
        (7 * i - 20, text, (None, "en")[i % 2], (None, "a", "b")[i % 3], None)
        for i, text in enumerate(texts)
    ]
    duplicate_id_row = (rows[16][0], prose(50), "en", "a", 1)
    null_id_row = (None, prose(51), None, None, None)
    return [*rows, rows[15], rows[15], duplicate_id_row, null_id_row]
