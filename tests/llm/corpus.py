"""Synthetic test documents and reference implementations of tokenization and shingling."""

import random
import re
import string

DOC_SCHEMA = "doc_id long, text string"

# Null, blank and very short texts, non-ASCII text, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\n\x0b"),
    (-4, "x"),
    (-5, "ÉK İß \U0001f331 \x00 ΑΣ"),
    (-6, "the same row twice"),
    (-6, "the same row twice"),
    (-7, "one id with"),
    (-7, "two different texts"),
    (None, "a row without any id"),
    (2**63 - 1, "w" * 70_000),
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower(text))


def get_shingles(text: str | None, n: int = 5) -> frozenset:
    words = tokenize(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


class TextGenerator(random.Random):
    """Generate seeded random text from the syllables of a synthetic language."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne su ra ti vo pe du ga ho"
    ):
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(self.syllables, k=self.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)


# Syllables for four synthetic languages.
LANGUAGE_SYLLABLES = {
    "ka": "ka lo mi ne su ra ti vo",
    "sz": "szcz prz ek ow wy dzi ła ś",
    "fj": "fjo rd ø sk ve ing ær ne",
    "ру": "ко ла ми не су ра ть во",
}
