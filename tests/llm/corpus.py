"""Small synthetic corpora and pure Python helpers shared by the tests."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"
FULL_LABELS_SCHEMA = f"{LABELS_SCHEMA}, toxic INT"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\x0bWords \n",
    "no break here\x85 \x1c É é 😀 \0 \0\0",
    "x" * 70_000,
]

# Column names that the operators use themselves, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = """
    id digest start end row key keys prior count set site_quality evidence good features word draw
    size target spans removed kept quality ids score n_words n_tokens n_shingles n_copies document
    _ a.b x`y
""".split()

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou ing".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWER))


def prose(seed, n_words):
    """Generate text from random pseudo-words mixed with a few stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "a"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def junk(seed, n_words):
    """Generate low-quality text using one of three noise patterns."""
    words = prose(seed, n_words).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def insulting(seed, n_words):
    """Generate toxic text in which about 2% of the words are drawn from six made-up insults."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for index in rng.sample(range(n_words), 2 + n_words // 70):
        words[index] = rng.choice(
            ["glumph", "snarb", "dworp", "klub", "frizk", "plonk"]
        )
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{chr(0x4E00 + seed)}{chr(0x4E00 + index)}"
    return " ".join(words)
