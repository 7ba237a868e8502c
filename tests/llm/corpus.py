"""Builders for small test corpora. All texts are generated from numbered dummy words."""

import random
import re

from tripmart.operators.literals import literal_table

SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"count host kept removed place rank lane size weight component_id tile block".split(),
    *"length offset start scores matches vector rule token Removed_ a.b".split(),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words, vocab_size=10**6):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df):
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in missing_columns))


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with conflicting extra columns."""
    rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(literal_table(spark, rows, SCHEMA).coalesce(3))
