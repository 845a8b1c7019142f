"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from itertools import combinations

from tests.support import frame

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "carried",
        "kept",
        "words",
        "lines",
        "n_words",
        "host",
        "path",
        "quality",
        "digest",
        "node",
        "row",
        "ids",
    ),
    *(
        "start",
        "length",
        "rank",
        "col",
        "found",
        "band",
        "template",
        "shard",
        "parts",
        "pivots",
        "a.b c",
    ),
)

EDGE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Leading and trailing  \n\n",
    "It's 12.5% -- DON'T  stop   here\u0085 \n now　",
    "ΟΔΟΣ İstanbul Straße é ́e ǅ 漢字かな 🙂🏳️‍🌈 \x00\x1c ﻿",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> </w> a</w>",
    "a" * 3000 + " " + "ab" * 1500 + " " * 300 + "!" * 500,
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def prose(seed, words=80, syllables=(1, 3)):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(*syllables)))
        for _ in range(words)
    )
    return " ".join(
        word + "." * (position % 11 == 10) for position, word in enumerate(random_words)
    )


def replace_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return frame(
        spark,
        DOCUMENT_COLUMNS,
        [(*row, "en", "site")[:4] if len(row) == 2 else row for row in rows],
    ).coalesce(2)


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def extract_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text, width=5):
    words = extract_words((text or "").translate(_LOWER_ASCII))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_linked_pairs(items, is_linked):
    return [
        (left, right)
        for left, right in combinations(items, 2)
        if is_linked(items[left], items[right])
    ]


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
