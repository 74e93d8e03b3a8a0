"""Small test corpora. All text is synthetic."""

import random
import re
from hashlib import sha256

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "size",
    "kept",
    "digest",
    "start",
    "shard",
    "node",
    "place",
    "score",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "no break em\x1cfile\x85next 😀 \x00"),
    (9006, "twice over"),
    (9006, "twice over"),
    (None, "no id"),
    (-(2**63), "x" * 5000),
]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ko ri mu te sa lo né vi da".split()
    ranks = [int(20_000 ** rng.random()) for _ in range(n_words)]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, delete or insert words. Different seeds may produce the same edit."""
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        edits = [[], ["ba"], [f"new{seed}"], [words[position], "ko"]]
        words[position : position + 1] = rng.choice(edits)
    return " ".join(words)


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    df = make_df(spark, schema, rows).repartition(3)
    return df.selectExpr("*", *[f"'extra' as {name}" for name in CONFLICTING_COLUMNS])


def brute_force_duplicate_classes(rows, weight_fn, threshold=0.8):
    """Return (doc_id, class_id) for each row, using all-pairs weighted Jaccard similarity."""
    texts = sorted({text or "" for _, text in rows})
    weights = {text: weight_fn(text) for text in texts}
    totals = {text: sum(weights[text].values()) for text in texts}
    classes = {text: {text} for text in texts}
    for i, left in enumerate(texts):
        for right in texts[:i]:
            a, b = weights[left], weights[right]
            overlap = sum(
                min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
            )
            if overlap and overlap >= (threshold - 1e-9) * (
                totals[left] + totals[right] - overlap
            ):
                merged = classes[left] | classes[right]
                classes.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(members):
        return min(
            {n for n, text in rows if (text or "") in members} - {None}, default=None
        )

    return [(doc_id, get_min_doc_id(classes[text or ""])) for doc_id, text in rows]


def make_shingles(text, width=5):
    words = split_words(text)
    return [
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    ]


def make_near_duplicate_rows():
    """Build a corpus for near-duplicate detection tests.

    It contains a large group of copies with varying numbers of edits, a transitive chain, pairs at
    the similarity threshold, shared boilerplate and edge-case rows.
    """
    original = generate_text(1, 150)
    chain_words = split_words(generate_text(2, 400))
    boilerplate = generate_text(3, 40)
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        *[original] * 20,
        *[apply_random_edits(original, seed, 1 + seed % 7) for seed in range(150)],
        *[apply_random_edits(generate_text(4, 120), seed, 2) for seed in range(40)],
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)],
        *[" ".join(unique_words[:end]) for end in (104, 84, 67)],
        *[f"{boilerplate} {generate_text(100 + n, 3 + n)}" for n in range(30)],
        *[generate_text(200 + n, 80) for n in range(30)],
        *["spam " * 200 + generate_text(n, 10) for n in (5, 6)],
        generate_text(7, 30_000),
        apply_random_edits(generate_text(7, 30_000), 1, 50),
        generate_text(7, 30_000)[:20_000] + generate_text(8, 25_000),
        "twice  over",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (9004, original)]
