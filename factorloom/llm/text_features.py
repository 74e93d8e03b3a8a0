"""Language-agnostic text features based on character, word and repetition statistics."""

import string

import numpy as np
import pyarrow as pa

from factorloom.llm import batches

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#*$%&@^~+=_`",
    b"|/\\<>[]{}",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], "d"
)

N_FEATURES = len(_BYTE_CLASSES) + 7


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of N_FEATURES finite values per text, including empty texts.

    The features are the logs of the word count and of the bytes per word, followed by the square
    roots of these fractions: each byte class, distinct words, repeats of the most frequent word,
    consecutive duplicate words, and duplicate word bigrams and trigrams.
    """
    text_bytes = batches.to_byte_arrays(texts)
    word_hashes = batches.hash_words(texts)
    ngram_hashes = [batches.hash_windows(word_hashes, width) for width in (2, 3)]
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    for row in np.flatnonzero(np.diff(word_hashes.offsets)):
        row_bytes = text_bytes.row(row)
        row_words = word_hashes.row(row)
        word_counts = np.unique_counts(row_words).counts
        word_stats = [
            len(word_counts),
            word_counts.max() - 1,
            _count_adjacent_duplicates(row_words),
            *(
                _count_adjacent_duplicates(np.sort(hashes.row(row)))
                for hashes in ngram_hashes
            ),
        ]
        byte_fractions = (
            np.bincount(row_bytes, minlength=256) @ _BYTE_CLASS_MATRIX / len(row_bytes)
        )
        features[row, :2] = np.log([len(row_words), len(row_bytes) / len(row_words)])
        features[row, 2:] = np.sqrt(
            np.append(byte_fractions, np.divide(word_stats, len(row_words)))
        )
    return features


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])
