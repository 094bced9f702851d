"""Hashed n-gram counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# ASCII bytes other than letters become spaces; bytes of other characters stay.
LETTERS_ONLY = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd constant of multiplicative hashing


def letter_bytes(text: str) -> np.ndarray:
    """The lower-cased text as bytes, with runs of digits, signs and white space as one space."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()
    return np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)


def byte_grams(data: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Slots, under 2 to the power `bits`, of all runs of 1 to `longest` bytes."""
    parts, code = [], np.zeros(len(data), dtype=np.uint64)
    for length in range(1, longest + 1):
        if len(data) < length:
            break
        code = (code[:len(data) - length + 1] << np.uint64(8)) | data[length - 1:]
        parts.append(((code + np.uint64(length << 56)) * MIX >> np.uint64(64 - bits)).astype(np.int64))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)


def slot_counts(texts: Iterable[np.ndarray], bits: int) -> np.ndarray:
    """How often each slot occurs in all of `texts`, counted a million slots at a time."""
    total, waiting, size = np.zeros(1 << bits, dtype=np.int64), [], 0
    for slots in texts:
        waiting.append(slots)
        size += len(slots)
        if size >= 1_000_000:
            total += np.bincount(np.concatenate(waiting), minlength=1 << bits)
            waiting, size = [], 0
    return total + np.bincount(np.concatenate(waiting), minlength=1 << bits) if waiting else total
