"""Token counts of document sections, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlake.llm.tokens import BYTE_LEVEL_PIECES, byte_lengths, piece_encoder

RULES = ("most", "first")
COUNTS = "doc_id long, field string, section int, start long, end long, n_tokens long, n_crossing long"


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str = "most") -> tuple[np.ndarray, np.ndarray]:
    """Joins token spans to section spans.

    Tokens follow each other and end at `ends`; section i spans `bounds[i]` to `bounds[i + 1]`, and
    sections follow each other too, so both joins are searches in sorted numbers. A token inside one
    section counts there. One that crosses a boundary counts once: by rule "most" in the section
    that holds most of it, the earliest of equals; by rule "first" where it begins. Returns tokens
    and crossing tokens per section.
    """
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    section = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    crossing = np.flatnonzero(section != last)
    if rule == "most":
        for token in crossing:
            cuts = np.clip(bounds[section[token]:last[token] + 2], starts[token], ends[token])
            section[token] += np.diff(cuts).argmax()
    size = len(bounds) - 1
    return np.bincount(section, minlength=size), np.bincount(section[crossing], minlength=size)


def section_token_counts(docs: DataFrame, tokenizer: str, fields: Sequence[str] = ("text",), rule: str = "most",
                         id_col: str = "doc_id") -> DataFrame:
    """Tokens in every line of every field.

    The fields of a document, each closed by a line feed when another follows, are encoded as one
    text, as a model would see them. The tokenizer must be byte-level: its tokens then cover the
    text without gaps, and their lengths give their places. A line includes its line feed.

    Returns one row per line: `doc_id`, `field`, `section` (line number in the field, from 0), `start`
    and `end` (characters in the field), `n_tokens` and `n_crossing`, those of them that reach into
    another line. The counts of a document add up to its tokens. A null or empty field is one
    empty line. Rows with null or repeated ids are counted each by itself, and other columns are
    ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = list(fields)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer, BYTE_LEVEL_PIECES)
        lengths = byte_lengths(encoder.tokenizer)
        for batch in batches:
            parts = []
            for number, *texts in batch.itertuples(index=False, name=None):
                texts = [text + "\n" * (k + 1 < len(texts)) for k, text in enumerate(texts)]
                raw = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
                field_ends = np.cumsum([len(text.encode()) for text in texts])
                field_starts = np.concatenate(([0], field_ends[:-1]))
                # A section begins with each field and after each line feed inside one.
                breaks = np.flatnonzero(raw == 10) + 1
                starts = np.sort(np.concatenate((field_starts, np.setdiff1d(breaks, field_ends))))
                bounds = np.append(starts, len(raw))
                field = np.searchsorted(field_starts, starts, side="right") - 1
                tokens, crossing = attribute(np.cumsum(lengths[encoder.encode("".join(texts))]), bounds, rule)
                # Characters before each byte: all bytes but those that continue a character.
                characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[bounds]
                first_line = np.searchsorted(starts, field_starts)
                parts.append(pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(number) else int(number)] * len(starts), dtype="Int64"),
                    "field": np.array(names, dtype=object)[field],
                    "section": (np.arange(len(starts)) - first_line[field]).astype(np.int32),
                    "start": characters[:-1] - characters[first_line[field]],
                    "end": characters[1:] - characters[first_line[field]],
                    "n_tokens": tokens, "n_crossing": crossing}))
            if parts:
                yield pd.concat(parts)

    texts = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(f"field{k}") for k, name in enumerate(names)]
    return docs.select(F.col(id_col).cast("long").alias("id"), *texts).mapInPandas(count, COUNTS)
