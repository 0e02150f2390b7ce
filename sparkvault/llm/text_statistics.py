"""Statistics of whole texts: words, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.words import WordRuns, find_words, line_hashes, mix, slices, windows

WINDOW = 3
COUNTS = ["n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_repeat_distinct", "n_upper", "n_digits", "n_points", "n_other", "longest_word"]


def _class(characters: str) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(characters.encode())] = 1
    return out


_IS_CHARACTER = np.array([int(b & 0xC0 != 0x80) for b in range(256)])  # not a UTF-8 continuation byte
_CLASSES = {
    "n_chars": _IS_CHARACTER,
    "n_symbols": _class("#*$%&|<>"),
    "n_upper": _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _class("0123456789"),
    "n_points": _class(".,;:!?"),
    "n_other": _class("\"'()[]{}/\\=+-_@^~`"),
}


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(flags))[at[1:]] - np.append(0, np.cumsum(flags))[at[:-1]]


def _repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more in their own text, and which of them are a first one."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    keyed = mix(hashes + mix(text + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    repeated, starts = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    starts[order] = np.append(True, ~same)[: len(order)]
    return repeated, starts


def statistics(words: WordRuns) -> dict[str, np.ndarray]:
    """COUNTS for each text of ``words`` (found without lower-casing)."""
    data, at = words.data, words.text_at
    out = {name: _per_text(which[data], at) for name, which in _CLASSES.items()}
    out["n_words"] = np.diff(words.first)
    characters = np.append(0, np.cumsum(_IS_CHARACTER[data]))
    sizes = characters[words.ends] - characters[words.starts]
    out["word_chars"] = _per_text(sizes, words.first)
    out["longest_word"] = np.zeros(len(words), np.int64)
    has = np.flatnonzero(out["n_words"])
    if len(has):
        out["longest_word"][has] = np.maximum.reduceat(sizes, words.first[has])

    lines, first_line = line_hashes(words)
    repeated, starts = _repeats(lines, first_line)
    out["n_lines"] = np.diff(first_line)
    out["n_dup_lines"] = _per_text(repeated & ~starts, first_line)

    hashes, first_window = windows(words, WINDOW)
    repeated, starts = _repeats(hashes, first_window)
    out["n_repeat_distinct"] = _per_text(repeated & starts, first_window)
    begins = np.repeat(words.first[:-1] - first_window[:-1], np.diff(first_window)) + np.arange(len(hashes))
    covered = np.zeros(len(words.hashes), bool)
    for k in range(WINDOW):
        covered[begins[repeated] + k] = True
    out["n_repeat_words"] = _per_text(covered, words.first)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = statistics(find_words(part.column("text"), lower=False))
            yield pa.record_batch([part.column("doc_id"), *[pa.array(found[c].astype(np.int64)) for c in COUNTS]],
                                  names=["doc_id", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of each whole text; all are 0 for a null text.

    n_symbols counts characters of #*$%&|<>. n_dup_lines counts lines with a word that
    equal an earlier line. n_repeat_words counts the words in three-word windows that
    occur at least twice in the text, and n_repeat_distinct those distinct windows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
