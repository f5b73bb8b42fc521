"""Text statistics used by the quality rules, computed in a single pass."""

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from placelake.llm.batches import lookup_hashes, is_run_start, runs, iter_text_slices
from placelake.llm.words import TokenizedTexts, mix64, hash_spans, hash_word_list

MEASUREMENTS = {
    "n_words": "runs of anything but space and U+0009 to U+000D",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_repeat_words": "words in three-word windows that occur more than once, the first time included",
    "n_lines": "lines with a word, split at line feeds",
    "n_dup_lines": "those of them that equal an earlier line",
    "n_dup_line_words": "words in the repeated lines",
    "n_finished_lines": "lines whose last word ends in one of SENTENCE_ENDS",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "ASCII capitals",
    "n_letter_words": "words with a letter",
    "n_insults": "runs of letters that are on the list of insults, in any ASCII case",
}
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'"
# Default blocklist of common English insults.
TOXIC_TERMS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless"
).split()

_PHRASE_WORDS = 3


def measure_text(text: Column, toxic_terms: Collection[str] = TOXIC_TERMS) -> Column:
    """Return a struct column with the ``MEASUREMENTS`` of ``text``, which must not be null."""
    toxic_hashes = hash_word_list(word.lower() for word in toxic_terms)

    @arrow_udf(", ".join(f"{name} bigint" for name in MEASUREMENTS))
    def measure_texts(texts: pa.Array) -> pa.Array:
        slice_stats = [
            _measure_slice(TokenizedTexts(texts[row_slice]), toxic_hashes)
            for row_slice in iter_text_slices(texts)
        ]
        columns = [
            np.concatenate([stats[name] for stats in slice_stats], dtype=np.int64)
            for name in MEASUREMENTS
        ]
        return pa.StructArray.from_arrays(columns, list(MEASUREMENTS))

    # Mark the UDF as nondeterministic, or the optimizer would inline it into a filter on its result and evaluate it
    # twice for each row that passes.
    return measure_texts.asNondeterministic()(text)


def _measure_slice(
    words: TokenizedTexts, toxic_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.bounds[:-1], dtype=np.int64)

    is_capital = (data >= ord("A")) & (data <= ord("Z"))
    is_letter = _char_mask(data, string.ascii_letters) | (data >= 0x80)
    is_char_start = data & 0xC0 != 0x80
    start, end = runs(is_letter)
    run_word_ids = np.searchsorted(words.start, start, "right") - 1
    lowercased = data | is_capital.view(np.uint8) << 5
    phrase_starts = words.window_starts(_PHRASE_WORDS)
    duplicates, matches = _find_duplicates(
        words.window_hashes(_PHRASE_WORDS)[phrase_starts], words.row[phrase_starts]
    )
    return _measure_lines(words) | {
        "n_words": words.counts,
        "word_chars": count_per_text(words.in_word & is_char_start),
        "n_symbols": count_per_text(_char_mask(data, SYMBOLS)),
        "n_repeat_words": words.count(
            words.covered(
                phrase_starts[np.concatenate([duplicates, matches])], _PHRASE_WORDS
            )
        ),
        "n_letters": count_per_text(is_letter & is_char_start),
        "n_capitals": count_per_text(is_capital),
        "n_letter_words": words.count(run_word_ids[is_run_start(run_word_ids)]),
        "n_insults": words.count(
            run_word_ids[
                lookup_hashes(hash_spans(lowercased, start, end), toxic_hashes) >= 0
            ]
        ),
    }


def _measure_lines(words: TokenizedTexts) -> dict[str, np.ndarray]:
    start, end = runs(words.data != ord("\n"))
    first_word, stop_word = np.searchsorted(words.start, start), np.searchsorted(
        words.start, end
    )
    start, end, first_word, stop_word = (
        values[first_word < stop_word] for values in (start, end, first_word, stop_word)
    )
    dup_lines, _ = _find_duplicates(
        hash_spans(words.data, start, end), words.row[first_word]
    )
    dup_word_counts = np.bincount(
        words.row[first_word[dup_lines]],
        (stop_word - first_word)[dup_lines],
        len(words.counts),
    )
    return {
        "n_lines": words.count(first_word),
        "n_dup_lines": words.count(first_word[dup_lines]),
        "n_dup_line_words": dup_word_counts.astype(np.int64),
        "n_finished_lines": words.count(
            first_word[
                _char_mask(words.data[words.end[stop_word - 1] - 1], SENTENCE_ENDS)
            ]
        ),
    }


def _find_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicates within each text (all but one per value) and of an equal item for each."""
    keys = hashes + mix64(text_ids)
    order = np.argsort(keys)
    dup_positions = np.flatnonzero(~is_run_start(keys[order]))
    return order[dup_positions], order[dup_positions - 1]


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
