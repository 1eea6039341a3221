"""Word statistics, line statistics and per-line features for a batch of texts."""

import numpy as np
import pyarrow as pa

from bandcast.llm.arrays import (
    Strings,
    Words,
    is_utf8_continuation,
    is_ascii_space,
    owners,
    pair_codes,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "symbol_share",
    "capital_share",
    "digit_share",
    "emphasis_share",
    "stutter_share",
    "repeat_share",
    "is_duplicate",
    "ends_sentence",
)

# Every byte belongs to one of these classes. Multi-byte characters are counted at their first byte.
_UNCOUNTED, _PLAIN, _SYMBOL, _CAPITAL, _DIGIT, _EMPHASIS, _N_KINDS = range(7)


def _build_byte_class_table() -> np.ndarray:
    values = np.arange(256)
    classes = np.where(
        is_ascii_space(values) | is_utf8_continuation(values), _UNCOUNTED, _PLAIN
    )
    classes[list(SYMBOLS)] = _SYMBOL
    classes[ord("A") : ord("Z") + 1] = _CAPITAL
    classes[ord("0") : ord("9") + 1] = _DIGIT
    classes[list(b"!?")] = _EMPHASIS
    return classes.astype(np.uint8)


class Lines:
    """The non-blank lines of a batch of texts, in order."""

    def __init__(self, texts: pa.Array):
        self._words = Words.of(texts)
        data, text_offsets = self._words.texts
        line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        first_words = np.searchsorted(self._words.starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(first_words))
        flat_indices = owners(line_offsets) * _N_KINDS + _build_byte_class_table()[data]
        class_counts = np.bincount(
            flat_indices, minlength=(len(line_offsets) - 1) * _N_KINDS
        )

        self._word_offsets = np.append(first_words[non_blank], first_words[-1])
        self._kind_counts = class_counts.reshape(-1, _N_KINDS)[non_blank]
        # The lines of text ``i`` are ``offsets[i]:offsets[i + 1]``.
        self.offsets = np.searchsorted(line_offsets[non_blank], text_offsets)
        self.word_chars = self._kind_counts[:, _PLAIN:].sum(axis=1)

        # Identical lines, or words, within the same text get the same code.
        lines = (
            Strings(data, line_offsets).to_arrow().take(non_blank).dictionary_encode()
        )
        line_codes = pair_codes(owners(self.offsets), lines.indices.to_numpy())
        self._word_codes = pair_codes(owners(self._words.offsets), self._words.codes)
        self._is_duplicate = _flag_repeats(line_codes)
        self._in_repeated_window = _in_repeated_window(self._word_codes)

    def text_statistics(self) -> dict[str, np.ndarray]:
        """Return word, character, symbol and repetition counts for each text."""
        return {
            "n_words": np.diff(self._words.offsets),
            "word_chars": segment_sums(self.word_chars, self.offsets),
            "n_symbols": segment_sums(self._kind_counts[:, _SYMBOL], self.offsets),
            "n_dup_lines": segment_sums(self._is_duplicate, self.offsets),
            "n_repeat_words": segment_sums(
                self._in_repeated_window, self._words.offsets
            ),
        }

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row of ``FEATURES`` per line."""
        words, offsets = self._words, self._word_offsets
        n_words = np.diff(offsets)
        repeats_previous_word = np.diff(self._word_codes, prepend=-1) == 0
        last_bytes = words.texts.data[words.ends[offsets[1:] - 1] - 1]
        return np.column_stack(
            [
                np.ones(len(n_words)),
                np.log(n_words),
                np.log1p(self.word_chars / n_words),
                self._kind_counts[:, _SYMBOL:]
                / np.maximum(self.word_chars, 1)[:, None],
                segment_sums(repeats_previous_word, offsets) / n_words,
                segment_sums(self._in_repeated_window, offsets) / n_words,
                self._is_duplicate,
                np.isin(last_bytes, list(b'.!?"')),
            ]
        )


def _flag_repeats(codes: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Flag the words that belong to an n-gram occurring more than once in the same text."""
    # Codes differ between texts, so an n-gram that crosses a text boundary is always unique.
    ngram_codes = word_codes
    for offset in range(1, REPEAT_WINDOW):
        ngram_codes = pair_codes(ngram_codes[:-1], word_codes[offset:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    in_repeat = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return in_repeat
