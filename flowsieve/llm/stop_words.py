"""Per-language stop word lists, with hash-based stop word lookup and language detection."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.llm.words import Words
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur ne".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
    "it": "di e il la che in a per un è del non le con una si da della sono i".split(),
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er om ook als".split(),
    "pt": "de a o que e do da em um para é com não uma os no se na por mais".split(),
    "ru": "и в не на что с по как а это к из у за от о но для то он".split(),
}
ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words})
LANGUAGES = ("unknown", *STOP_WORDS)


def stop_word_indices(word_hashes: np.ndarray) -> np.ndarray:
    """Return each word's index in ``ALL_STOP_WORDS``, or -1 if it is not a stop word."""
    return (
        pc.index_in(word_hashes, pa.array(_hashes(ALL_STOP_WORDS)))
        .fill_null(-1)
        .to_numpy()
    )


def detect_languages(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each lowercased text, return the index in ``LANGUAGES`` of the language with the most stop word matches."""
    stop_word_ids = stop_word_indices(word_hashes)
    match_positions = np.flatnonzero(stop_word_ids >= 0)
    text_indices = np.searchsorted(offsets, match_positions, "right") - 1
    match_counts = [
        np.bincount(
            text_indices,
            np.isin(ALL_STOP_WORDS, STOP_WORDS.get(language, [""]))[
                stop_word_ids[match_positions]
            ],
            len(offsets) - 1,
        )
        for language in LANGUAGES
    ]
    return np.argmax(match_counts, axis=0)


def _hashes(words: Iterable[str]) -> np.ndarray:
    return Words.of(pa.array(words)).hashes()
