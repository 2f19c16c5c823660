"""Dense feature extraction for the toxicity model, vectorized over a chunk of texts."""

import re
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailsift.llm.words import to_list_array, split_words, segment_sums

FEATURES = (
    "strong_lexicon_density",
    "lexicon_density",
    "mean_lexicon_strength",
    "insult_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "strong_lexicon_hits",
    "log_words",
)

# The lexicon contains words and, to match inflections, stems: word prefixes followed by `STEM_MARK`.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "-"
STRONG_TERM_THRESHOLD = 0.5
PROXIMITY_WINDOW = 5

# Common English insults, independent of the training labels.
INSULTS = (
    "asshole bastard bitch clown coward creep disgusting dumb fool freak idiot idiots imbecile jerk liar "
    "loser losers moron morons pathetic scum stupid trash ugly worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours youre yourself yourselves du dich dir dein deine ihr euch euer "
    "tu toi ton ta tes vous votre vos tú tus usted ustedes vosotros"
).split()

_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = re.compile(r"[^\W\d_][\d@$*#!._]+[^\W\d_]")


def normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize tokens to lowercase letters and flag obfuscated ones ("1d10t" and "i.d.i.o.t" become "idiot")."""
    words = pc.utf8_lower(pc.ascii_trim(tokens, punctuation))
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    obfuscation_flags, normalized = [], []
    for word in words.filter(is_non_alpha).to_pylist():
        obfuscation_flags.append(_OBFUSCATION_PATTERN.search(word) is not None)
        normalized.append(
            "".join(
                filter(
                    str.isalpha,
                    word.translate(_LEETSPEAK_TABLE) if obfuscation_flags[-1] else word,
                )
            )
        )
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[np.flatnonzero(is_non_alpha)] = obfuscation_flags
    return (
        pc.replace_with_mask(words, is_non_alpha, pa.array(normalized, pa.string())),
        is_obfuscated,
    )


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Return the distinct normalized words of each text."""
    tokens = split_words(texts)
    words = normalize_tokens(tokens.distinct)[0].dictionary_encode()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.offsets))
    pairs = np.sort(text_indices << 32 | words.indices.to_numpy()[tokens.codes])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return to_list_array(
        words.dictionary.take(pairs & 0xFFFFFFFF),
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def compute_dense_features(
    texts: pa.Array, terms: pa.Array, strengths: np.ndarray, editions: np.ndarray
) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Texts without words get all zeros.

    `strengths` has one row per term and one column per lexicon edition. Text i uses column `editions[i]`.
    """
    tokens = split_words(texts)
    words, is_obfuscated = normalize_tokens(tokens.distinct)
    n_words = np.diff(tokens.offsets)
    text_indices = np.repeat(np.arange(len(texts)), n_words)

    def expand_to_tokens(distinct_values) -> np.ndarray:
        return np.asarray(distinct_values)[tokens.codes]

    strength = _max_term_strengths(words, terms, strengths)[
        tokens.codes, editions[text_indices]
    ]
    is_insult = expand_to_tokens(pc.is_in(words, pa.array(INSULTS)))
    is_second_person = expand_to_tokens(pc.is_in(words, pa.array(SECOND_PERSON)))
    trimmed_length = pc.binary_length(pc.ascii_trim(tokens.distinct, punctuation))
    token_features = [
        strength >= STRONG_TERM_THRESHOLD,
        strength > 0,
        strength,
        is_insult,
        is_second_person,
        _is_near_marker((strength > 0) | is_insult, is_second_person, text_indices),
        expand_to_tokens(
            pc.and_(
                pc.utf8_is_upper(tokens.distinct), pc.greater(pc.utf8_length(words), 1)
            )
        ),
        expand_to_tokens(
            pc.subtract(pc.binary_length(tokens.distinct), trimmed_length)
        ),
        expand_to_tokens(pc.ends_with(tokens.distinct, "!")),
        expand_to_tokens(is_obfuscated),
    ]
    totals = np.stack(
        [segment_sums(values, tokens.offsets) for values in token_features], axis=1
    )
    return np.column_stack(
        [totals / np.maximum(n_words, 1)[:, None], totals[:, 0], np.log1p(n_words)]
    )


def _max_term_strengths(
    words: pa.Array, terms: pa.Array, strengths: np.ndarray
) -> np.ndarray:
    """Return the maximum strength across each word and its stems, per lexicon edition."""
    max_strengths = np.zeros((len(words), strengths.shape[1]), np.float32)
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), STEM_MARK, "")
        for n in STEM_LENGTHS
    )
    for forms in (words, *stems):
        term_indices = pc.index_in(forms, terms)
        matched = np.flatnonzero(term_indices.is_valid())
        max_strengths[matched] = np.maximum(
            max_strengths[matched], strengths[term_indices.drop_null().to_numpy()]
        )
    return max_strengths


def _is_near_marker(
    is_hit: np.ndarray, is_marker: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag the hits that have a marker within `PROXIMITY_WINDOW` words in the same text."""
    # Pad the positions between texts so the window never crosses a text boundary.
    hits, markers = (
        np.flatnonzero(flags) + text_indices[flags] * (PROXIMITY_WINDOW + 1)
        for flags in (is_hit, is_marker)
    )
    is_near = np.zeros(len(is_hit), bool)
    is_near[is_hit] = np.searchsorted(
        markers, hits - PROXIMITY_WINDOW
    ) < np.searchsorted(markers, hits + PROXIMITY_WINDOW, "right")
    return is_near
