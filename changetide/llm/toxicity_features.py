"""Dense features for the toxicity model. Each distinct word in a batch is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changetide.llm.arrays import TokenizedTexts, to_list_array

# Common English insults, used as the default lexicon before training.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "fool",
    "fuck",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "youre",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "eres",
    "usted",
    "ustedes",
    "vosotros",
)
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = range(3, 9)
STEM_MARKER = "-"
PROXIMITY_WORDS = 5
WINDOW_WORDS = 50
# Lexicon density is measured over the densest passage of this many words, so long texts do not dilute it.
PASSAGE_WORDS = 500

FEATURES = (
    "log_words",
    "sure_density",
    "sure_in_passage",
    "sure_in_window",
    "likely_density",
    "likely_in_passage",
    "likely_in_window",
    "second_person_density",
    "aimed_share",
    "aimed_count",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)

_WORD_SHAPE_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "exclamation": r"[!?]",
    "punctuation": r"[[:punct:]]",
    "obfuscation": r"\pL[0-9@$!*#]+\pL|\pL[.\-_]\pL[.\-_]\pL|^[@$1]\pL\pL",
}


class Lexicon(NamedTuple):
    """Toxic terms by confidence tier. A term is a normalized word, or a stem followed by ``STEM_MARKER``."""

    sure: tuple[str, ...] = INSULTS
    likely: tuple[str, ...] = ()


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase and deobfuscate words: ``"1d!0t!"`` and ``"I.d.i.o.t"`` become ``"idiot"``."""
    words = pc.utf8_rtrim(pc.utf8_lower(words), "!?.,")
    non_alpha_mask = pc.invert(pc.utf8_is_alpha(words))
    deobfuscated = words.filter(non_alpha_mask)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(
        words, non_alpha_mask, pc.replace_substring_regex(deobfuscated, r"\PL+", "")
    )


def distinct_plain_words(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct words of each text after applying ``normalize_words``."""
    tokens = TokenizedTexts.split(texts)
    normalized = normalize_words(tokens.vocabulary).dictionary_encode()
    vocab_size = max(len(normalized.dictionary), 1)
    text_indices, codes = np.divmod(
        np.unique(
            tokens.owners() * vocab_size + normalized.indices.to_numpy()[tokens.codes]
        ),
        vocab_size,
    )
    return [
        to_list_array(
            normalized.dictionary.take(codes),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )
    ]


def features(lexicon: Lexicon, texts: pa.Array) -> list[pa.Array]:
    """Compute the ``FEATURES`` vector for each text. A text with no words gets all zeros."""
    tokens = TokenizedTexts.split(texts)
    normalized = normalize_words(tokens.vocabulary)
    prefixes = [pc.utf8_slice_codeunits(normalized, 0, size) for size in STEM_LENGTHS]

    def match_terms(terms: tuple[str, ...]) -> np.ndarray:
        stems = tuple(
            term.removesuffix(STEM_MARKER)
            for term in terms
            if term.endswith(STEM_MARKER)
        )
        return _matches_any_term([normalized], terms) | _matches_any_term(
            prefixes, stems
        )

    sure_mask = match_terms(lexicon.sure)
    likely_mask = sure_mask | match_terms(lexicon.likely)
    shape_masks = {
        name: _to_numpy_mask(pc.match_substring_regex(tokens.vocabulary, pattern))
        for name, pattern in _WORD_SHAPE_PATTERNS.items()
    }

    def find_positions(vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocab_mask[tokens.codes])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, tokens.bounds))

    def max_count_in_window(positions: np.ndarray, window_size: int) -> np.ndarray:
        max_counts = np.zeros(len(texts))
        np.maximum.at(
            max_counts,
            _find_text_indices(positions, tokens.bounds),
            _count_nearby(positions, positions, 0, window_size - 1, tokens.bounds),
        )
        return max_counts

    text_lengths = np.maximum(np.diff(tokens.bounds), 1)
    hits = find_positions(likely_mask)
    second_person_hits = find_positions(_matches_any_term([normalized], SECOND_PERSON))
    targeted_counts = count_per_text(
        hits[
            _count_nearby(
                hits,
                second_person_hits,
                PROXIMITY_WORDS,
                PROXIMITY_WORDS,
                tokens.bounds,
            )
            > 0
        ]
    )
    values = {
        "log_words": np.log1p(np.diff(tokens.bounds)),
        "second_person_density": count_per_text(second_person_hits) / text_lengths,
        "aimed_share": targeted_counts / np.maximum(count_per_text(hits), 1),
        "aimed_count": targeted_counts,
        "obfuscated_hits": count_per_text(
            find_positions(likely_mask & shape_masks["obfuscation"])
        ),
    }
    values |= {
        f"{name}_rate": count_per_text(find_positions(mask)) / text_lengths
        for name, mask in shape_masks.items()
    }
    for tier, tier_hits in (("sure", find_positions(sure_mask)), ("likely", hits)):
        values[f"{tier}_in_window"] = max_count_in_window(tier_hits, WINDOW_WORDS)
        values[f"{tier}_in_passage"] = max_count_in_window(tier_hits, PASSAGE_WORDS)
        values[f"{tier}_density"] = values[f"{tier}_in_passage"] / np.minimum(
            text_lengths, PASSAGE_WORDS
        )
    matrix = np.column_stack([values[name] for name in FEATURES])
    return [to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES))]


def _count_nearby(
    positions: np.ndarray,
    candidates: np.ndarray,
    before: int,
    after: int,
    bounds: np.ndarray,
) -> np.ndarray:
    """For each position, count the ``candidates`` in ``[position - before, position + after]`` within the same text."""
    text_indices = _find_text_indices(positions, bounds)
    start = np.maximum(positions - before, bounds[text_indices])
    end = np.minimum(positions + after + 1, bounds[text_indices + 1])
    return np.searchsorted(candidates, end) - np.searchsorted(candidates, start)


def _find_text_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") - 1


def _matches_any_term(forms: list[pa.Array], terms: tuple[str, ...]) -> np.ndarray:
    return np.any(
        [
            _to_numpy_mask(pc.is_in(form, value_set=pa.array(terms, form.type)))
            for form in forms
        ],
        axis=0,
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
