"""Regex rules for detecting candidate credentials, and heuristics for whether a value looks real."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Rule(NamedTuple):
    """A secret detection rule.

    A match is a candidate if its value (the last capture group, or the whole match if there are no
    groups) has at least ``min_length`` characters. Candidates from ``base`` rules are always reported.
    Other rules are prone to false positives, so their candidates must be validated against the corpus.
    ``hint`` is an RE2 prefilter pattern that must match every text the rule matches.
    """

    kind: str
    pattern: str
    min_length: int
    base: bool
    hint: str = ""


_ASSIGNMENT_PREFIX = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# The "vendor" rule uses the published key prefixes for GitHub, GitLab, Slack, Stripe and Google.
RULES = (
    Rule(
        "assign",
        rf"(?i:{_ASSIGNMENT_PREFIX}([A-Za-z0-9+/_.=-]+))",
        12,
        True,
        rf"(?i:{_ASSIGNMENT_PREFIX}[A-Za-z0-9+/_.=-]{{12}})",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18, True),
    Rule("hex", r"[0-9a-f]{16,}", 16, True),
    Rule(
        "vendor",
        r"\b(?:gh[opsu]_|glpat-|xox[abps]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
        False,
    ),
    Rule("bearer", r"\bBearer ([A-Za-z0-9+/_.=~-]+)", 20, False),
    Rule("login", r"://[^\s:/@]+:([^\s/@]+)@", 8, False),
    Rule("private_key", r"PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 64, False),
)

CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "rule": pa.int32(),
            "end": pa.int64(),
            "kind": pa.string(),
            "base": pa.bool_(),
            "digest": pa.binary(),
            "looks_live": pa.bool_(),
        }
    )
)

MIN_BITS_PER_CHARACTER = 2.5

_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your|xxxx|123456|abcdef|\$\{|<",
    re.I,
)
_MATCHERS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_PREFILTER_PATTERN = "|".join(rule.hint or rule.pattern for rule in RULES)


def may_have_candidates(texts: pa.Array) -> pa.Array:
    """Apply a linear-time prefilter that excludes nearly all texts and has no false negatives."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN)


def find_candidates(texts: pa.Array) -> list[pa.Array]:
    """Return each text's candidates as ``CANDIDATES_TYPE``, sorted by start offset and rule.

    Matched values are only returned as SHA-256 digests, never as plaintext.
    """
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(
        may_have_candidates(texts).to_numpy(zero_copy_only=False)
    ):
        candidates[index] = sorted(_iter_candidates(texts[index].as_py()))
    return [pa.array(candidates, CANDIDATES_TYPE)]


def looks_live(value: str) -> bool:
    """Return whether a value meets the Shannon entropy threshold and is not an obvious placeholder."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)


def _iter_candidates(text: str):
    for rule_index, (rule, matcher) in enumerate(zip(RULES, _MATCHERS)):
        for match in matcher.finditer(text):
            if len(value := match[matcher.groups]) >= rule.min_length:
                digest = hashlib.sha256(value.encode()).digest()
                yield match.start(), rule_index, match.end(), rule.kind, rule.base, digest, looks_live(
                    value
                )
