"""Licence notice detection using ordered signature rules (``license_rules.txt``).

A keyword prefilter matches a text's word hashes against the rule keywords, and only rules with a hit are evaluated.
A detection contained in another is suppressed, so "CC BY-NC-SA" isn't also reported as "CC BY-NC". When two spans
are identical or partially overlap, the earlier rule takes precedence.
"""

import bisect
import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stillroom.llm import text
from stillroom.schemas import BOOLEAN, DOUBLE, LONG, TEXT, columns

NOTICES_SCHEMA = columns(
    n_words=LONG,
    notices=ArrayType(
        columns(label=TEXT, first=LONG, end=LONG, confidence=DOUBLE, pinned=BOOLEAN)
    ),
)

REGEX_FRAGMENTS = {
    "{license}": "licen[cs]e",
    "{v}": "(?:version |ver |v ?)?",
    "{or_later}": "(?: only| or (?:any )?later(?: version)?)?",
    "{granted}": (
        "(?:licen[cs]ed|released|distributed|available|published|provided) under(?: the terms of)?(?: the| an?)?"
    ),
    "{gap}": r"(?: (?!redistribution and use)\S++){0,160}?",
}

_FILTER_SIZE = 1 << 16


class Rule(NamedTuple):
    """A licence detection rule. Matches of a ``pinned`` rule are always reported and never suppress other matches."""

    label: str
    keywords: tuple[str, ...]
    regex: str
    confidence: float
    pinned: bool = False


class Detection(NamedTuple):
    """A match of the rule at index ``rule`` over the word span ``[first, end)``."""

    first: int
    end: int
    rule: int


def parse_rules(lines: Iterable[str]) -> tuple[Rule, ...]:
    """Parse rules from lines in the ``license_rules.txt`` format."""
    rules, confidence = [], 1.0
    for line in map(str.strip, lines):
        if line.startswith("["):
            confidence = float(line[1 : line.index("]")])
        elif line and not line.startswith("#"):
            label, keywords, regex = line.split(maxsplit=2)
            regex = re.sub(
                r"\{[a-z_]+\}", lambda match: REGEX_FRAGMENTS[match[0]], regex
            )
            rules.append(Rule(label, tuple(keywords.split(",")), regex, confidence))
    return tuple(rules)


@functools.cache
def load_default_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the library."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text("utf-8")
        .splitlines()
    )


def build_pinned_rules(labels_by_phrase: Mapping[str, str]) -> tuple[Rule, ...]:
    """Build pinned rules from a phrase-to-label mapping. Phrases must be lower-case words with single spaces."""
    return tuple(
        Rule(
            label, (max(phrase.split(), key=len),), re.escape(phrase), 0.9, pinned=True
        )
        for phrase, label in labels_by_phrase.items()
    )


def find_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``notices`` (label, first, end, confidence, pinned), with notices ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0; ``end`` is exclusive. Only the
    ``text`` column is read, without truncation, and null or empty texts have no words. All rows are preserved,
    including duplicates. Existing output columns are overwritten and other columns pass through. Requires no shuffle.
    """
    return text.map_text_batches(
        docs,
        LicenseScanner(load_default_rules() if rules is None else rules).scan,
        NOTICES_SCHEMA,
    )


class LicenseScanner:
    """Scans texts for licence notices, using a keyword prefilter to select candidate rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._unlocked_by = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword_hash in (
                text.Texts.of(pa.array(rule.keywords))
                .words(text.PUNCTUATION_TABLE)
                .hashes()
                .tolist()
            ):
                self._unlocked_by[keyword_hash].append(rule_id)
        self._keys = np.array(sorted(self._unlocked_by), np.uint64)
        self._may_be_key = np.zeros(_FILTER_SIZE, bool)
        self._may_be_key[self._keys.astype(np.uint16)] = True

    def scan(self, texts: text.Texts) -> tuple[np.ndarray, list[list[tuple]]]:
        words = texts.words(text.PUNCTUATION_TABLE)
        hashes = words.hashes()
        hits = np.flatnonzero(self._may_be_key[hashes.astype(np.uint16)])
        hits = hits[np.isin(hashes[hits], self._keys)]
        candidate_rules = defaultdict(set)
        notices = [[] for _ in range(len(texts))]
        for row, key in zip(
            (np.searchsorted(words.offsets, hits, "right") - 1).tolist(),
            hashes[hits].tolist(),
        ):
            candidate_rules[row].update(self._unlocked_by[key])
        for row, rule_ids in candidate_rules.items():
            notices[row] = self.notices(
                words.joined(*words.offsets[row : row + 2]).decode(errors="replace"),
                rule_ids,
            )
        return words.counts, notices

    def notices(self, words: str, rule_ids: Iterable[int]) -> list[tuple]:
        """Return the notices that the rules at indices ``rule_ids`` match in the space-separated ``words``."""
        pinned = []
        unpinned = []
        padded_text = f" {words}"
        for rule_id in rule_ids:
            rule, position, first = self._rules[rule_id], 0, 0
            while match := _compile_rule_regex(rule.regex).search(
                padded_text, position
            ):
                first += padded_text.count(" ", position, match.start())
                (pinned if rule.pinned else unpinned).append(
                    Detection(first, first + match[0].count(" "), rule_id)
                )
                position, first = match.start() + 1, first + 1
        matches = (
            (self._rules[i], first, end)
            for first, end, i in sorted(pinned + resolve_overlaps(unpinned))
        )
        return [
            (rule.label, first, end, rule.confidence, rule.pinned)
            for rule, first, end in matches
        ]


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections contained in another, then resolve partial overlaps by rule priority."""
    outermost, max_end = [], 0
    for detection in sorted(detections, key=lambda d: (d.first, -d.end, d.rule)):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    resolved = []
    for detection in sorted(outermost, key=lambda d: d.rule):
        insert_index = bisect.bisect(resolved, detection)
        neighbours = resolved[max(insert_index - 1, 0) : insert_index + 1]
        if all(
            other.end <= detection.first or detection.end <= other.first
            for other in neighbours
        ):
            resolved.insert(insert_index, detection)
    return resolved


@functools.cache
def _compile_rule_regex(regex: str) -> re.Pattern:
    return re.compile(f" (?:{regex})(?![^ ])")
