"""License detection using conditional compression.

A block that contains a license compresses much better when the compressor is primed with that license. Each candidate
block is compressed with each template as a raw zstandard dictionary, and templates are ranked by bytes saved.
Compression tolerates line wraps, comment markers and changed names, but it also overlooks an inserted "not". The
top-ranked templates are therefore aligned with the block word by word, and the exact differences determine the result.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripmarts.llm.frames import sanitize_text
from tripmarts.llm.license_templates import LicenseTemplate, standard_templates

# Text near one of these keywords is a candidate. Every template must contain at least one.
LICENSE_KEYWORD_PATTERN = r"licen[sc]e|copyright|rights\W+reserved|permission|warrant|public\W+domain|redistribut|\bcc(?:0|\W+by)\b"

# Words that change a license's terms or identity. Words containing digits are also treated as significant.
_SIGNIFICANT_WORDS = frozenset("""no not non nor never only except without
    nc nd sa commercial noncommercial noderivatives sharealike lesser affero""".split())

# Skips list item numbers, but matches a version such as 2.0 as a single word.
_WORD_PATTERN = re.compile(
    r"^[^\w\n]{0,20}\d[.)](?=[ \t]+\w)|(\d+(?:\.\d+)+|[^\W_]+)", re.MULTILINE
)

_COMPRESSION_LEVEL = 16
_NOTICE_CHARACTERS = 120
# A template is shortlisted if it saves a large enough fraction of the bytes it saves on its own text.
# The top few templates have a lower threshold.
_LEADERS = 8
_LEADER_REDUCTION = 0.15
_WINNER_REDUCTION = 0.35
# Maximum fraction of a template's words that may differ for a match to be a variant, and to be reported at all.
_VARIANT_SHARE, _ALTERED_SHARE = 0.06, 0.2
_BLOCK_CACHE_SIZE = 4096

_FINDINGS_SCHEMA = (
    "array<struct<license: string, status: string, start: long, end: long, reduction: double,"
    " differences: array<struct<expected: string, found: string>>>>"
)


@dataclass(frozen=True)
class LicenseFinding:
    license: str
    status: str
    start: int
    end: int
    reduction: float
    differences: list[tuple[str, str]]


def _word_matches(text: str, start: int, end: int) -> list[re.Match]:
    return [match for match in _WORD_PATTERN.finditer(text, start, end) if match[1]]


def _normalize_word(match: re.Match) -> str:
    return match[1].lower().replace("licenc", "licens").replace("https", "http")


def _align(expected: Sequence[str], words: Sequence[str]) -> tuple[int, int, int]:
    """Return the word-level edit distance, start and end of the span of ``words`` that best matches ``expected``."""
    # Each cell packs two values: edit distance * ``edit_cost`` + the start position of its span.
    edit_cost = len(words) + 1
    words = np.array(words, object)
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in expected:
        costs = row + edit_cost
        substitution_costs = row[:-1] + edit_cost * (words != word)
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        row = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return int(row[end] // edit_cost), int(row[end] % edit_cost), end


class _CompiledTemplate:
    """A tokenized template with a compressor that uses it as a dictionary."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.words = tuple(
            map(
                _normalize_word,
                _word_matches(template.wording, 0, len(template.wording)),
            )
        )
        encoded = _encode_padded(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            encoded.lstrip(b"\0"), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
        self._full_saving = max(
            1,
            len(baseline_compressor.compress(encoded))
            - len(self._compressor.compress(encoded)),
        )

    def reduction(self, block: bytes, baseline_size: int) -> float:
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._full_saving

    def confirm(
        self, words: tuple[str, ...], reduction: float
    ) -> LicenseFinding | None:
        edits, start, end = _align(self.words, words)
        if edits > _ALTERED_SHARE * (len(self.words) - 1):
            return None
        matched_words = words[start:end]
        opcodes = SequenceMatcher(
            None, self.words, matched_words, autojunk=False
        ).get_opcodes()
        diffs = [
            (self.words[i1:i2], matched_words[j1:j2])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        has_significant_diff = any(
            word in _SIGNIFICANT_WORDS or not word.isalpha()
            for expected, found in diffs
            for word in expected + found
        )
        status = (
            "altered"
            if has_significant_diff or edits > _VARIANT_SHARE * len(self.words)
            else "variant" if edits else "exact"
        )
        return LicenseFinding(
            self.license,
            status,
            start,
            end,
            reduction,
            [tuple(map(" ".join, diff)) for diff in diffs],
        )


def _encode_padded(words: Sequence[str]) -> bytes:
    """Encode words as bytes with leading zero padding.

    The padding is needed because zstandard stores input uncompressed unless it can save more than a few bytes.
    """
    return bytes(32) + f" {' '.join(words)} ".encode()


class _TemplateGroup:
    """Templates of similar length, ranked against blocks sized for that length."""

    def __init__(self, templates: Sequence[LicenseTemplate], cues: re.Pattern):
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._references = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._reach = 2 * max(
            len(gap) for template in templates for gap in cues.split(template.wording)
        )
        self._longest = max(
            math.ceil(len(template.words) * (1 + _ALTERED_SHARE))
            for template in self._references
        )
        self._identify = lru_cache(_BLOCK_CACHE_SIZE)(self._identify)

    def candidates(
        self, text: str, cues: Sequence[re.Match]
    ) -> Iterator[LicenseFinding]:
        for block in self._blocks(text, cues):
            for finding in self._identify(tuple(map(_normalize_word, block))):
                yield replace(
                    finding,
                    start=block[finding.start].start(),
                    end=block[finding.end - 1].end(),
                )

    def _blocks(self, text: str, cues: Sequence[re.Match]) -> Iterator[list[re.Match]]:
        """Yield blocks of words around keyword matches, overlapping enough for any template to fit entirely in one."""
        spans = []
        for match in cues:
            if not spans or match.start() - self._reach > spans[-1][1]:
                spans.append([max(0, match.start() - self._reach), 0])
            spans[-1][1] = match.end() + self._reach
        for start, end in spans:
            words = _word_matches(text, start, end)
            for offset in range(0, max(1, len(words) - self._longest), self._longest):
                yield words[offset : offset + 2 * self._longest]

    def _identify(self, words: tuple[str, ...]) -> list[LicenseFinding]:
        """Find every span of a block that matches a shortlisted template. Positions are word offsets."""
        block = _encode_padded(words)
        baseline_size = len(self._plain.compress(block))
        scored_templates = [
            (template.reduction(block, baseline_size), template)
            for template in self._references
        ]
        findings = []
        for rank, (reduction, template) in enumerate(
            sorted(scored_templates, key=lambda entry: -entry[0])
        ):
            if reduction < (
                _LEADER_REDUCTION if rank < _LEADERS else _WINNER_REDUCTION
            ):
                break
            remaining = words
            while finding := template.confirm(remaining, reduction):
                findings.append(finding)
                remaining = (
                    remaining[: finding.start]
                    + ("",) * (finding.end - finding.start)
                    + remaining[finding.end :]
                )
        return findings


class LicenseScanner:
    """Scans texts for licenses, one at a time, within a single task."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str = LICENSE_KEYWORD_PATTERN
    ):
        self._cues = re.compile(cues, re.IGNORECASE)
        notices = [
            template
            for template in templates
            if len(template.wording) <= _NOTICE_CHARACTERS
        ]
        full_texts = [
            template
            for template in templates
            if len(template.wording) > _NOTICE_CHARACTERS
        ]
        self._shelves = [
            _TemplateGroup(group, self._cues)
            for group in (notices, full_texts)
            if group
        ]

    def __call__(self, text: str) -> list[LicenseFinding]:
        keyword_matches = list(self._cues.finditer(text))
        candidates = [
            finding
            for group in self._shelves
            for finding in group.candidates(text, keyword_matches)
        ]
        findings, covered = [], np.zeros(len(text), bool)
        for finding in sorted(candidates, key=_finding_sort_key):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)


def _finding_sort_key(finding: LicenseFinding) -> tuple:
    """Rank overlapping findings so that the one covering the most text with the fewest differences sorts first."""
    diff_chars = sum(
        len(expected) + len(found) + 1 for expected, found in finding.differences
    )
    return (
        2 * diff_chars - (finding.end - finding.start),
        -finding.reduction,
        finding.license,
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Scan each full ``text`` and add ``license_findings`` and confirmed ``licenses`` columns, without a shuffle.

    Each finding has the ``license``, character offsets ``start`` and ``end`` (exclusive), the ``reduction`` (bytes
    saved, as a fraction of what the template saves on itself), the wording ``differences`` and a ``status``:

    - ``exact``: identical apart from case, punctuation and layout.
    - ``variant``: a few insignificant words differ, such as the copyright holder's name.
    - ``altered``: more words differ, or a number or a word like "not" does. These findings need manual review and
      are excluded from ``licenses``.

    ``cues`` is a keyword regex without capture groups that locates candidate text and must match in every template.

    A null or empty text has no findings. Ties between templates on the same span are broken by larger reduction,
    then by license name. Rows are scanned independently, including duplicates, and empty input returns an empty
    result. Other columns pass through unchanged, including nulls, unless their names collide with the two new columns.
    """
    templates = standard_templates() if templates is None else list(templates)
    if undetectable_licenses := [
        template.license
        for template in templates
        if not re.search(f"(?i){cues}", template.wording)
    ]:
        raise ValueError(
            f"No cue occurs in the templates of {', '.join(undetectable_licenses)}."
        )
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues)
        for strings in batches:
            findings = [[]] * len(strings)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(strings, cues, ignore_case=True)
            ).to_pylist():
                findings[row] = [
                    asdict(finding) for finding in scanner(strings[row].as_py())
                ]
            yield pa.array(findings, findings_type)

    confirmed_licenses = F.filter(
        "license_findings", lambda finding: finding["status"] != "altered"
    )["license"]
    scanned = documents.withColumn("license_findings", scan_udf(sanitize_text()))
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(confirmed_licenses))
    )
