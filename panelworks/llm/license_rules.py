"""Signature rules for license detection, and a parser for the rule file format."""

from importlib import resources
from typing import NamedTuple

# Maps rule kind to (priority, confidence). Priority resolves overlapping detections.
RULE_KINDS = {
    "phrase": (1, 0.6),
    "name": (2, 0.7),
    "version": (3, 0.9),
    "link": (3, 0.9),
    "wording": (4, 0.95),
    "tag": (4, 1.0),
    "denial": (5, 0.0),
}


class LicenseRule(NamedTuple):
    """A regex over lowercase words separated by single spaces; it matches whole words only.

    Every match must contain the word ``keyword``. A rule without a label only suppresses others.
    """

    label: str | None
    kind: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(rules_text: str) -> list[LicenseRule]:
    """Parse ``label kind keyword pattern`` lines; ``-`` means no label, ``#`` a comment line."""
    lines = [line.strip() for line in rules_text.splitlines()]
    fields = [
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    ]
    return [
        LicenseRule(
            None if label == "-" else label, kind, keyword, pattern, *RULE_KINDS[kind]
        )
        for label, kind, keyword, pattern in fields
    ]


def default_rules() -> list[LicenseRule]:
    """Load the bundled rules for common software, content, data and model licenses."""
    rules_file = resources.files(__package__).joinpath("license_rules.txt")
    return parse_rules(rules_file.read_text(encoding="utf-8"))
