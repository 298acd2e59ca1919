"""License detection with ordered signature rules, using only built-in Spark SQL functions."""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from panelworks.llm.expressions import let, running
from panelworks.llm.frames import text_or_empty, with_struct_fields
from panelworks.llm.kernels.words import ALNUM_WORD_PATTERN
from panelworks.llm.license_rules import LicenseRule, default_rules

_RULE_SCHEMA = (
    "struct<rule_no:int,keyword:string,regex:string,label:string,kind:string,"
    "priority:int,confidence:double>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score``, without a shuffle.

    Each text is tokenized into lowercase words, and a rule's regex runs only if its keyword is
    present. Every match is a detection ``(first_word, end_word, label, kind, confidence, stands)``.
    A detection is suppressed (``stands`` is false) if it is contained in another of equal or higher
    priority; for identical spans, the higher priority wins, then the earlier rule. ``licenses``
    holds the sorted labels of unsuppressed detections and ``license_score`` their top confidence.

    A null or empty text has no words, no detections and score 0. Rows are scanned independently, so
    duplicate rows and null ids pass through. Input columns with the output's names are overwritten.
    """
    rules = default_rules() if rules is None else rules
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )

    def summarize(words: Column, detections: Column) -> Column:
        accepted = F.filter(
            detections, lambda detection: detection.stands & detection.label.isNotNull()
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(accepted.label)).alias("licenses"),
            coalesce(array_max(accepted.confidence), lit(0.0)).alias("license_score"),
        )

    def scan(words: Column) -> Column:
        priorities = sorted({rule.priority for rule in rules})
        detections = let(
            _find_rule_matches(words, rules),
            lambda matches: _resolve_overlaps(matches, priorities),
        )
        return let(detections, lambda resolved: summarize(words, resolved))

    return with_struct_fields(
        docs, let(regexp_extract_all(lowercase_text, lit(ALNUM_WORD_PATTERN), 0), scan)
    )


def _find_rule_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find matches for rules whose keyword is present, sorted so enclosing matches come first.

    Regexes run on `` 0:first 1:second ... ``, so word positions can be parsed from each match.
    """
    compiled_rules = [
        rule._asdict()
        | {"rule_no": rule_no, "regex": _to_position_aware_regex(rule.pattern)}
        for rule_no, rule in enumerate(rules)
    ]
    rule_array = from_json(lit(json.dumps(compiled_rules)), f"array<{_RULE_SCHEMA}>")
    keywords = split(lit(" ".join({rule.keyword: None for rule in rules})), " ")
    indexed_words = transform(
        words, lambda word, i: concat(lit(" "), i, lit(":"), word)
    )

    def build_detection(rule: Column, match: Column) -> Column:
        first_word = substring_index(match, ":", 1).cast("int")
        end_word = (
            substring_index(substring_index(match, " ", -1), ":", 1).cast("int") + 1
        )
        sort_key = array(first_word, -end_word, -rule.priority, rule.rule_no)
        return struct(
            sort_key.alias("order"),
            first_word.alias("first_word"),
            end_word.alias("end_word"),
            *[
                rule[name].alias(name)
                for name in ("label", "kind", "confidence", "priority")
            ],
        )

    def apply_rules(candidate_rules: Column, indexed_text: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            matches = regexp_extract_all(indexed_text, rule.regex, 0)
            return transform(matches, lambda match: build_detection(rule, match))

        return sort_array(flatten(transform(candidate_rules, apply_rule)))

    def prefilter_and_match(present_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_array, lambda rule: array_contains(present_keywords, rule.keyword)
        )
        matches = let(
            array_join(indexed_words, ""),
            lambda indexed_text: apply_rules(candidate_rules, indexed_text),
        )
        return when(size(present_keywords) > 0, matches).otherwise(array())

    return let(array_intersect(words, keywords), prefilter_and_match)


def _to_position_aware_regex(pattern: str) -> str:
    return f" (?:{pattern})".replace(" ", r"(?: \d+:)") + r"(?!\S)"


def _resolve_overlaps(matches: Column, priorities: Sequence[int]) -> Column:
    """Set ``stands`` to false on matches contained in an earlier one of at least their priority."""

    def running_max_end(priority: Column) -> Column:
        ends = transform(
            matches, lambda x: when(x.priority >= priority, x.end_word).otherwise(0)
        )
        return running(ends, greatest)

    def flag_matches(max_ends_by_priority: Column) -> Column:
        def flag_match(match: Column, i: Column) -> Column:
            prev_max_end = coalesce(
                get(max_ends_by_priority[match.priority], i - 1), lit(0)
            )
            detection = match.dropFields("order", "priority")
            return detection.withField("stands", prev_max_end < match.end_word)

        return transform(matches, flag_match)

    priority_levels = lit(list(priorities)).cast("array<int>")
    resolved = let(
        map_from_arrays(priority_levels, transform(priority_levels, running_max_end)),
        flag_matches,
    )
    return when(size(matches) > 0, resolved).otherwise(array())
