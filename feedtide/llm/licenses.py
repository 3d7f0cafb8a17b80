"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Legal sentences are normalised and mapped to sentence ids. Rules are then applied in order, each consuming
a sequence of ids. Everything runs as column expressions in a single scan, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.license_rules import (
    CATEGORIES,
    DENIAL,
    LEGAL_STEMS,
    RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCES,
    UNKNOWN,
    Rule,
    build_notice_pattern,
)
from feedtide.llm.tasks import select_texts

# A sentence ends at terminal punctuation (except in abbreviations), or at a line that is blank or only comment markers.
_SENTENCE_END = (
    r"[.!?](?<!\b(?i:v|ver|inc|ltd|co|corp|[a-z]\.[a-z])\.)\s|\n[ \t\r#*/;-]*\n"
)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    stems: str = LEGAL_STEMS,
) -> DataFrame:
    """Detect the licences stated in the full text of each row of ``docs``.

    Returns ``doc_id``, the ``sentence_ids`` of its legal sentences, the distinct ``licenses`` in order
    of appearance, and their most restrictive ``category``. The category is ``unknown`` if there are
    legal sentences but no rule matches, and ``none`` if there are none, as in a null or empty text.
    A sentence counts as legal if it contains one of the ``stems`` or matches a notice in ``patterns``.
    Rules ignore other prose, but an unknown legal sentence breaks a match, so a modified licence is not
    reported as the original. If rules overlap, the earlier takes precedence. Duplicate rows are preserved.
    """
    with_sentence_ids = select_texts(docs).select(
        "doc_id",
        _extract_sentence_ids(F.col("text"), patterns, stems).alias("sentence_ids"),
    )
    has_legal_text = F.size("sentence_ids") > 0
    licenses = F.when(
        has_legal_text, _match_licenses(F.col("sentence_ids"), rules)
    ).otherwise(F.array().cast("array<string>"))

    def match_category(category: str) -> Column:
        license_ids = [
            rule.license
            for rule in (*rules, RIGHTS_RESERVED_RULE)
            if rule.category == category
        ]
        return F.when(
            F.exists("licenses", lambda license: license.isin(license_ids)), category
        )

    category = F.coalesce(
        *map(match_category, CATEGORIES),
        F.when(has_legal_text, "unknown"),
        F.lit("none"),
    )
    return with_sentence_ids.withColumn("licenses", licenses).withColumn(
        "category", category
    )


def _extract_sentence_ids(
    text: Column, patterns: Mapping[str, str], stems: str
) -> Column:
    """Return the ids of the legal sentences. If punctuation is missing, one sentence may yield several ids."""
    combined_pattern = rf"\b(?:{'|'.join(patterns.values())})\b"

    def is_legal_text(sentence: Column) -> Column:
        return sentence.rlike(f"(?i){stems}") | normalise(sentence).rlike(
            build_notice_pattern(patterns)
        )

    def normalise(sentence: Column) -> Column:
        cleaned = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")
        return F.trim(F.replace(cleaned, F.lit("licenc"), F.lit("licens")))

    def match_sentence(sentence: Column) -> Column:
        matches = (
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b{pattern}\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in patterns.items()
        )
        matched_ids = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )["name"]
        return F.when(sentence.rlike(combined_pattern), matched_ids).otherwise(
            F.array(F.lit(UNKNOWN))
        )

    legal_sentences = F.transform(
        F.filter(F.split(text, _SENTENCE_END), is_legal_text), normalise
    )
    return F.flatten(F.transform(legal_sentences, match_sentence))


def _match_licenses(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order, rewriting ``<A><B>`` to ``[licence]``, then extract the distinct licences."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    sequence = F.regexp_replace(sequence, f"<{DENIAL}><UNDER_[^>]+>", f"<{UNKNOWN}>")
    # "All rights reserved" often directly precedes a grant, so consume it as part of the match.
    optional_prefix = _build_rule_pattern(f"{RIGHTS_RESERVED_RULE.sentences}?")
    for rule in rules:
        sequence = F.regexp_replace(
            sequence,
            optional_prefix + _build_rule_pattern(rule.sentences),
            f"[{rule.license}]",
        )
    sequence = F.regexp_replace(
        sequence,
        _build_rule_pattern(RIGHTS_RESERVED_RULE.sentences),
        f"[{RIGHTS_RESERVED_RULE.license}]",
    )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]")))


def _build_rule_pattern(sentences: str) -> str:
    """Convert a rule's sentence sequence to a regex over ``<sentence id>`` tokens."""
    terms = (
        (map(re.escape, term.rstrip("?").split("|")), "?" * term.endswith("?"))
        for term in sentences.split()
    )
    return "".join(
        f"(?:<(?:{'|'.join(names)})>){quantifier}" for names, quantifier in terms
    )
