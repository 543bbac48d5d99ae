"""Candidate span extraction and labeling functions, which vote 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    rlike,
    split,
    when,
)

from inkmeter.llm.pii.kinds import NEGATIVE_CUES, PII_RULES, PiiRule

# Characters of left context available to labelers. A cue counts if at most two words separate it from the candidate.
CONTEXT_LENGTH = 48
CUE_PATTERN = r"(?iu)(?<![\p{{L}}0-9]){}(?![\p{{L}}0-9])(?:[^\p{{L}}0-9\n]++\p{{L}}++){{0,2}}[^\p{{L}}0-9\n]*+\z"


def find_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per pattern match in each ``key``'s ``text``.

    Each row has the ``rule`` index into ``PII_RULES``, the matched ``value``, its offsets and the left context
    ``before``. Splitting on a pattern yields the gaps between its matches, and the cumulative gap and match lengths
    give the offsets in code points. Only matches and their context are shuffled, deduplicated by key.
    """
    prefilters = {
        regex: f"gate_{index}"
        for index, regex in enumerate(dict.fromkeys(rule.needs for rule in PII_RULES))
    }
    flagged = texts.select(
        "key",
        "text",
        *(col("text").rlike(regex).alias(name) for regex, name in prefilters.items()),
    )
    # Passing the pattern as a column keeps the generated code small regardless of the number of rules.
    patterns = array(
        *(when(col(prefilters[rule.needs]), rule.pattern) for rule in PII_RULES)
    )
    values = regexp_extract_all("text", col("pattern"), 0).alias("value")
    matches = arrays_zip(values, split("text", col("pattern")).alias("gap"))
    candidates = (
        flagged.select("key", "text", posexplode(patterns).alias("rule", "pattern"))
        .filter(rlike("text", "pattern"))
        .select("key", "rule", posexplode(matches).alias("number", "match"))
        .filter(isnotnull("match.value"))
        .select(
            "key",
            "rule",
            "number",
            "match.value",
            length("match.gap").alias("skipped"),
            right("match.gap", lit(CONTEXT_LENGTH)).alias("before"),
        )
        .distinct()
    )
    end = F.sum(col("skipped") + length("value")).over(
        Window.partitionBy("key", "rule").orderBy("number")
    )
    return candidates.select(
        "key",
        "rule",
        "value",
        "before",
        (end - length("value")).alias("start"),
        end.alias("end"),
    )


def _dispatch_by_rule(vote_fn: Callable[[PiiRule], Column]) -> Column:
    return coalesce(
        *(
            when(col("rule") == index, vote_fn(rule))
            for index, rule in enumerate(PII_RULES)
        ),
        lit(0),
    )


def _match_indicator(column: str, pattern: str | None) -> Column:
    return col(column).rlike(pattern).cast("int") if pattern else lit(0)


def build_labeler_votes() -> dict[str, Column]:
    """Build the vote columns for the regex labeler, the gazetteer labeler and the two context labelers."""
    return {
        "form": _dispatch_by_rule(
            lambda rule: when(rule.check(col("value")), int(rule.is_proof)).otherwise(
                -1
            )
        ),
        "gazetteer": _dispatch_by_rule(
            lambda rule: _match_indicator("value", rule.listed)
        ),
        "cue": _dispatch_by_rule(
            lambda rule: _match_indicator(
                "before", rule.cues and CUE_PATTERN.format(rule.cues)
            )
        ),
        "counter_cue": -_match_indicator("before", CUE_PATTERN.format(NEGATIVE_CUES)),
    }


def build_candidate_features() -> dict[str, Column]:
    """Build binary features, unused by the labelers, that help the classifier resolve close votes."""
    return {
        "is_long": (length("value") >= 12).cast("int"),
        "is_grouped": _match_indicator("value", "[ .-]"),
        "is_assigned": _match_indicator("before", r"""[:=] *+["']?\z"""),
        "starts_line": _match_indicator("before", r"(?:^|\n)\z"),
    }
