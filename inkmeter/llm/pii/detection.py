"""Spans of personal data in a corpus, and texts with those spans masked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from inkmeter.llm.pii.kinds import PII_KIND_NAMES, PII_RULES
from inkmeter.llm.pii.labelers import (
    find_candidates,
    build_candidate_features,
    build_labeler_votes,
)
from inkmeter.llm.pii.model import SpanClassifier
from inkmeter.llm.rows import join_decisions, null_to_empty, row_key, pack_row
from inkmeter.storage import scratch_table


def _select_accepted_spans(
    candidates: DataFrame, classifier: SpanClassifier, min_probability: float
) -> DataFrame:
    """Return the base spans, plus candidates above ``min_probability`` that do not overlap a base span."""
    is_base = lit([rule.base for rule in PII_RULES])[col("rule")] & (col("form") > 0)
    eligible = candidates.withColumns(
        {"base": is_base, "probability": classifier.probability()}
    ).filter(col("base") | (col("probability") > min_probability))
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("start")) for order in (asc, desc)
    )
    overlaps_previous = F.max(when(col("base"), col("end"))).over(asc_window) > col(
        "start"
    )
    overlaps_next = F.min(when(col("base"), col("start"))).over(desc_window) < col(
        "end"
    )
    overlaps_base = coalesce(overlaps_previous | overlaps_next, lit(False))
    return eligible.withColumn("clashes", overlaps_base).filter(
        col("base") | ~col("clashes")
    )


def detect_pii(
    docs: DataFrame,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected PII to every row, replacing any existing column of that name.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``. Valid e-mail
    and IPv4 addresses, card numbers and international phone numbers are ``base`` spans and are always reported. The
    classifier, trained on the votes over all of ``docs``, adds others. Spans are ordered by start, then kind.

    Texts are never truncated. Null or empty text yields an empty list. Null ids are allowed, duplicate rows
    get the same spans and count once in training, and empty input returns no rows.
    """
    spans = transform("spans", lambda span: span.dropFields("covered"))
    annotated = _with_spans(docs, min_probability, id_column, text_column)
    return annotated.select(col("row").withField("spans", spans).alias("row")).select(
        "row.*"
    )


def mask_personal_data(
    docs: DataFrame,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row, with each span found by :func:`detect_pii` replaced by a tag such as ``<EMAIL>``.

    Overlapping spans are merged into one tag with the first span's kind. Null text stays null.
    """
    annotated = _with_spans(docs, min_probability, id_column, text_column)
    text = col("row")[text_column]
    # UTF-32 is fixed-width, so substrings can be sliced by byte offset without scanning from the start.
    masked = transform(
        array(encode(text, "UTF-32")),
        lambda encoded: _mask_spans(encoded, col("spans")),
    )[0]
    row = col("row").withField(
        text_column, when(size("spans") > 0, masked).otherwise(text)
    )
    return annotated.select(row.alias("row")).select("row.*")


def _mask_spans(encoded: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return decode(
            substring(
                encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            ),
            "UTF-32",
        )

    def render_gap_and_tag(span: Column) -> Column:
        tagged = concat(
            slice_text(span["covered"], span["start"]),
            lit("<"),
            upper(span["kind"]),
            lit(">"),
        )
        return when(span["start"] >= span["covered"], tagged)

    suffix = slice_text(array_max(spans["end"]), length(encoded) / 4)
    return concat(array_join(transform(spans, render_gap_and_tag), ""), suffix)


def _with_spans(
    docs: DataFrame, min_probability: float, id_column: str, text_column: str
) -> DataFrame:
    """Return each packed ``row`` with its ``spans``. A span's ``covered`` is the maximum end of the preceding spans."""
    text = null_to_empty(text_column)
    rows = docs.select(pack_row(), row_key(id_column, text), text.alias("text"))
    labeled = (
        find_candidates(rows.drop("row"))
        .withColumns(build_labeler_votes() | build_candidate_features())
        .drop("value", "before")
    )
    candidates = scratch_table(labeled, "span-votes")
    accepted = _select_accepted_spans(
        candidates,
        SpanClassifier.fit(candidates, list(build_candidate_features())),
        min_probability,
    )

    ranked = accepted.withColumn(
        "rank",
        lit([PII_KIND_NAMES.index(rule.name) for rule in PII_RULES])[col("rule")],
    )
    preceding = (
        Window.partitionBy("key")
        .orderBy("start", "rank", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "rank", "end", "covered", "base", "probability"))
    )

    def replace_rank_with_kind(span: Column) -> Column:
        return span.withField("kind", lit(PII_KIND_NAMES)[span["rank"]]).dropFields(
            "rank"
        )

    with_coverage = ranked.withColumn(
        "covered", zeroifnull(F.max("end").over(preceding))
    )
    spans = with_coverage.groupBy("key").agg(
        transform(sorted_spans, replace_rank_with_kind).alias("spans")
    )
    return join_decisions(rows, spans, "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )
