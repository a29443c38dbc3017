"""Detect and redact credentials using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence matches are
reported on their own. Others, such as a username, a host or a short password, are weak candidates and are
reported only if a complementary part appears nearby in the same paragraph. A secret complements an
identifier or an endpoint, and vice versa.

Texts are scanned in full regardless of length, and null or empty texts produce no matches. Duplicate
rows count once, rows with a null ``doc_id`` are also scanned, and other columns are ignored. Empty
input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.documents import (
    document_key,
    collect_span_lists,
    replace_spans,
    text_or_empty,
    unique_column_name,
    attach_list_column,
)
from creditloom.llm.workspace import materialize_result
from creditloom.validation import require_columns

DEFAULT_MAX_LINK_DISTANCE = 256
REDACTION_PLACEHOLDER = "[REDACTED]"

_DOCUMENT_KEYS = ["doc_id", "version"]
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Detector:
    """Regex rule for one kind of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        role: ``identifier``, ``secret`` or ``endpoint``.
        pattern: A Java regular expression ending with its only capture group, which captures the part.
        weak_from: Minimum length of a candidate, in characters. Shorter matches are dropped.
        sure_from: Minimum length at which a part is reported on its own, or ``None`` to always require a link.
    """

    kind: str
    role: str
    pattern: str
    weak_from: int = 1
    sure_from: int | None = None


DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        weak_from=4,
        sure_from=12,
    ),
    Detector("access", "identifier", r"(AKIA[A-Z0-9]{14,})", sure_from=18),
    Detector("hex", "secret", r"([0-9a-f]{16,})", sure_from=16),
    Detector(
        "key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]{0,39}+[A-Z])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])",
    ),
    Detector("url_password", "secret", r"://[^\s/:@]{0,64}:([^\s/@]{1,128})(?=@)"),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?:user(?:name)?|login|(?:client|account|access_key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)",
        weak_from=3,
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"(?i)(?:://(?:[^\s/@]{{1,193}}@)?|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z+]{{1,16}}://))"
        r"([a-z0-9][a-z0-9.-]*[a-z0-9](?::[0-9]{1,5})?)",
    ),
)

_PARAGRAPH_BREAK = Detector("break", "break", r"(\n[\x20\t\r]*\n)")


def find_credentials(
    docs: DataFrame,
    reach: int = DEFAULT_MAX_LINK_DISTANCE,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per detected credential part, with ``doc_id`` and ``version`` as defined by ``document_key``.

    Each row has the detector's ``number``, ``kind`` (prefixed with ``linked_`` for weak candidates) and
    ``role``. The part spans [``start``, ``end``) in code points and [``byte_start``, ``byte_end``) in UTF-8
    bytes. ``match_start`` is the code point offset of the full match, including any prefix such as
    ``password=``. Linked parts are at most ``reach`` characters apart.
    """
    require_columns(docs, ["doc_id", "text"])
    if reach < 0:
        raise ValueError(f"The reach must not be negative, got {reach}")
    candidates = materialize_result(
        _extract_candidates(docs, detectors), "credential-parts"
    )
    linked = _filter_linked_candidates(
        candidates.filter("NOT is_sure"), candidates, reach
    ).withColumn("kind", F.concat(F.lit("linked_"), "kind"))
    return candidates.filter("is_sure").unionByName(linked).drop("scope")


def redact_credentials(
    docs: DataFrame,
    placeholder: str = REDACTION_PLACEHOLDER,
    reach: int = DEFAULT_MAX_LINK_DISTANCE,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return all rows, replacing each run of overlapping or adjacent detections in ``text`` with ``placeholder``."""
    detections = find_credentials(docs, reach, detectors).selectExpr(
        *_DOCUMENT_KEYS, "byte_start AS start", "byte_end AS end"
    )
    spans_col = unique_column_name(docs, "spans")
    redacted = replace_spans(F.col("text"), F.col(spans_col), placeholder).cast(
        "string"
    )
    with_spans = attach_list_column(
        docs,
        materialize_result(
            collect_span_lists(detections, spans_col), "credential-spans"
        ),
        spans_col,
    )
    return with_spans.withColumn(
        "text", F.when(F.size(spans_col) > 0, redacted).otherwise(F.col("text"))
    ).drop(spans_col)


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate with its offsets and its paragraph index, ``scope``."""
    text = text_or_empty()
    matches_by_detector = {
        detector: _find_detector_matches(text, detector, index)
        for index, detector in enumerate(detectors)
    }
    primary_matches = [
        matches
        for detector, matches in matches_by_detector.items()
        if detector.role == "secret" or detector.sure_from
    ]
    secondary_matches = [
        matches
        for detector, matches in matches_by_detector.items()
        if detector.role != "secret" and not detector.sure_from
    ]
    paragraph_breaks = _find_detector_matches(text, _PARAGRAPH_BREAK, len(detectors))

    # Every link requires a secret, so most texts can skip the secondary detectors.
    all_matches = F.transform(
        F.array(F.concat(F.array(), *primary_matches)),
        lambda primary: F.when(
            F.size(primary) > 0, F.concat(primary, *secondary_matches, paragraph_breaks)
        ),
    )[0]
    match_rows = (
        docs.select(*document_key(), "text")
        .select(*_DOCUMENT_KEYS, F.inline(all_matches))
        .distinct()
    )

    running_window = Window.partitionBy(*_DOCUMENT_KEYS, "number").orderBy("position")
    with_ends = match_rows.withColumns(
        {
            f"{prefix}end": F.sum(f"{prefix}step").over(running_window).cast("int")
            for prefix in ("", "byte_")
        }
    )
    start_offsets = {
        f"{prefix}start": F.col(f"{prefix}end") - F.col(f"{prefix}length")
        for prefix in ("", "byte_")
    }
    paragraph_index = F.count_if(F.col("role") == "break").over(
        Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    )
    candidates = (
        with_ends.filter("is_candidate")
        .withColumns(start_offsets)
        .withColumn("scope", paragraph_index)
    )
    columns = [
        "number",
        "kind",
        "role",
        "is_sure",
        "start",
        "end",
        "byte_start",
        "byte_end",
        "scope",
    ]
    return candidates.filter("role != 'break'").selectExpr(
        *_DOCUMENT_KEYS, *columns, "end - match_length AS match_start"
    )


def _find_detector_matches(
    text: Column, detector: Detector, detector_index: int
) -> Column:
    """Return a detector's matches in order, each with ``step``, the distance from the previous match's end to its own.

    Spark has no function that returns the offsets of all matches, so they are derived from a running sum of ``step``.
    """

    def build_match_struct(match: Column, position: Column) -> Column:
        segment, part = match["stretch"], match["part"]
        return F.struct(
            F.lit(detector_index).alias("number"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            (F.length(part) >= detector.weak_from).alias("is_candidate"),
            (
                F.length(part) >= detector.sure_from
                if detector.sure_from
                else F.lit(False)
            ).alias("is_sure"),
            position.alias("position"),
            F.length(segment).alias("step"),
            F.octet_length(segment).alias("byte_step"),
            F.length(part).alias("length"),
            F.octet_length(part).alias("byte_length"),
            F.length(match["whole"]).alias("match_length"),
        )

    segments = F.regexp_extract_all(
        text, F.lit(rf"\G(?s:.*?)(?:{detector.pattern})"), 0
    ).alias("stretch")
    parts = F.regexp_extract_all(text, F.lit(detector.pattern), 1).alias("part")
    full_matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("whole")
    match_structs = F.transform(
        F.arrays_zip(segments, parts, full_matches), build_match_struct
    )
    return F.when(text.rlike(detector.pattern), match_structs).otherwise(F.array())


def _filter_linked_candidates(
    weak_candidates: DataFrame, all_candidates: DataFrame, reach: int
) -> DataFrame:
    """Return the weak candidates that have a complementary part within ``reach`` characters.

    The range join is implemented as an equi-join on binned offsets, so only nearby parts are compared.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence(greatest(start - {margin}, 0) div {reach + 1}, (end + {margin}) div {reach + 1})"
        return df.withColumn("cell", F.explode(F.expr(bins)))

    in_range = (
        f"partner.start <= weak.end + {reach} AND weak.start <= partner.end + {reach}"
    )
    complementary = "(weak.role = 'secret') != (partner.role = 'secret')"
    same_bin = [
        f"weak.{key} = partner.{key}" for key in (*_DOCUMENT_KEYS, "scope", "cell")
    ]
    condition = F.expr(" AND ".join([*same_bin, in_range, complementary]))
    linked = (
        explode_bins(weak_candidates, reach)
        .alias("weak")
        .join(explode_bins(all_candidates, 0).alias("partner"), condition, "left_semi")
    )
    return linked.drop("cell").distinct()
