"""Detect and redact credentials using built-in Spark functions.

Three regex rules match well-known formats. In addition, every long token is a candidate secret, and is reported unless
the tests in `randomness` classify it as ordinary text. The p-value cutoff is fitted on the whole corpus with the
Benjamini-Hochberg procedure, so that few of the dismissed tokens are actually random. It is fitted separately for each
encoding and length band, and is stricter for long tokens, where the tests have more statistical power.

The texts are read twice and never shuffled: once to build a p-value histogram, and once to apply the cutoffs.
"""

import codecs
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.documents import text_or_empty, with_derived_columns
from schemewatch.llm.expressions import (
    bind_once,
    match_ends,
    extract_matches,
    prefix_scan,
)
from schemewatch.llm.randomness import score_randomness

FALSE_DISCOVERY_RATE = 0.02
# P-values are rounded up to a log-scale grid, which keeps the histogram small without making the procedure less strict.
_STEPS_PER_HALVING = 4
_MIN_P_VALUE = 2.0**-64


class SecretRule(NamedTuple):
    """A regex rule. `group` captures the secret and must end the match. Secrets under `min_length` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Under 20 characters the tests cannot rule out ordinary words, so a token must also contain both cases and a digit.
_MIXED_CLASSES_LOOKAHEAD = "".join(
    f"(?={_TOKEN_CHARACTER}*{char_class})" for char_class in ("[0-9]", "[A-Z]", "[a-z]")
)
CANDIDATE_RULE = SecretRule(
    "random",
    f"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{16}})(?:(?={_TOKEN_CHARACTER}{{20}})|{_MIXED_CLASSES_LOOKAHEAD}){_TOKEN_CHARACTER}+={{0,2}}",
)
SECRET_KINDS = [rule.kind for rule in (*RULES, CANDIDATE_RULE)]

# Maps each stratum to the minimum evidence needed to classify a token as ordinary text.
Cutoffs = Mapping[str, int]


def _score_candidate(candidate: Column) -> Column:
    """Return the length `band` (0 up to 31 characters, 1 up to 63, ...), `stratum` and `evidence` (binned -log p)."""
    token = F.rtrim(candidate, F.lit("="))
    band = F.length(F.bin(F.length(token))) - 5

    def quantise_score(score: Column) -> Column:
        neg_log2_p = -F.log2(F.greatest(score["p_value"], F.lit(_MIN_P_VALUE)))
        return F.struct(
            band.alias("band"),
            F.format_string("%s/%d", score["encoding"], band).alias("stratum"),
            F.floor(neg_log2_p * _STEPS_PER_HALVING).alias("evidence"),
        )

    return bind_once(score_randomness(token), quantise_score)


def fit_cutoffs(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Cutoffs:
    """Fit cutoffs on all candidates in `docs`. The rate applies to the shortest band and is divided by 4 per band."""
    candidates = docs.select(
        F.inline(
            F.transform(
                extract_matches(text_or_empty(), CANDIDATE_RULE.pattern),
                _score_candidate,
            )
        )
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(stratum_window)
    critical_value = false_discovery_rate / F.pow(4, "band") * cumulative_fraction
    histogram = candidates.groupBy("stratum", "band", "evidence").count()
    tested_bins = histogram.withColumn(
        "passes", F.pow(2, -F.col("evidence") / _STEPS_PER_HALVING) <= critical_value
    )
    return dict(
        tested_bins.where("passes").groupBy("stratum").agg(F.min("evidence")).collect()
    )


def _find_rule_matches(
    rule: SecretRule, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return (start, kind_no, end, secret_start) per match. Offsets are computed only for the few texts that match."""
    text = text_or_empty()

    def build_span(match: Column, end: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        start = end - F.length(match)
        kind_index = F.lit(SECRET_KINDS.index(rule.kind))
        secret_start = (end - F.length(secret)).alias("secret_start")
        is_secret = (
            predicate(secret) if predicate else F.length(secret) >= rule.min_length
        )
        return F.when(
            is_secret,
            F.struct(
                start.alias("start"),
                kind_index.alias("kind_no"),
                end.alias("end"),
                secret_start,
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = F.array_compact(
            F.zip_with(matches, match_ends(text, rule.pattern), build_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(extract_matches(text, rule.pattern), locate_matches)


def secret_spans(cutoffs: Cutoffs, values_only: bool = False) -> Column:
    """Return the secrets in `text` as (kind, start, end), sorted by start and then kind.

    Offsets are in code points, and the end is exclusive. A span covers a rule's whole match, so an assignment's span
    starts at its name, or at its value with `values_only`. Spans of different rules may overlap. A candidate that
    coincides exactly with the secret of a rule match is not reported twice.
    """
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in sorted(cutoffs.items()) for part in entry)
    )

    def is_possibly_random(score: Column) -> Column:
        cutoff = cutoff_map.cast("map<string, int>")[score["stratum"]]
        return F.coalesce(score["evidence"] < cutoff, F.lit(True))

    def to_value_span(span: Column) -> Column:
        return span.withField("start", span["secret_start"])

    def to_candidate_span(span: Column) -> Column:
        return to_value_span(span).withField(
            "kind_no", F.lit(SECRET_KINDS.index(CANDIDATE_RULE.kind))
        )

    def to_output_span(span: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[span["kind_no"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def add_candidate_spans(rule_spans: Column) -> Column:
        candidate_spans = _find_rule_matches(
            CANDIDATE_RULE,
            lambda candidate: bind_once(
                _score_candidate(candidate), is_possibly_random
            ),
        )
        reported_spans = (
            F.transform(rule_spans, to_value_span) if values_only else rule_spans
        )
        return F.concat(
            reported_spans,
            F.array_except(candidate_spans, F.transform(rule_spans, to_candidate_span)),
        )

    return F.transform(
        F.sort_array(
            bind_once(F.concat(*map(_find_rule_matches, RULES)), add_candidate_spans)
        ),
        to_output_span,
    )


def with_secrets(docs: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Add a `secrets` column (see `secret_spans`). Null and empty texts have no secrets.

    If `cutoffs` is omitted, they are fitted on `docs`, including any duplicate rows.
    """
    return docs.withColumn(
        "secrets", secret_spans(fit_cutoffs(docs) if cutoffs is None else cutoffs)
    )


def redact_secrets(
    docs: DataFrame, cutoffs: Cutoffs | None = None, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `marker`, merging overlapping or adjacent secrets.

    Texts without secrets, including nulls, are unchanged.
    """

    def redact_text(spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 would be scanned from the start for every span.
        def rebuild_text(utf32_bytes: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                segment = F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
                return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

            def build_next_segment(max_end: Column, index: Column) -> Column:
                next_start = F.get(spans, index + 1)["start"]
                gap = F.when(
                    next_start > max_end,
                    F.concat(slice_text(max_end, next_start), F.lit(marker)),
                )
                return gap.when(
                    next_start.isNull(),
                    slice_text(max_end, F.shiftright(F.length(utf32_bytes), 2)),
                )

            segments = F.transform(
                prefix_scan(spans["end"], F.greatest), build_next_segment
            )
            return F.concat_ws(
                "", slice_text(F.lit(0), spans[0]["start"]), F.lit(marker), segments
            )

        return F.when(
            F.size(spans) > 0,
            bind_once(F.encode(text_or_empty(), "UTF-32"), rebuild_text),
        ).otherwise(F.col("text"))

    spans = secret_spans(
        fit_cutoffs(docs) if cutoffs is None else cutoffs, values_only=True
    )
    return with_derived_columns(
        docs, spans, lambda detected_spans: {"text": redact_text(detected_spans)}
    )
