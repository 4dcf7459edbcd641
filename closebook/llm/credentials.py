"""Detect and redact credentials, including those whose parts are harmless on their own.

A credential may have an identifier, a secret and an endpoint. Matches of strong rules are always
reported. Matches of weak rules are reported only if an interval join finds a complementary part
nearby in the same paragraph. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from closebook.llm.documents import document_key, text_or_empty, unwrap_rows, wrap_rows
from closebook.session import checkpoint_rows

MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class DetectionRule:
    """A Java regex whose leftmost, non-overlapping matches are one kind of credential part.

    The first capture group is the value and must end where the match ends. Matches with a value
    shorter than ``min_length`` are dropped. Texts containing none of the ``hints`` are skipped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    hints: tuple[str, ...] = ("",)


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)(?:{key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_ASSIGNMENT_OPERATORS = ("=", ":")
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]{1,5})?"

RULES = (
    DetectionRule(
        "assign",
        "secret",
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        strong=True,
        min_length=6,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "access", "identifier", "(AKIA[A-Z0-9]{16,})", strong=True, hints=("AKIA",)
    ),
    DetectionRule("hex", "secret", "([0-9a-f]{24,})", strong=True),
    DetectionRule(
        "login",
        "identifier",
        _assignment_pattern(
            "(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|app|key)_?id|account_?(?:name|s?id))",
            "[A-Za-z0-9@._+-]+",
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "passcode",
        "secret",
        _assignment_pattern(
            "(?<![a-z])(?:pass(?:word|wd)?|pwd|pin|(?:secret|access|account|private)_?key)",
            r"""[^\s"',;]+""",
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "userinfo", "secret", r"(?<=://)[^\s:/@]*+:([^\s/@]++)(?=@)", hints=("://",)
    ),
    DetectionRule(
        "random",
        "secret",
        "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})"
        "(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
        "([A-Za-z0-9+/]++={0,2})",
    ),
    DetectionRule(
        "url",
        "endpoint",
        rf"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+]{{1,15}}://(?:[^\s/@]++@)?({_HOST})",
        hints=("://",),
    ),
    DetectionRule(
        "host",
        "endpoint",
        _assignment_pattern(
            "(?<![a-z])(?:host(?:name)?|server|endpoint)", rf"(?![a-z0-9+]*+://){_HOST}"
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
)

_PARAGRAPH_BREAK = DetectionRule("break", "break", r"(\n[\x20\t\r]*+\n)", hints=("\n",))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return one row per detected credential part. Null, empty and clean texts produce no rows.

    ``start`` and ``end`` are the match's zero-based code point offsets, with ``end`` exclusive, and
    the value spans ``value_start`` to ``end``. ``rule`` is the index of the matching rule in
    ``rules``. ``linked`` is true if a complementary value lies within ``reach`` code points in the
    same paragraph. A secret complements an identifier or an endpoint, and vice versa.
    """
    parts = checkpoint_rows(_find_credential_parts(docs, rules))
    linked_parts = _filter_paired_parts(parts, reach).withColumn("linked", lit(True))
    return (
        parts.join(linked_parts, ["document", "rule", "start"], "left")
        .filter(col("strong") | col("linked"))
        .select(
            "document",
            "document.doc_id",
            "rule",
            "kind",
            "role",
            "start",
            "value_start",
            "end",
            "strong",
            col("linked").isNotNull().alias("linked"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = MAX_PAIR_DISTANCE,
    mask: str = "<REDACTED>",
) -> DataFrame:
    """Replace each detected value with ``mask`` and add a ``redactions`` count to each document.

    Adjacent or overlapping values share one mask. Null texts and texts without detected values are
    unchanged.
    """
    by_position = Window.partitionBy("document").orderBy("value_start", "end", "rule")
    max_previous_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_span = struct(
        greatest("covered_to", lit(0)).alias("start"), col("value_start")
    )
    starts_redaction = col("value_start") > coalesce("covered_to", lit(-1))
    edits = (
        find_secrets(docs, rules, reach)
        .withColumn("covered_to", max_previous_end)
        .groupBy("document")
        .agg(
            sort_array(collect_list(when(starts_redaction, preceding_span))).alias(
                "kept"
            ),
            F.max("end").alias("tail"),
        )
    )
    text = col("row.text")
    clean_segments = transform(
        "kept", lambda span: substr(text, span.start + 1, span.value_start - span.start)
    )
    redacted_text = concat_ws(mask, clean_segments, substr(text, col("tail") + 1))
    return unwrap_rows(
        wrap_rows(docs).join(edits, "document", "left"),
        text=when(col("kept").isNull(), text).otherwise(redacted_text),
        redactions=coalesce(array_size("kept"), lit(0)),
    )


def _find_credential_parts(
    docs: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Return each match with its offsets and paragraph, excluding weak values inside strong ones.

    Spark does not expose the offsets of all regex matches, so each end offset is the running sum of
    the match lengths and the gaps between them. Only these lengths are shuffled, never the text.
    """
    by_document = Window.partitionBy("document")
    by_rule = Window.partitionBy("document", "rule").orderBy("number")
    max_strong_end = F.max(when(col("strong"), col("end")).otherwise(0))
    return (
        _extract_match_lengths(docs, rules)
        .repartition("document")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(by_rule))
        .filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .withColumn("value_start", col("end") - col("value_length"))
        .withColumns(
            {
                "scope": count_if(col("role") == "break").over(
                    by_document.orderBy("value_start")
                ),
                "strong_until": max_strong_end.over(by_document.orderBy("value_start")),
            }
        )
        .filter("role != 'break' AND (strong OR `end` > strong_until)")
        .select(
            "document",
            "scope",
            "rule",
            "kind",
            "role",
            "strong",
            "start",
            "value_start",
            "end",
        )
    )


def _extract_match_lengths(
    docs: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Return one row of lengths per match, scanning for paragraph breaks only in matching texts."""
    value_columns = [f"values_{index}" for index in range(len(rules))]
    has_match = reduce(or_, (size(name) > 0 for name in value_columns))
    extracted = (
        docs.select(document_key(), text_or_empty().alias("text"))
        .withColumns(
            {
                name: _values(rule)
                for name, rule in zip(value_columns, rules, strict=True)
            }
        )
        .withColumn(
            "breaks", when(has_match, _values(_PARAGRAPH_BREAK)).otherwise(array())
        )
    )
    indexed_rules = enumerate(
        zip([*rules, _PARAGRAPH_BREAK], [*value_columns, "breaks"], strict=True)
    )
    match_lengths = (
        _measure_rule_matches(rule, index, col(name))
        for index, (rule, name) in indexed_rules
    )
    return extracted.select("document", inline(concat(*match_lengths)))


def _values(rule: DetectionRule) -> Column:
    contains_hint = reduce(or_, (col("text").contains(hint) for hint in rule.hints))
    values = regexp_extract_all("text", lit(rule.pattern), 1)
    return when(contains_hint, values).otherwise(array())


def _measure_rule_matches(
    rule: DetectionRule, rule_index: int, values: Column
) -> Column:
    def measure_match(match: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.strong).alias("strong"),
            match_index.alias("number"),
            length(match.gap).alias("gap"),
            length(match.whole).alias("length"),
            length(match.value).alias("value_length"),
            (length(match.value) >= rule.min_length).alias("long_enough"),
        )

    matches = arrays_zip(
        F.slice(split("text", rule.pattern), 1, size(values)),
        regexp_extract_all("text", lit(rule.pattern), 0),
        values,
    ).cast("array<struct<gap: string, whole: string, value: string>>")
    return when(size(values) > 0, transform(matches, measure_match)).otherwise(array())


def _filter_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the keys of parts that have a complementary part within ``reach`` code points.

    Offsets are binned and parts are joined only within a bin, so the cost stays linear in paragraph
    length even when a paragraph is full of credentials.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = floor((col("value_start") - margin) / (reach + 1))
        return explode(sequence(first_bin, floor((col("end") + margin) / (reach + 1))))

    left = parts.withColumn("cell", explode_bins(reach)).alias("own")
    right = parts.withColumn("cell", explode_bins(0)).alias("other")
    is_complement = expr(
        "own.document = other.document AND own.scope = other.scope AND own.cell = other.cell"
        " AND (own.role = 'secret') != (other.role = 'secret')"
    )
    distance = greatest(
        col("other.value_start") - col("own.end"),
        col("own.value_start") - col("other.end"),
    )
    paired_parts = left.join(
        right, is_complement & distance.between(0, reach), "left_semi"
    )
    return paired_parts.select("document", "rule", "start").distinct()
