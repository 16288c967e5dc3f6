"""Quality filtering: remove non-prose lines, then drop documents that lose too much text."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    split,
    struct,
    transform,
    when,
)

from airshed.functions.columns import with_pushdown_barrier
from airshed.llm.frames import document_id, row_struct, sanitize_text, replace_text

# Phrases common in legal notices, consent banners and other page boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "privacy policy",
    "terms of service",
    "terms of use",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Link and button labels that appear on their own line.
MENU_ITEMS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WHITESPACE = b" \t\n\v\f\r"
_NGRAM_SIZE = 5


def is_boilerplate(line: Column) -> Column:
    """Flag short lines containing a boilerplate phrase.

    Long lines are exempt because they may legitimately discuss these topics.
    """
    return (length(line) <= 200) & lower(line).rlike("|".join(BOILERPLATE))


def is_navigation(line: Column) -> Column:
    """Flag a standalone menu item, or short items separated by two or more pipes, arrows or bullets."""
    n_delimiters, n_open_quotes = (
        regexp_count(line, lit(pattern)) for pattern in ("[|•·›»]| >(?= )", "[‹«]")
    )
    n_separators = n_delimiters - n_open_quotes
    is_list = (n_separators >= 2) & (length(line) <= 30 * (n_separators + 1))
    is_menu_item = (length(line) <= 30) & lower(line).rlike(
        rf"^\W*({'|'.join(MENU_ITEMS)})\W*$"
    )
    return line.rlike("[|›•·>»]") & is_list | is_menu_item


def is_badly_punctuated(line: Column) -> Column:
    """Flag lines with no sentence or clause terminator, or too many symbol runs such as !! or ***."""
    has_terminator = line.rlike(r"""[.!?…:;؟।]["'”’»)\]]*(\s|$)|[。！？]""")
    n_symbol_runs = regexp_count(line, lit("[!?#*$%&<>~]{2,}"))
    return ~has_terminator | (n_symbol_runs >= greatest(lit(3), length(line) / 30))


@dataclass(frozen=True)
class QualityRules:
    """Line filters and document thresholds. A removed line is attributed to the first rule it fails."""

    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=lambda: {
            "boilerplate": is_boilerplate,
            "navigation": is_navigation,
            "punctuation": is_badly_punctuated,
        }
    )
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, cleaned text and a ``kept`` flag for each document, without a shuffle.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in repeated 5-grams) are computed on the full
    original text. ``base_failed`` marks documents rejected for too few words or too much
    repetition. Other documents are kept unless ``lost_chars``, the number of code points in failed
    lines, exceeds the allowed percentage; the limit is inclusive. ``line_faults`` lists the rule
    each line failed (null if it passed), and ``clean_text`` contains the passing lines.

    Returns one row per input row, including rows with null or duplicate IDs. Null and empty texts
    have no words and are rejected. Blank lines pass all rules. Texts are never truncated, and other
    columns are ignored.
    """
    return _with_quality_metrics(
        docs_df.select(document_id(), sanitize_text().alias("text")), rules
    ).drop("text")


def clean_documents(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return all columns of the documents that pass :func:`assess_quality`, with failed lines removed."""
    metrics_df = _with_quality_metrics(
        docs_df.select(row_struct(), sanitize_text().alias("text")), rules
    )
    new_text = when(col("lost_chars") > 0, col("clean_text")).alias("new_text")
    results_df = metrics_df.select(
        "row", with_pushdown_barrier(struct("kept", new_text)).alias("verdict")
    )
    return replace_text(
        results_df.filter("verdict.kept").select("row", "verdict.new_text")
    )


def _with_quality_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    def apply_line_rules(line: Column) -> Column:
        failed_rule = when(~line.rlike(r"\S"), lit(None).cast("string"))
        for name, predicate in rules.line_rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return struct(line.alias("text"), failed_rule.alias("fault"))

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def word_stats_udf(batch: pa.Array) -> pa.Array:
        counts = (_compute_word_stats(text.as_py()) for text in batch)
        return pa.array(counts, pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64())))

    counts_df = df.withColumn("counts", word_stats_udf(col("text").cast("binary")))
    lines_df = counts_df.withColumn(
        "lines", transform(split("text", "\n"), apply_line_rules)
    )
    failed_lines = F.filter("lines", lambda line: line.fault.isNotNull()).text
    passed_lines = F.filter("lines", lambda line: line.fault.isNull()).text
    n_chars = length("text").cast("long")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * n_chars
    return (
        lines_df.select(
            *df.columns,
            "counts.*",
            length(array_join(failed_lines, "")).cast("long").alias("lost_chars"),
            col("lines.fault").alias("line_faults"),
            array_join(passed_lines, "\n").alias("clean_text"),
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & within_loss_limit)
    )


def _compute_word_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[start:] for start in range(_NGRAM_SIZE))))
    ngram_counts, n_repeat_words = Counter(ngrams), 0
    if len(ngram_counts) < len(ngrams):
        is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(_NGRAM_SIZE))
        )
    return (
        len(words),
        len(text.translate(None, _WHITESPACE).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
