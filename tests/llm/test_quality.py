"""Tests for line filters and document quality counts. Boilerplate and spam lines are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq

from airshed.llm import quality, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)
from tests.support import assert_same_rows, records, values

LINES = {
    "The river rose in the night.": None,
    "“Is it safe?” she asked": None,
    "« Oui », dit-il. « Non », dit-elle.": None,
    "It costs $5 & more if x > 3.": None,
    "川の水が増えた。": None,
    "  ": None,
    "Write to us. 555 0100": None,
    f"The privacy policy was debated. {generate_prose(50)}".replace("\n", " "): None,
    "© Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Home | News | Contact us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Start » Blog » 2020": "navigation",
    "Read more...": "navigation",
    "cheap garden tools best price": "punctuation",
    "BUY!! NOW!! CHEAP!! TOOLS!!": "punctuation",
    "win*** big$$$ today.### yes.": "punctuation",
}


def expected_counts(text):
    words = re.findall("[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(count - 1 for count in Counter(lines).values()),
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def assert_counts(quality_df, rows):
    actual = values(quality_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
    assert_same_rows(
        actual, [(doc_id, *expected_counts(text)) for doc_id, text in rows]
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_flags_and_removes_low_quality_lines(spark):
    (actual,) = records(
        quality.assess_quality(documents(spark, [(1, "\n".join(LINES))]))
    )
    assert dict(zip(LINES, actual["line_faults"])) == LINES
    assert actual["clean_text"] == "\n".join(line for line in LINES if not LINES[line])
    assert actual["lost_chars"] == sum(len(line) for line in LINES if LINES[line])


def test_drops_document_when_over_half_its_text_is_removed(spark):
    valid_text = generate_prose(30)
    invalid_line = "x" * (len(valid_text) + 1)
    rows = [
        (1, valid_text),
        (2, f"{valid_text}\n{invalid_line}"),
        (3, f"x{invalid_line}\n{valid_text}"),
    ]
    docs_df = documents(
        spark,
        [*rows, (None, valid_text), (1, valid_text), (4, None), (5, generate_prose(9))],
    )
    expected_df = documents(
        spark, [(1, valid_text), (1, valid_text), (2, valid_text), (None, valid_text)]
    )
    cleaned_df = quality.clean_documents(docs_df)
    assert (cleaned_df.dtypes, values(cleaned_df)) == (
        docs_df.dtypes,
        values(expected_df),
    )


def test_counts_for_edge_case_rows(spark):
    repeated_text = "a b c d e 1 a b c d e " + " ".join(map(str, range(100, 139)))
    rows = [
        *make_edge_case_rows(),
        (60, "x x x x x x"),
        (61, repeated_text),
        (62, repeated_text[:-4]),
        (63, "a\n \na\n \na "),
    ]
    assert_counts(quality.assess_quality(documents(spark, rows)), rows)


def test_empty_input(spark):
    assert values(quality.assess_quality(documents(spark, []))) == []


def test_sample_corpus_filtering_agrees_with_quality_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_counts(quality_df, load_sample_rows(sample_dir))
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labelled_pdf = (
        quality_df.where("NOT base_failed").toArrow().to_pandas().merge(labels_pdf)
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 1].mean() > 0.98
    assert labelled_pdf.quality[~labelled_pdf.kept].mean() < 0.3
