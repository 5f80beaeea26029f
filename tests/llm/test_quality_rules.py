"""Test the quality audit against a pure Python reference and synthetic texts that each fail one rule."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from millwright.llm import quality_verdicts
from millwright.llm.__main__ import main
from millwright.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    POLICIES,
    compute_ablations,
    keep_passing,
    write_quality_audit,
)
from millwright.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = generate_text("clean", 120)
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text("short", 49),
    "repeated_words": " ".join(words("loop", 20) * 4),
    "repeated_lines": "\nagain\n".join(
        f"{line}\nagain\n{line[:5]}x\nagain" for line in CLEAN_TEXT.split("\n")
    ),
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "short_words": " ".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    ),
    "long_words": " ".join(word + "x" * 12 for word in words("long", 60)),
    "few_letters": " ".join(
        f"{word[:2]}{i:04d}" for i, word in enumerate(words("digits", 60))
    ),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": " • " + CLEAN_TEXT.replace("\n", "\n- "),
    "teaser_lines": CLEAN_TEXT.replace(".", "…", 4),
}


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_long_and_random_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "#", " ", " ", " ", "\n", "\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "so on " * 100_000,
        generate_text("long", 200_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (0, None)]
    audit_df = write_quality_audit(
        with_conflicting_columns(create_documents_df(spark, rows)),
        str(tmp_path / "ledger"),
    )
    actual = Counter(
        map(tuple, audit_df.select("doc_id", *BASE_METRIC_COLUMNS).collect())
    )
    assert actual == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert {row.failures for row in audit_df.where("n_words = 0").collect()} == {
        RULE_BITS["too_few_words"]
    }


def test_each_rule_sets_its_own_bit_and_policies_select_rules(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        [
            (0, CLEAN_TEXT),
            *((RULE_BITS[rule], text) for rule, text in FAILING_TEXT_BY_RULE.items()),
        ],
    )
    assert all(
        row.failures == row.doc_id
        for row in write_quality_audit(docs_df, str(tmp_path / "ledger")).collect()
    )
    assert [row.doc_id for row in keep_passing(docs_df).collect()] == [0]
    assert (
        keep_passing(docs_df, BASE_POLICY).count() == 1 + len(FAILING_TEXT_BY_RULE) - 2
    )


def test_ablations_match_leave_one_rule_out_evaluation(spark):
    rng = random.Random(2)
    masks = [
        sum(rng.sample(list(RULE_BITS.values()), rng.randrange(4))) for _ in range(400)
    ]
    ablations = compute_ablations(
        spark.createDataFrame([(mask,) for mask in masks], "failures long")
    ).collect()
    assert len(ablations) == sum(len(policy.rules) for policy in POLICIES)
    for row in ablations:
        policy_mask, rule_bit = (
            next(policy.mask for policy in POLICIES if policy.version == row.version),
            RULE_BITS[row.rule],
        )
        assert row.n_rejected == sum(bool(mask & policy_mask) for mask in masks)
        assert row.n_rejected - row.n_regained == sum(
            bool(mask & policy_mask & ~rule_bit) for mask in masks
        )
        assert row.n_failing == sum(bool(mask & rule_bit) for mask in masks)
        assert all(
            row.always_with & ~mask == 0 and mask & ~row.ever_with == 0
            for mask in masks
            if mask & rule_bit
        )


def test_filter_computes_metrics_once_in_jvm_and_preserves_columns(spark, corpus_data):
    filtered_df = keep_passing(
        with_conflicting_columns(read_table(spark, corpus_data, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))
    assert get_physical_plan(filtered_df).count("Generate") == 1
    assert_conflicting_columns_preserved(filtered_df)


def test_empty_input_produces_empty_audit(spark, tmp_path):
    audit_df = write_quality_audit(
        create_documents_df(spark, []), str(tmp_path / "ledger")
    )
    assert (audit_df.count(), compute_ablations(audit_df).count()) == (0, 0)


def test_verdicts_agree_with_sample_corpus_labels(spark, corpus_data):
    verdicts_df = quality_verdicts(spark, corpus_data)
    for row in verdicts_df.join(
        read_table(spark, corpus_data, "documents"), "doc_id"
    ).collect():
        assert tuple(
            row[name] for name in BASE_METRIC_COLUMNS
        ) == reference_quality_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled_df = verdicts_df.where("NOT base_failed").join(
        read_table(spark, corpus_data, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_cli_writes_verdicts_and_audit(spark, tmp_path):
    create_documents_df(spark, [(1, CLEAN_TEXT), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["quality_verdicts", "--data", str(tmp_path), "--output", str(tmp_path / "out")]
    )
    verdicts_df = spark.read.parquet(str(tmp_path / "out/quality_verdicts"))
    assert dict(verdicts_df.select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert spark.read.parquet(str(tmp_path / "out/quality_verdicts_files")).count() == 2
