"""Tests for the rare-word licence index against brute force on synthetically corrupted notices."""

import random
import re

import pytest

from spokewise.llm.licence_notices import LICENCES, MENTIONS, NoticeTemplate
from spokewise.llm.licences import (
    PHRASE_SLACK,
    WORD_PATTERN,
    build_templates,
    with_licences,
)
from spokewise.llm.queries import licence_scan
from tests.compare import assert_same_rows, get_executed_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_documents,
    run_reference_sql_on_table,
    write_corpus,
)


def matches_by_brute_force(text: str) -> list[dict]:
    words = re.findall(WORD_PATTERN, text.lower())
    matches = []
    templates = build_templates((*MENTIONS, *LICENCES))
    for start in range(-30, len(words)):
        for template in templates:
            end = start + len(template["words"])
            alignment = zip(range(start, end), template["words"], template["idfs"])
            matched_idf = sum(
                idf
                for pos, word, idf in alignment
                if pos >= 0 and word in words[pos : pos + 1]
            )
            context = f" {' '.join(words[max(start - PHRASE_SLACK, 0) : end + PHRASE_SLACK])} "
            score = matched_idf / template["total"]
            if score >= template["least_share"] and all(
                p in context for p in template["phrases"]
            ):
                span = {"start": max(start, 0), "end": min(end, len(words))}
                matches.append({"label": template["label"], **span, "score": score})
    return matches


def damaged_notices(seed: int) -> str:
    rng, words = random.Random(seed), []
    for notice in rng.choices((*MENTIONS, *LICENCES), k=3):
        notice_words = notice.text.split()[rng.choice([0, 0, 1, 2]) :]
        words += [
            rng.choice([word] * 15 + ["", "other", f"{word} more"])
            for word in notice_words
        ]
    return " ".join(words)


def test_index_matches_brute_force_on_corrupted_notices(spark):
    texts = list(map(damaged_notices, range(300)))
    expected = list(map(matches_by_brute_force, texts))
    assert (
        collect_by_doc_id(
            with_licences(make_corpus_df(spark, make_documents(texts))), "licences"
        )
        == expected
    )
    assert sum(match["score"] < 1 for matches in expected for match in matches) > 20


def test_labels_and_positions_match_hand_computed_values(spark, tmp_path):
    texts = [
        "Licensed under CC BY-NC 4.0. ALL rights\nreserved!",
        "the GNU General Public License, version 3",
        "Licensed under the Apache License, Version 1.1",
        "Offered under the Apache License, Version 2.0",
        "cc cc by cc by, acc by, cc byé",
        None,
    ]
    result_df = licence_scan(spark, write_corpus(tmp_path, make_documents(texts)))
    assert values(result_df, *result_df.columns) == [
        (0, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 1.0),
        (1, 7, 1, 2, 2, "gpl", "gpl,gpl-3.0", 1.0),
        (2, 8, 0, None, None, "", "", 0.0),
        (3, 8, 0, None, None, "", "apache-2.0", pytest.approx(0.8, abs=0.05)),
        (4, 9, 2, 1, 3, "cc-by", "cc-by", 1.0),
        (5, 0, 0, None, None, "", "", 0.0),
    ]


def test_mentions_match_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        make_documents([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " cc by" * 20_000]),
    )
    for data_dir in (sample_dir, edge_case_dir):
        mentions_df = licence_scan(spark, data_dir).drop("labels", "score")
        assert_same_rows(
            mentions_df, run_reference_sql_on_table("licence_mentions", data_dir)
        )


def test_scan_tokenizes_once_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(licence_scan(spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas|Join|from_json", plan)


def test_rejects_single_word_notice(spark):
    with pytest.raises(ValueError, match="two words"):
        with_licences(make_corpus_df(spark, []), [NoticeTemplate("vague", "free")])
